"""Filing activity and relationships between filers."""
