"""Price history and market analytics."""
