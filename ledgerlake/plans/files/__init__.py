"""File layouts and exports."""
