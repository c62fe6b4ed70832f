"""Warehouse tables with point-in-time keys."""
