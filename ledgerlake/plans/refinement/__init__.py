"""Flattening and validating documents."""
