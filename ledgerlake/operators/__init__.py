"""Reusable DataFrame transformations for parsing, flattening, validating and merging."""
