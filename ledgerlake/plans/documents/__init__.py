"""Queries on raw JSON documents."""
