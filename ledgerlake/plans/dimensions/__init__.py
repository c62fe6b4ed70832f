"""Queries for loading and auditing the dimension tables."""
