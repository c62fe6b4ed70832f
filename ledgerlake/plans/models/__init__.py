"""Approximate statistics and machine learning models."""
