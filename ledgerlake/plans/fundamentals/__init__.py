"""Reported financial facts and derived metrics."""
