"""Data quality checks for responses and stored batches."""
