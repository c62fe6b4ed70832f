"""Raw response ingestion."""
