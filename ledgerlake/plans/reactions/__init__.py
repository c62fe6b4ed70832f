"""Market reactions to filings."""
