"""A PySpark data lake for company filings, reported financial facts, listings and daily prices."""

__version__ = "0.1.0"
