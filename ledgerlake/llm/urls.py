"""Extract a URL's host and path without decoding. Both are empty if it is null or lacks ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate

from ledgerlake.llm.batches import sanitize_text

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url_col: str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    host = regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host")


def url_path(url_col: str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, 2).alias("path")
