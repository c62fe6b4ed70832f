"""Reference implementations of the queries, in plain DuckDB SQL over the input tables.

The statements are deliberately naive, using pairwise joins and whole-table windows, so that they
are easy to review and independent of the Spark implementation. The tests compare the two.
``@name`` expands to ``name.sql`` in parentheses; ``@name(x)`` also substitutes x for its ``$1``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _files()


def statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its ``@name`` references."""

    def expand_reference(match: re.Match[str]) -> str:
        return "(\n" + statement(match[1]).replace("$1", match[2] or "$1") + "\n)"

    sql = _files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"@(\w+)(?:\(([\w.]+)\))?", expand_reference, sql)
