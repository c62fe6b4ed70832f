"""Helpers for comparing query results with their reference SQL, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.plans.statements import statement
from ledgerlake.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLES:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_reference_sql(
    result: pa.Table, query_name: str, data_dir: str
) -> None:
    """Assert that the schema and rows match the reference SQL, within floating-point tolerance."""
    assert_tables_equal(result, run_sql(statement(query_name), data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert found == wanted or all(map(_is_close, found, wanted)), (found, wanted)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted((tuple(row) for row in rows), key=_sort_key)


def _schema_signature(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [column.to_pylist() for column in table.columns]
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        if value is None:
            return (0,)
        if isinstance(value, float) and math.isnan(value):
            return (2,)
        return (1, _sort_key(value) if isinstance(value, list) else value)

    return [value_sort_key(value) for value in row]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
