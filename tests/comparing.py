"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from tiffin.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "DECIMAL(38,2)": "decimal(29,5)",
    "DECIMAL(38,5)": "decimal(29,5)",
}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as an unordered multiset, with floats rounded to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected, like {extra[:2]}; {len(missing)} missing, like {missing[:2]}"


def run_sql(source_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the source tables in DuckDB; return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{source_dir}/{name}.parquet'"
            )
        cursor = connection.execute(query)
        duckdb_dtypes = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
        spark_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype in duckdb_dtypes
        ]
        return spark_dtypes, cursor.fetchall()


def assert_matches_sql(actual_df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that schema and rows match. A surrogate `id` only has to be non-null and unique."""
    expected_dtypes, expected_rows = run_sql(source_dir, query)
    if "id" in actual_df.columns and "id" not in dict(expected_dtypes):
        ids = {row.id for row in actual_df.select("id").collect()} - {None}
        assert len(ids) == len(expected_rows)
        actual_df = actual_df.drop("id")
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(actual_df, expected_rows)
