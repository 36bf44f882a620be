"""Prune table scans by pushing down predicates built from a batch's keys.

A join finds the matching rows only after a full table scan. Given literal predicates, Parquet can
skip row groups using statistics and Bloom filters. The keys of a small batch therefore become an
IN list, and those of a larger batch are summarized as a few ranges.
"""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, expr, isnull, lit, substring

from tiffin.operators.key_filters import prefilter_by_keys
from tiffin.operators.keyed import matching
from tiffin.operators.partitions import is_small

MAX_IN_LIST_ROWS_SETTING = "spark.tiffin.listedRows"
DEFAULT_MAX_IN_LIST_ROWS = 5000

_MAX_RANGES = 64
_PREFIX_LENGTHS = range(9)


class BatchKeys:
    """Build filters from a batch's key columns. The batch must be cheap to read repeatedly."""

    def __init__(self, batch: DataFrame, *columns: str | Column):
        self.batch = batch.select(*columns)
        self._conditions: dict[str, str] = {}

    @cached_property
    def _listed(self) -> list[Row] | None:
        """All rows, unless there are more than `spark.tiffin.listedRows`."""
        max_rows = int(
            self.batch.sparkSession.conf.get(
                MAX_IN_LIST_ROWS_SETTING, str(DEFAULT_MAX_IN_LIST_ROWS)
            )
        )
        batch = self.batch.coalesce(1) if is_small(self.batch) else self.batch
        rows = batch.limit(max_rows + 1).collect()
        return rows if len(rows) <= max_rows else None

    def __bool__(self) -> bool:
        return self._listed != []

    def least(self, column: str):
        """Return the minimum non-null value of a column, or None if there is none."""
        if self._listed is None:
            return self.batch.agg(F.min(column)).first()[0]
        return min(self._values(column) - {None}, default=None)

    def admit(self, column: str, table_column: str | None = None) -> Column:
        """Build a literal predicate matching a superset of the batch's values, including any null."""
        if column not in self._conditions:
            predicates = (
                self._ranges(column) if self._listed is None else self._points(column)
            )
            self._conditions[column] = " OR ".join(predicates) or "false"
        return expr(self._conditions[column].format(key=f"`{table_column or column}`"))

    def admit_in(self, table: DataFrame, column: str) -> Column:
        """Like `admit`, but skip computing ranges when `table` is small and cheaper to scan."""
        return (
            lit(True)
            if self._listed is None and is_small(table)
            else self.admit(column)
        )

    def narrow(self, table: DataFrame, column: str) -> DataFrame:
        """Prefilter `table` by the batch's values. The result may include false positives."""
        filtered = table.filter(self.admit_in(table, column))
        return (
            prefilter_by_keys(filtered, self.batch, [column])
            if self._listed is None
            else filtered
        )

    def match(self, table: DataFrame, column: str) -> DataFrame:
        """Return exactly the rows of `table` that match one of the batch's values."""
        filtered = table.filter(self.admit_in(table, column))
        return (
            matching(filtered, self.batch, [column])
            if self._listed is None
            else filtered
        )

    def _values(self, column: str) -> set:
        return {row[column] for row in self._listed}

    def _points(self, column: str) -> list[str]:
        values = self._values(column)
        in_list = ", ".join(map(_to_sql_literal, sorted(values - {None})))
        return ["{key} IS NULL"] * (None in values) + [
            f"{{key}} IN ({in_list})"
        ] * bool(in_list)

    def _ranges(self, column: str) -> list[str]:
        """Build one range predicate per group of values.

        Strings are grouped by the longest prefix that yields roughly `_MAX_RANGES` groups or fewer.
        Document IDs start with their creation time, so recent IDs fall into a narrow range that an
        old outlier does not widen.
        """
        group_key = isnull(column)
        if dict(self.batch.dtypes)[column] == "string":
            prefixes = [substring(column, 1, length) for length in _PREFIX_LENGTHS]
            counts = self.batch.agg(
                *(approx_count_distinct(p, 0.2) for p in prefixes)
            ).first()
            group_key = [
                prefix
                for prefix, count in zip(prefixes, counts)
                if count <= _MAX_RANGES
            ][-1]
        ranges = (
            self.batch.groupBy(group_key).agg(F.min(column), F.max(column)).collect()
        )
        between = (
            lambda low, high: f"{{key}} BETWEEN {_to_sql_literal(low)} AND {_to_sql_literal(high)}"
        )
        return [
            "{key} IS NULL" if low is None else between(low, high)
            for _, low, high in ranges
        ]


def _to_sql_literal(value: str | date | int) -> str:
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"DATE'{value}'" if isinstance(value, date) else f"{value}L"
