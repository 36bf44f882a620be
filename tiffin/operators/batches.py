"""Select the next incremental batch from a source using its watermark."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tiffin.functions.times import literal
from tiffin.operators.partitions import get_rows_per_task
from tiffin.storage.marks import Watermark

# Number of changes that one capped extract reads from a collection.
MAX_BATCH_SIZE = 1000


class Batch(NamedTuple):
    """The bounds of a batch: rows where `mark` < `column` <= `next_mark`.

    The upper bound is fixed before any rows are written, so rows that arrive in the source during
    the load are deferred to the next batch.
    """

    column: str
    mark: Watermark
    next_mark: Watermark

    @property
    def condition(self) -> Column:
        watermark_col = col(self.column)
        return (watermark_col > literal(self.mark)) & (
            watermark_col <= literal(self.next_mark)
        )


def get_next_batch(
    df: DataFrame,
    column: str,
    watermark: Watermark,
    cap: int | None = None,
    key: Sequence[str] = (),
) -> Batch | None:
    """Return the next batch after `watermark`, or None if no rows are pending.

    If `cap` is set, the batch ends after that many distinct (`column`, `key`) pairs. It includes
    all rows tied on the last `column` value, since the next batch starts strictly after it.
    """
    pending = df.filter(col(column) > literal(watermark))
    next_watermark = (
        _get_max_value(pending, column)
        if cap is None
        else _find_capped_watermark(pending, column, key, cap)
    )
    return None if next_watermark is None else Batch(column, watermark, next_watermark)


def _get_max_value(df: DataFrame, column: str) -> Watermark | None:
    max_row = df.select(column).orderBy(desc(column)).first()
    return max_row and max_row[0]


def _find_capped_watermark(
    pending: DataFrame, column: str, key: Sequence[str], cap: int
) -> Watermark | None:
    """Find the upper bound from the oldest rows, reading more only if duplicates leave `cap` unmet."""
    if cap < 1:
        raise ValueError("a batch cap must be at least 1")
    changes = pending.select(column, *key)
    row_limit = 2 * cap
    while row_limit <= get_rows_per_task(pending.sparkSession):
        oldest_changes = (
            changes.orderBy(column).limit(row_limit).groupBy(*changes.columns).count()
        )
        capped_changes = oldest_changes.orderBy(column).limit(cap)
        max_value, distinct_count, row_count = capped_changes.agg(
            F.max(column), count("*"), F.sum("count")
        ).first()
        if distinct_count == cap or (row_count or 0) < row_limit:
            return max_value
        row_limit *= 8
    return changes.distinct().orderBy(column).limit(cap).agg(F.max(column)).first()[0]
