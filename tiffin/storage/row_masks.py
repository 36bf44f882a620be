"""Bitmasks that identify stored rows by file path (`_file`) and row index (`_row`).

Like a deletion vector, a mask uses one bit per row, so Spark can broadcast it even when the same
rows' keys are far too large to broadcast. This lets a table be read without a shuffle, regardless
of how many rows were replaced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, shiftright, substring_index, xxhash64

MASK_SCHEMA = "_mask_file bigint, _mask_word bigint, _mask_bits bigint"


def select_with_row_mask(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` along with a single-bit mask that identifies each stored row."""
    names = ("_mask_file", "_mask_word", "_mask_bits")
    return df.select(
        *columns, *(expr.alias(name) for expr, name in zip(_row_mask_columns(), names))
    )


def merge_masks(masks_df: DataFrame) -> DataFrame:
    """Combine masks with a bitwise OR per file and 64-bit word."""
    return masks_df.groupBy("_mask_file", "_mask_word").agg(
        bit_or("_mask_bits").alias("_mask_bits")
    )


def apply_mask(df: DataFrame, mask_df: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) the rows whose bit is set in the mask."""
    file_hash, word_index, row_bit = _row_mask_columns()
    is_same_word = (file_hash == col("_mask_file")) & (word_index == col("_mask_word"))
    return df.join(
        mask_df, is_same_word & (row_bit.bitwiseAND(col("_mask_bits")) != 0), how
    )


def _row_mask_columns() -> tuple[Column, Column, Column]:
    # Hash the path relative to the table root so that masks stay valid if the table is moved.
    file_hash = xxhash64(substring_index("_file", "/load=", -1))
    return file_hash, shiftright("_row", 6), F.expr("shiftleft(1L, int(_row % 64))")
