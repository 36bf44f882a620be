"""Bloom filter pruning that avoids shuffling a large table when only a batch's keys are needed.

A batch can have too many keys to broadcast and still be small relative to the table. Its keys are
added to a Bloom filter, stored as rows of 64-bit words. The filter has at most `2 ** _WORD_BITS`
rows, so it can always be broadcast; a larger batch only raises the false positive rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tiffin.operators.partitions import estimated_bytes, is_small

# Two million words give a false positive rate of about 2% with ten million keys in the filter.
_WORD_BITS = 21
# Prefiltering is only worthwhile when the table is this many times larger than the batch.
_MIN_SIZE_RATIO = 4


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key may be in `batch_df`. Join on the key to remove false positives."""
    if not _should_prefilter(df, batch_df):
        return df
    return filter_by_key_hashes(df, hash_keys(batch_df, key, typed_like=df), key)


def split_by_keys(
    df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in `batch_df` and those whose key is not."""
    if is_small(batch_df) or not _should_prefilter(df, batch_df):
        return df, df.limit(0)
    return split_by_key_hashes(df, hash_keys(batch_df, key, typed_like=df), key)


def split_by_duplicate_keys(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be duplicated and those whose key is unique."""
    hash_counts = hash_keys(df, key, typed_like=df).groupBy("_digest").count()
    return split_by_key_hashes(df, hash_counts.filter("count > 1"), key)


def hash_keys(df: DataFrame, key: Sequence[str], typed_like: DataFrame) -> DataFrame:
    """Hash each row's key, cast to the types in `typed_like`. Collisions only add false positives."""
    return df.select(_digest(typed_like, key).alias("_digest"))


def find_common_key_hashes(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the key hashes present on both sides, without shuffling the full rows."""
    left_hashes = hash_keys(left, key, typed_like=left).withColumn("is_own", lit(True))
    hashes = left_hashes.union(
        hash_keys(right, key, typed_like=left).withColumn("is_own", lit(False))
    )
    flagged = hashes.groupBy("_digest").agg(
        (F.min("is_own") != F.max("is_own")).alias("is_shared")
    )
    return flagged.filter("is_shared").select("_digest")


def filter_by_key_hashes(
    df: DataFrame, key_hashes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key hash is in `key_hashes`, possibly with false positives."""
    return _apply_bloom_filter(df, key_hashes, key, "left_semi")


def split_by_key_hashes(
    df: DataFrame, key_hashes: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass `filter_by_key_hashes` and the rest."""
    return filter_by_key_hashes(df, key_hashes, key), _apply_bloom_filter(
        df, key_hashes, key, "left_anti"
    )


def _should_prefilter(df: DataFrame, batch_df: DataFrame) -> bool:
    return not is_small(df) and estimated_bytes(df) > _MIN_SIZE_RATIO * estimated_bytes(
        batch_df
    )


def _digest(typed_like: DataFrame, key: Sequence[str]) -> Column:
    return xxhash64(*[col(name).cast(typed_like.schema[name].dataType) for name in key])


def _apply_bloom_filter(
    df: DataFrame, key_hashes: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    word_index, mask = _get_bloom_word_and_mask(col("_digest"))
    bloom_filter = key_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = _get_bloom_word_and_mask(_digest(df, key))
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)


def _get_bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    # The high bits of the hash select a word; three groups of low bits each select a bit in it.
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", expr("1L"), shiftright(key_hash, shift).bitwiseAND(63)
        )
        for shift in (0, 6, 12)
    )
    return shiftrightunsigned(key_hash, 64 - _WORD_BITS), bit1.bitwiseOR(
        bit2
    ).bitwiseOR(bit3)
