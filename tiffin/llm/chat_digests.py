"""Digests of parsed conversations, for round-trip validation against the source data.

Single-row conversations are hashed without a shuffle. SHA-256 is sequential, so multi-part
conversations are streamed through it in order, and no task holds more than one batch of parts.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.llm import chat
from tiffin.llm.tasks import prepare_workers

_CONVERSATION_KEY = ["tree_id", "branch"]
_COUNT_COLUMNS = ["n_turns", "loss_chars", "formatted_chars"]
_TEXT_COLUMNS = ["turns", "loss"]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Return one digest row per `tree_id` and `branch` from `format_conversations`.

    Each row covers all parts of a conversation. `n_turns` counts turns; `loss_chars` and
    `formatted_chars` count code points. `turns_sha256` hashes every role and text, each followed
    by a newline, and `loss_sha256` hashes the text in the loss spans.
    """
    single_part_digests = _parse_formatted_parts(
        formatted.where(col("n_parts") == 1)
    ).select(
        *_CONVERSATION_KEY,
        *_COUNT_COLUMNS,
        *(sha2(name, 256).alias(f"{name}_sha256") for name in _TEXT_COLUMNS),
    )
    parts = _parse_formatted_parts(formatted.where(col("n_parts") > 1))
    return single_part_digests.union(
        _digest_in_order(parts, single_part_digests.schema)
    )


def _parse_formatted_parts(formatted: DataFrame) -> DataFrame:
    parsed = formatted.select(
        *_CONVERSATION_KEY,
        "part",
        chat.parse_turns(col("text")).alias("turns"),
        chat.extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
        length("text").cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed.withColumns(
        {
            "n_turns": size("turns").cast("long"),
            "loss_chars": length("loss").cast("long"),
            "turns": array_join(serialized_turns, ""),
        }
    )


def _digest_in_order(parts: DataFrame, schema: StructType) -> DataFrame:
    prepare_workers(parts.sparkSession)
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, conversation_parts in groupby(rows, itemgetter(*_CONVERSATION_KEY)):
            counts, hashers = dict.fromkeys(_COUNT_COLUMNS, 0), {
                name: hashlib.sha256() for name in _TEXT_COLUMNS
            }
            for part in conversation_parts:
                for name in _COUNT_COLUMNS:
                    counts[name] += part[name]
                for name in _TEXT_COLUMNS:
                    hashers[name].update(part[name].encode())
            values = [
                *key,
                *counts.values(),
                *(hasher.hexdigest() for hasher in hashers.values()),
            ]
            yield pa.record_batch([[value] for value in values], schema=arrow_schema)

    sorted_parts = parts.repartition(*_CONVERSATION_KEY).sortWithinPartitions(
        *_CONVERSATION_KEY, "part"
    )
    return sorted_parts.mapInArrow(digest_partition, schema)
