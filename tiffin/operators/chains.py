"""Distributed traversal of forward pointer chains that are too long for a single task."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tiffin.operators.partitions import get_rows_per_task
from tiffin.storage.scratch import materialize


def follow_chain(steps: DataFrame, key: str, reach: int) -> DataFrame:
    """Return the steps on the path that starts at position 0 for each key.

    Each step points from `start` to a greater position `end` and skips fewer than `reach` other
    steps. Positions are partitioned into blocks, so the path can enter a block only at one of its
    first `reach` steps. Each block is compressed to the exit position for each possible entry.
    The much shorter compressed chain is traversed recursively, and each block is then traversed
    from its actual entry point.
    """

    # Both UDFs are nested so that they are pickled by value when sent to the executors.
    def compress_paths(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("start", ascending=False)
        exits: dict[int, int] = {}
        for start, end in zip(block["start"], block["end"]):
            exits[start] = exits.get(end, end)
        entries = block.tail(reach)
        return entries.assign(end=entries["start"].map(exits))

    def traverse_block(block: pd.DataFrame) -> pd.DataFrame:
        end_by_start = dict(zip(block["start"], block["end"]))
        visited = block.loc[block["is_entry"], "start"].tolist()
        while visited and end_by_start[visited[-1]] in end_by_start:
            visited.append(end_by_start[visited[-1]])
        return block.loc[block["start"].isin(visited), [key, "start"]]

    steps = materialize(steps)
    max_start = steps.agg(F.max("start")).first()[0] or 0
    rows_per_block = max(get_rows_per_task(steps.sparkSession), 4 * reach)

    def find_visited_starts(level_steps: DataFrame, block_width: int) -> DataFrame:
        block_id = expr(f"start div {block_width}")
        if max_start < block_width:
            flagged = level_steps.withColumn("is_entry", col("start") == 0)
        else:
            compressed = materialize(
                level_steps.groupBy(key, block_id).applyInPandas(
                    compress_paths, level_steps.schema
                )
            )
            entries = find_visited_starts(
                compressed, block_width * (rows_per_block // reach)
            )
            entries = entries.withColumn("is_entry", lit(True))
            flagged = level_steps.join(entries, [key, "start"], "left").fillna(False)
        return flagged.groupBy(key, block_id).applyInPandas(
            traverse_block, level_steps.select(key, "start").schema
        )

    visited = find_visited_starts(steps.select(key, "start", "end"), rows_per_block)
    return steps.join(visited, [key, "start"], "left_semi")
