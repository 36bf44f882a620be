"""Select conversations from reply trees.

Each message has a `tree_id`, a `message_id` within that tree, the `parent_id` of the message it
replies to, a `role`, a `text` and a `score`. Paths are found by pointer doubling, so a tree of depth
d takes about 2 log2(d) self-joins. These joins carry only ids and scores.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnull,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from tiffin.llm.tasks import materialize_with_cleanup, materialize_result
from tiffin.operators.keyed import first_per_key, top_n_per_key, join_as_struct
from tiffin.operators.sequences import add_window_columns, count_before
from tiffin.storage.scratch import materialize_and_count

_MESSAGE_KEY = ["tree_id", "message_id"]
_BRANCH_COLUMNS = ["tree_id", "branch", "branch_score", "branch_turns"]


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into linear reply chains.

    Every row, including duplicates, becomes a reply to the previous one. Ties on turn are broken by
    role and text, null turns sort last, and rows with a null `conv_id` form one conversation. Null
    text becomes empty. Numbering of very long conversations is distributed across tasks.
    """
    sort_columns = {
        "lacks_turn": isnull("turn"),
        "turn": col("turn"),
        "lacks_role": isnull("role"),
        "role": col("role"),
        "text": coalesce("text", lit("")),
        "copy": monotonically_increasing_id(),
    }
    df = turns.select(
        "conv_id", *(column.alias(name) for name, column in sort_columns.items())
    )
    return add_window_columns(
        df, ["conv_id"], list(sort_columns), parent_id=count_before()
    ).select(
        col("conv_id").alias("tree_id"),
        (col("parent_id") + 1).alias("message_id"),
        "parent_id",
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def select_best_branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Select the messages on each tree's top `per_tree` root-to-leaf paths by mean score.

    Returns `tree_id`, `branch` (1-based rank), `branch_score`, `branch_turns`, `turn` (0-based),
    `message_id`, `role` and `text`. Ties are broken by longest path, then by smallest leaf id.

    A null score is treated as 0, and a null `tree_id` is a valid key. A message whose parent is
    null or missing is a root. Messages with a null id or a cycle among their ancestors are
    excluded. Rows with the same id are deduplicated, keeping the highest score. Other columns are
    ignored.
    """
    score = coalesce(col("score").cast("double"), lit(0.0)).alias("score")
    messages = messages.select(*_MESSAGE_KEY, "parent_id", "role", "text", score)
    order_by = [desc("score"), "parent_id", "role", "text"]
    messages = materialize_with_cleanup(
        first_per_key(messages.dropna(subset="message_id"), _MESSAGE_KEY, order_by)
    )
    paths = materialize_result(
        messages.sparkSession, lambda: _find_best_paths(messages, per_tree)
    )
    joined = join_as_struct(
        paths, messages.select(*_MESSAGE_KEY, "role", "text"), _MESSAGE_KEY, "inner"
    )
    return joined.select(*paths.columns, "other.role", "other.text")


def _find_best_paths(messages: DataFrame, per_tree: int) -> DataFrame:
    """Select the top-ranked leaves, then add their ancestors by binary lifting."""
    *ancestor_tables, path_totals = _build_ancestor_tables(messages)
    parents = messages.select(
        "tree_id", col("parent_id").alias("message_id")
    ).distinct()
    leaves = join_as_struct(
        path_totals.filter(col("ancestor").isNull()), parents, _MESSAGE_KEY, "left_anti"
    )
    steps = col("steps")
    leaves = leaves.withColumns(
        {"branch_score": col("total") / steps, "branch_turns": steps}
    )
    order_by = [desc("branch_score"), desc("steps"), "message_id"]
    paths = top_n_per_key(leaves, ["tree_id"], order_by, per_tree).withColumnRenamed(
        "place", "branch"
    )
    paths = materialize_with_cleanup(
        paths.select(*_BRANCH_COLUMNS, (steps - 1).alias("turn"), "message_id")
    )

    for ancestor_table in reversed(ancestor_tables):
        edges = ancestor_table.filter(col("ancestor").isNotNull()).select(
            *_MESSAGE_KEY, "ancestor", "steps"
        )
        ancestors = join_as_struct(paths, edges, _MESSAGE_KEY, "inner")
        turn = col("turn") - col("other.steps")
        paths = materialize_with_cleanup(
            paths.union(ancestors.select(*_BRANCH_COLUMNS, turn, "other.ancestor"))
        )
    return paths


def _build_ancestor_tables(messages: DataFrame) -> list[DataFrame]:
    """Build tables of each message's `ancestor` 1, 2, 4, ... `steps` up, or null past the root.

    `total` is the sum of the traversed messages' scores. In the last table, every path that leads
    to a root is fully resolved.
    """
    ancestor_table = messages.select(
        *_MESSAGE_KEY,
        col("parent_id").alias("ancestor"),
        lit(1).cast("long").alias("steps"),
        col("score").alias("total"),
    )
    ancestor_tables, prev_unresolved_count = [], None
    while True:
        is_unresolved = col("ancestor").isNotNull()
        ancestor_table, unresolved_count = materialize_and_count(
            ancestor_table, is_unresolved
        )
        ancestor_tables.append(ancestor_table)
        if unresolved_count in (0, prev_unresolved_count):
            return ancestor_tables
        prev_unresolved_count = unresolved_count
        next_hops = ancestor_table.toDF("tree_id", "ancestor", "next", "steps", "total")
        extended = join_as_struct(
            ancestor_table.filter(is_unresolved), next_hops, ["tree_id", "ancestor"]
        ).select(
            *_MESSAGE_KEY,
            "other.next",
            col("steps") + zeroifnull("other.steps"),
            col("total") + zeroifnull("other.total"),
        )
        ancestor_table = ancestor_table.filter(~is_unresolved).union(extended)
