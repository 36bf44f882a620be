r"""A reversible chat template with a loss mask, using only built-in Spark SQL functions.

    ### user: What closes a turn?</turn>
    ### assistant: The string \E does.</turn>

Delimiters in roles and message text are escaped, so a message cannot inject a turn.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    floor,
    length,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
)

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Escape sequences for reserved strings in message text and roles. Escape the backslash first.
TEXT_ESCAPES = {"\\": r"\B", "###": r"\H", "</turn>": r"\E"}
ROLE_ESCAPES = {**TEXT_ESCAPES, ":": r"\C"}

MAX_TURNS_PER_PART = 1024


def format_conversations(
    turns: DataFrame,
    trained_role: str = "assistant",
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Format each `tree_id` and `branch` from `select_best_branches` as `text` and `loss_spans`.

    Each conversation is one row, unless it exceeds `part_turns` turns. It is then split into
    `n_parts` rows that separate tasks can format. Concatenate them by the zero-based `part` to get
    the full text.

    A loss span locates one escaped message from `trained_role` in its row's text, as a zero-based
    `start` and a `length` in UTF-8 bytes. Null roles and texts are treated as empty, and text is
    never truncated. Other columns are ignored.
    """
    part_keys = ["tree_id", "branch", "part", "n_parts"]
    turns = turns.select(
        "tree_id",
        "branch",
        floor(col("turn") / part_turns).alias("part"),
        ceil(col("branch_turns") / part_turns).alias("n_parts"),
        "branch_score",
        "turn",
        col("role").eqNullSafe(trained_role).alias("is_trained"),
        concat(lit(TURN_START), _escape("role", ROLE_ESCAPES), lit(ROLE_END)).alias(
            "head"
        ),
        _escape("text", TEXT_ESCAPES).alias("body"),
    )
    body_length = octet_length("body")
    running_window = Window.partitionBy(*part_keys).orderBy("turn")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end_offset = F.sum(octet_length("head") + body_length + len(TURN_END)).over(
        running_window
    )
    body_offset = end_offset - len(TURN_END) - body_length
    formatted_turn = struct(
        struct(body_offset.alias("start"), body_length.alias("length")).alias("span"),
        "is_trained",
        concat("head", "body", lit(TURN_END)).alias("text"),
    )
    grouped_turns = turns.withColumn("turn", formatted_turn).groupBy(*part_keys)
    score = first("branch_score").alias("branch_score")
    return grouped_turns.agg(
        score, sort_array(collect_list("turn")).alias("turns")
    ).select(
        *part_keys,
        "branch_score",
        array_join("turns.text", "").alias("text"),
        F.filter("turns", lambda turn: turn["is_trained"])["span"].alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into the `role` and original `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, ROLE_END, 1)
        role = substr(header, lit(len(TURN_START) + 1))
        body = substr(turn, length(header) + len(ROLE_END) + 1)
        return struct(
            _unescape(role, ROLE_ESCAPES).alias("role"),
            _unescape(body, TEXT_ESCAPES).alias("text"),
        )

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated in order without a separator."""

    def concat_spans(text_bytes: Column) -> Column:
        extract_span = lambda span: substring(
            text_bytes, span["start"] + 1, span["length"]
        ).cast("string")
        return array_join(transform(loss_spans, extract_span), "")

    # The single-element array makes Spark cast the text to binary once instead of once per span.
    return _unescape(
        transform(array(text.cast("binary")), concat_spans)[0], TEXT_ESCAPES
    )


def _escape(column: str, escapes: Mapping[str, str]) -> Column:
    text = coalesce(column, lit(""))
    for reserved, escaped in escapes.items():
        text = replace(text, lit(reserved), lit(escaped))
    return text


def _unescape(text: Column, escapes: Mapping[str, str]) -> Column:
    for reserved, escaped in reversed(escapes.items()):
        text = replace(text, lit(escaped), lit(reserved))
    return text
