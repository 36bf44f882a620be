"""Derive validity intervals from versioned rows and run point-in-time lookups against them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from tiffin.functions import times
from tiffin.operators.keyed import join_lookup, matching, top_n_per_key, anti_join
from tiffin.operators.partitions import is_small
from tiffin.operators.sequences import (
    add_window_columns,
    max_before,
    next_row,
    count_before,
)
from tiffin.storage.scratch import materialize, materialize_and_count

INTERVALS_PER_ROW_SETTING = "spark.tiffin.intervalsPerRow"
DEFAULT_INTERVALS_PER_ROW = 128


def add_active_to(
    versions: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `active_to`: the key's next `active_from` in `order`, or `OPEN_END` for its last row."""
    with_next = add_window_columns(versions, key, order, _next=next_row("active_from"))
    active_to = coalesce("_next.active_from", times.literal(times.OPEN_END))
    return with_next.select(*versions.columns, active_to.alias("active_to"))


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    value: Column,
    include_start: bool = False,
) -> DataFrame:
    """Look up the versions of each row's `key` that are active at its `time_col` timestamp.

    A version is active strictly between `active_from` and `active_to`; `include_start` makes the
    lower bound inclusive. Versions may overlap. Each input row is returned exactly once, with
    `matches` (the number of active versions) and `match` (their minimum `value`, or null).

    A range join would compare each row with every version of its key. Instead, keys with few
    versions are joined to a short array, and hot keys are looked up in a sorted timeline. As long
    as the paged timelines can be broadcast, `df` is evaluated once and never sorted.
    """
    spark = df.sparkSession
    limit = int(
        spark.conf.get(INTERVALS_PER_ROW_SETTING, str(DEFAULT_INTERVALS_PER_ROW))
    )
    start = col("active_from")
    intervals = versions.select(
        key,
        value.alias("value"),
        (start if include_start else start + lit(times.MICROSECOND)).alias("start"),
        col("active_to").alias("end"),
    ).filter(col(key).isNotNull() & (col("start") < col("end")))

    # Collecting limit + 1 intervals is enough to detect a hot key that needs a timeline.
    interval_arrays = (
        top_n_per_key(intervals, [key], ["start"], limit + 1)
        .groupBy(key)
        .agg(
            sort_array(collect_list(struct("value", "start", "end"))).alias(
                "_intervals"
            )
        )
    )
    is_hot_key = F.size("_intervals") > limit
    interval_arrays, hot_key_count = materialize_and_count(interval_arrays, is_hot_key)
    if not hot_key_count:
        return _lookup_in_arrays(df, interval_arrays, key, time_col)

    hot_keys = materialize(interval_arrays.filter(is_hot_key).select(key))
    timeline = _build_timeline(matching(intervals, hot_keys, [key]), key)
    timeline, overflow_count = materialize_and_count(
        timeline, col("stretch") >= limit**2
    )
    if not overflow_count and is_small(timeline):
        partial_result = _lookup_in_arrays(
            df, interval_arrays.filter(~is_hot_key), key, time_col
        )
        return _lookup_in_pages(partial_result, timeline, key, time_col, limit)
    return _lookup_in_arrays(
        anti_join(df, hot_keys, [key]), interval_arrays, key, time_col
    ).unionByName(
        _lookup_in_timeline(
            materialize(matching(df, hot_keys, [key])), timeline, key, time_col
        )
    )


def _lookup_in_arrays(
    df: DataFrame, interval_arrays: DataFrame, key: str, time_col: str
) -> DataFrame:
    active_intervals = F.filter(
        "_intervals",
        lambda i: (i["start"] <= col(time_col)) & (col(time_col) < i["end"]),
    )
    joined = join_lookup(df, interval_arrays, [key], "left").withColumn(
        "_found", active_intervals
    )
    return joined.select(
        *df.columns,
        get("_found", 0)["value"].alias("match"),
        coalesce(array_size("_found"), lit(0)).cast("bigint").alias("matches"),
    )


def _build_timeline(intervals: DataFrame, key: str) -> DataFrame:
    """Precompute the lookup result that applies from each of a key's interval boundaries onward.

    The segments between boundaries are numbered. As in a segment tree, each interval decomposes
    into at most two aligned blocks per power of two, and each segment reads its one enclosing
    block per level. Heavily overlapping intervals therefore produce O(n log n) rows, not O(n^2).
    """
    grouped = intervals.groupBy(key, "start", "end")
    spans = materialize(
        grouped.agg(F.min("value").alias("match"), count("*").alias("matches"))
    )
    boundaries = spans.select(
        key, explode(array("start", "end")).alias("edge")
    ).distinct()
    segments = materialize(
        add_window_columns(boundaries, [key], ["edge"], stretch=count_before())
    )
    spans = materialize(
        spans.join(segments.toDF(key, "start", "low"), [key, "start"]).join(
            segments.toDF(key, "end", "high"), [key, "end"]
        )
    )
    max_width = spans.agg(F.max(col("high") - col("low"))).first()[0]
    level = explode(lit(list(range(max_width.bit_length())))).alias("level")
    aggregations = [F.min("match").alias("match"), F.sum("matches").alias("matches")]

    first = expr("shiftright(low - 1, level) + 1")
    stop = expr("shiftright(high, level)")
    unpaired_blocks = array(when(first % 2 == 1, first), when(stop % 2 == 1, stop - 1))
    blocks = (
        spans.select("*", level)
        .filter(first < stop)
        .withColumn("block", explode(array_compact(unpaired_blocks)))
        .groupBy(key, "level", "block")
        .agg(*aggregations)
    )
    return (
        segments.select("*", level)
        .withColumn("block", expr("shiftright(stretch, level)"))
        .join(blocks, [key, "level", "block"], "left")
        .groupBy(key, "edge", "stretch")
        .agg(*aggregations)
    )


def _lookup_in_pages(
    df: DataFrame, timeline: DataFrame, key: str, time_col: str, size: int
) -> DataFrame:
    """Fill in hot key results by finding each row's page, then the last boundary up to its time."""

    def find_boundary_index(boundaries_col: str) -> Column:
        return (
            array_size(
                F.filter(boundaries_col, lambda boundary: boundary <= col(time_col))
            )
            - 1
        )

    boundaries = sort_array(collect_list(struct("edge", "match", "matches"))).alias(
        "_edges"
    )
    pages = materialize(
        timeline.groupBy(key, expr(f"int(stretch div {size}) _page")).agg(boundaries)
    )
    page_starts = collect_list(get("_edges", 0)["edge"]).alias("_starts")
    with_page = join_lookup(
        df, materialize(pages.groupBy(key).agg(page_starts)), [key], "left"
    )
    with_page = with_page.select(
        *df.columns, find_boundary_index("_starts").alias("_page")
    )
    lookup_result = get("_edges", find_boundary_index("_edges.edge"))
    with_result = join_lookup(with_page, pages, [key, "_page"], "left").withColumn(
        "_answer", lookup_result
    )
    coalesced_cols = {
        name: coalesce(f"_answer.{name}", name) for name in ("match", "matches")
    }
    return with_result.withColumns(coalesced_cols).select(*df.columns)


def _lookup_in_timeline(
    df: DataFrame, timeline: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Union the rows with the timeline boundaries and forward-fill lookup results in time order."""
    boundaries = timeline.select(
        key,
        col("edge").alias(time_col),
        lit(-1).alias("_serial"),
        struct("edge", "match", "matches").alias("_answer"),
    )
    with_row_id = df.withColumn("_serial", monotonically_increasing_id())
    combined = with_row_id.unionByName(boundaries, allowMissingColumns=True)
    with_result = add_window_columns(
        combined, [key], [time_col, "_serial"], _found=max_before(col("_answer"))
    )
    return with_result.filter(col("_serial") >= 0).select(
        *df.columns, "_found.match", coalesce("_found.matches", lit(0)).alias("matches")
    )
