"""Find passages repeated across documents without shuffling every window of words.

A window's *anchor* (its minimizer) is the minimum hash of the word n-grams inside it, so equal
windows have equal anchors. Consecutive windows usually share an anchor and form a *segment* of
about twenty windows. Only segments are shuffled for the whole corpus:

1. Segments whose anchor occurs in only one document can't be repeats and are filtered out.
2. A segment that also occurs in an earlier document is a repeat in its entirety.
3. The remaining segments that still share an anchor are compared window by window.

Each comparison is an aggregation and a join that Spark can split, so a passage may occur in any
number of documents. Equality is based on two 64-bit hashes; `substrings` then matches the actual text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, struct, xxhash64

from tiffin.llm import arrays
from tiffin.llm.tasks import flat_map_batches, materialize_with_cleanup
from tiffin.llm.texts import Texts, iter_slice_ranges
from tiffin.operators.keyed import join_lookup

# Longer passages are split into overlapping ones to bound the depth of the matching automaton.
PASSAGE_WINDOWS = 256

TEXT_KEY = ["doc_id", "variant"]
_SOURCE_COLUMNS = ["source_id", "source_variant", "source_start", "windows"]
_SEGMENT_SCHEMA = (
    "doc_id long, variant long, start int, windows int, anchor long, content long"
)


def text_key() -> list[Column]:
    """Return `doc_id` and `variant`, a text hash that distinguishes rows with the same id."""
    return [col("doc_id").cast("long"), xxhash64("text").alias("variant")]


def find_repeated_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return the `text_key` columns, `source_id` and `passage` (space-joined words, as binary).

    Each passage is extracted from `source_id`, the first document containing it, and is repeated in
    `doc_id`. Together, a document's passages cover all its windows that occur in an earlier document.
    """
    texts = docs.select(*text_key(), "text")
    texts = texts.filter(col("doc_id").isNotNull())
    segments = materialize_with_cleanup(
        flat_map_batches(texts, partial(_split_into_segments, window), _SEGMENT_SCHEMA)
    )
    segments = materialize_with_cleanup(
        _with_first_occurrence(
            materialize_with_cleanup(_filter_shared_anchors(segments))
        )
    )
    is_repeat = col("doc_id") > col("source_id")

    originals = segments.filter(~is_repeat)
    sources = materialize_with_cleanup(
        join_lookup(texts, originals.select(*TEXT_KEY).distinct(), TEXT_KEY).distinct()
    )
    candidates = _with_spans(sources, _filter_shared_anchors(originals))
    windows = materialize_with_cleanup(
        flat_map_batches(
            candidates, partial(_expand_spans_to_windows, window), _SEGMENT_SCHEMA
        )
    )

    repeats = segments.unionByName(_with_first_occurrence(windows)).filter(is_repeat)
    merged_repeats = materialize_with_cleanup(_merge_adjacent_repeats(repeats))
    source_spans = merged_repeats.select(*_SOURCE_COLUMNS).toDF(
        *TEXT_KEY, "start", "windows"
    )
    passages = flat_map_batches(
        _with_spans(sources, source_spans),
        partial(_extract_passages, window),
        "source_id long, source_variant long, source_start int, windows int, passage binary",
    )
    return join_lookup(
        merged_repeats, materialize_with_cleanup(passages), _SOURCE_COLUMNS
    ).select(*TEXT_KEY, "source_id", "passage")


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    shared_anchors = (
        segments.groupBy("anchor").agg(is_shared).filter("is_shared").select("anchor")
    )
    return join_lookup(segments, shared_anchors, ["anchor"])


def _with_first_occurrence(segments: DataFrame) -> DataFrame:
    """Add the location of each segment's first occurrence."""
    location = struct(
        *(
            col(old).alias(new)
            for old, new in zip([*TEXT_KEY, "start"], _SOURCE_COLUMNS)
        )
    )
    join_keys = ["anchor", "content"]
    first_occurrences = (
        segments.groupBy(*join_keys)
        .agg(F.min(location).alias("first"))
        .select(*join_keys, "first.*")
    )
    return join_lookup(segments, first_occurrences, join_keys)


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each text to an array of its distinct spans. The text's length bounds the array size."""
    distinct_spans = collect_set(struct("start", "windows")).alias("spans")
    return texts.join(spans.groupBy(*TEXT_KEY).agg(distinct_spans), TEXT_KEY)


def _merge_adjacent_repeats(repeats: DataFrame) -> DataFrame:
    """Merge repeats that are adjacent in both their document and their source."""
    alignment_keys = [*TEXT_KEY, "source_id", "source_variant", "shift"]
    repeats = repeats.withColumn("shift", col("start") - col("source_start")).distinct()
    cumulative_windows = F.sum("windows").over(
        Window.partitionBy(*alignment_keys).orderBy("start")
    )
    skipped_windows = col("start") + col("windows") - cumulative_windows
    return (
        repeats.withColumn("skipped", skipped_windows)
        .groupBy(
            *alignment_keys, "skipped", floor(col("source_start") / PASSAGE_WINDOWS)
        )
        .agg(
            F.min("source_start").alias("source_start"),
            F.sum("windows").alias("windows"),
        )
        .withColumn("windows", col("windows").cast("int"))
        .select(*TEXT_KEY, *_SOURCE_COLUMNS)
    )


def _hash_windows(
    texts: Texts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word offset, and each window's anchor and hash indexed by its first word."""
    words = texts.words()
    hashes = words.hashes()
    ngram_size = max(window // 4, 1)
    anchors = arrays.window_minima(
        arrays.hash_windows(hashes, ngram_size), window - ngram_size + 1
    )
    return words.bounds, anchors.view(np.int64), arrays.hash_windows(hashes, window)


def _split_into_segments(window: int, batch: pa.RecordBatch) -> Iterator[list]:
    texts = Texts.of(batch["text"])
    for first_row, end_row in iter_slice_ranges(texts.bounds):
        word_offsets, anchors, hashes = _hash_windows(
            texts.between(first_row, end_row), window
        )
        counts = np.maximum(np.diff(word_offsets) - window + 1, 0)
        rows = arrays.run_indices(counts)
        starts = arrays.positions_in_run(counts)
        positions = word_offsets[rows] + starts
        is_segment_start = arrays.is_run_start(anchors[positions]) | (starts == 0)
        is_segment_start = (
            arrays.positions_in_run(arrays.run_lengths(is_segment_start))
            % PASSAGE_WINDOWS
            == 0
        )
        lengths = arrays.run_lengths(is_segment_start)
        content_hashes = arrays.hash_runs(hashes[positions], lengths).view(np.int64)
        keys = batch.select(TEXT_KEY).take(first_row + rows[is_segment_start]).columns
        yield [
            *keys,
            starts[is_segment_start],
            lengths,
            anchors[positions[is_segment_start]],
            content_hashes,
        ]


def _unpack_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start position and window count of every span."""
    starts, window_counts = batch["spans"].flatten().flatten()
    rows = arrays.run_indices(batch["spans"].value_lengths().to_numpy())
    return rows, starts.to_numpy(), window_counts.to_numpy()


def _expand_spans_to_windows(window: int, batch: pa.RecordBatch) -> Iterator[list]:
    texts = Texts.of(batch["text"])
    for first_row, end_row in iter_slice_ranges(texts.bounds):
        word_offsets, anchors, hashes = _hash_windows(
            texts.between(first_row, end_row), window
        )
        rows, starts, counts = _unpack_spans(batch[first_row:end_row])
        rows = np.repeat(rows, counts)
        starts = np.repeat(starts, counts) + arrays.positions_in_run(counts)
        positions = word_offsets[rows] + starts
        keys = batch.select(TEXT_KEY).take(first_row + rows).columns
        yield [
            *keys,
            starts,
            np.ones_like(starts),
            anchors[positions],
            hashes[positions].view(np.int64),
        ]


def _extract_passages(window: int, batch: pa.RecordBatch) -> Iterator[list]:
    texts = Texts.of(batch["text"])
    for first_row, end_row in iter_slice_ranges(texts.bounds):
        words = [texts.text(row).split() for row in range(first_row, end_row)]
        rows, starts, counts = _unpack_spans(batch[first_row:end_row])
        ends = starts + counts + window - 1
        for first_span, end_span in iter_slice_ranges(arrays.run_offsets(counts)):
            span_slice = slice(first_span, end_span)
            spans = zip(rows[span_slice], starts[span_slice], ends[span_slice])
            passages = [b" ".join(words[row][start:stop]) for row, start, stop in spans]
            keys = batch.select(TEXT_KEY).take(first_row + rows[span_slice]).columns
            yield [*keys, starts[span_slice], counts[span_slice], passages]
