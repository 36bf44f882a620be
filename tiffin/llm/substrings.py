"""Substring deduplication with sharded Aho-Corasick automata.

A single automaton of all repeated passages would not fit in executor memory, and scanning every
document against every shard would be quadratic in corpus size. Instead, each passage is routed to
the documents that may contain it, and a task builds an automaton for each shard of its documents
from their candidate passages. Each document is scanned with its shard's automaton to find all
occurrences. Only byte-exact matches are removed.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, struct, when

from tiffin.llm.arrays import run_offsets
from tiffin.llm.passages import TEXT_KEY, find_repeated_passages, text_key
from tiffin.llm.tasks import make_batch_udf, materialize_result
from tiffin.llm.texts import Texts, iter_slice_ranges
from tiffin.operators.keyed import join_lookup

AUTOMATON_BYTES = 256 << 10

_RESULT_SCHEMA = "struct<text: binary, n_words: long, n_removed: long>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, automaton_bytes: int = AUTOMATON_BYTES
) -> DataFrame:
    """Remove from `text` every `window`-word sequence that also occurs under a smaller `doc_id`.

    Adds or replaces `n_words` (before removal) and `n_removed`. Words are split on ASCII whitespace
    and compared exactly, and windows are matched against the original input. Each word is removed
    with its trailing whitespace. All other text is preserved, and long texts are never truncated.

    Each input row is returned once, with its other columns. Null and empty texts have no words and
    are unchanged. Rows with the same `doc_id` are not deduplicated against each other, and rows
    with a null `doc_id` are neither modified nor used as a source of matches.
    """
    passage_set = collect_set(struct("passage", "source_id")).alias("passages")
    candidates = materialize_result(
        docs.sparkSession,
        lambda: find_repeated_passages(docs, window)
        .groupBy(*TEXT_KEY)
        .agg(passage_set),
    )
    df = docs.select(*text_key(), struct("*").alias("row"))
    remove_udf = make_batch_udf(
        lambda *columns: _remove_passages(*columns, automaton_bytes), _RESULT_SCHEMA
    )
    result = remove_udf("doc_id", "row.text", "passages").alias("result")
    df = join_lookup(df, candidates, TEXT_KEY, "left").select("row", result)
    text = when(col("result.n_removed") > 0, col("result.text").cast("string"))
    row = col("row").withField("text", coalesce(text, "row.text"))
    for name in ("n_words", "n_removed"):
        row = row.withField(name, col("result")[name])
    return df.select(row.alias("row")).select("row.*")


def _remove_passages(
    doc_ids: pa.Array, column: pa.Array, candidates: pa.Array, automaton_bytes: int
) -> pa.Array:
    texts = Texts.of(column)
    doc_ids = doc_ids.to_pylist()
    results = []
    for start, stop in iter_slice_ranges(texts.bounds):
        shard = texts.between(start, stop)
        words = shard.words()
        word_offsets = words.bounds
        is_removed = np.zeros(len(words.starts), bool)
        for automaton in _build_automata(
            candidates[start:stop].flatten(), automaton_bytes
        ):
            for row, doc_id in enumerate(doc_ids[start:stop]):
                doc_mask = is_removed[word_offsets[row] : word_offsets[row + 1]]
                for match_start, match_end, source_id in _find_matches(
                    automaton, shard.text(row)
                ):
                    if doc_id is not None and source_id < doc_id:
                        doc_mask[match_start:match_end] = True
        n_removed = np.diff(run_offsets(is_removed)[word_offsets])
        deduped_texts = [None] * len(shard)
        for row in np.flatnonzero(n_removed):
            word_slice = slice(word_offsets[row], word_offsets[row + 1])
            word_starts = words.starts[word_slice] - shard.bounds[row]
            deduped_texts[row] = _remove_words(
                shard.between(row, row + 1).data, word_starts, is_removed[word_slice]
            )
        columns = [pa.array(deduped_texts, pa.binary()), words.counts, n_removed]
        results.append(
            pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
        )
    return pa.concat_arrays(results)


def _to_padded_string(words: bytes) -> str:
    """Decode one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _build_automata(
    candidates: pa.StructArray, automaton_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata mapping each passage to its word count and smallest source id."""
    source_ids: dict[bytes, int] = {}
    for passage, source_id in zip(
        *(field.to_pylist() for field in candidates.flatten())
    ):
        source_ids[passage] = min(source_id, source_ids.get(passage, source_id))
    passages = list(source_ids)
    for start, stop in iter_slice_ranges(
        run_offsets([len(passage) for passage in passages]), automaton_bytes
    ):
        automaton = ahocorasick.Automaton()
        for passage in passages[start:stop]:
            automaton.add_word(
                _to_padded_string(passage),
                (passage.count(b" ") + 1, source_ids[passage]),
            )
        automaton.make_automaton()
        yield automaton


def _find_matches(
    automaton: ahocorasick.Automaton, text: bytes
) -> Iterator[tuple[int, int, int]]:
    """Yield the word range and source document id of each passage found in `text`."""
    normalized_text = _to_padded_string(b" ".join(text.split()))
    words_read, position = 0, 0
    for end_index, (word_count, source_id) in automaton.iter(normalized_text):
        words_read += normalized_text.count(" ", position, end_index)
        position = end_index
        yield words_read - word_count, words_read, source_id


def _remove_words(
    text: np.ndarray, word_starts: np.ndarray, is_removed: np.ndarray
) -> bytes:
    lengths = np.diff(word_starts, prepend=0, append=len(text))
    return text[np.repeat(np.append(True, ~is_removed), lengths)].tobytes()
