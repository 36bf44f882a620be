"""Language identification using prediction by partial matching (PPM).

See Cleary and Witten (1984), and Moffat (1990) for escape method C with exclusion. Each language
has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which
it was observed, after an escape from each longer context. Counts are not updated during encoding,
and the predicted language is the one that encodes the text in the fewest bits.

An n-gram is a byte and its context, packed into an integer with that byte in the lowest eight bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, lit, posexplode, when

from tiffin.llm.arrays import find_in_sorted
from tiffin.llm.tasks import flat_map_batches, materialize_with_cleanup, make_text_udf
from tiffin.llm.texts import Texts
from tiffin.operators.keyed import join_lookup
from tiffin.storage.scratch import scratch_scope

UNDETERMINED = "und"

# Pads the context before the start of a text. This byte never occurs in UTF-8.
START_BYTE = 0xFF

_MAX_ORDER = 6
_COUNT_BATCH_BYTES = 2 << 20
_PREDICTION_SCHEMA = "struct<language: string, probability: double, bits: double>"


@dataclass(frozen=True)
class _ContextLevel:
    """All contexts of one length, with the cost in bits of encoding a byte or an escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """Static PPM statistics for one language."""

    def __init__(self, ngram_counts: list[tuple[np.ndarray, np.ndarray]]):
        """Build the tree from sorted n-grams and counts for each context length, starting at 0."""
        self.levels: list[_ContextLevel] = []
        for length, (ngrams, counts) in enumerate(ngram_counts):
            contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
            escape_counts = np.bincount(context_indices)
            totals = np.bincount(context_indices, counts) + escape_counts
            # An escape excludes this context's bytes, so remove their probability mass from the shorter context.
            excluded_mass = np.bincount(context_indices, np.exp2(-self.bits(ngrams)))
            gram_bits = np.log2(totals[context_indices] / counts)
            escape_bits = np.log2(totals / escape_counts * (1 - excluded_mass))
            self.levels.append(_ContextLevel(ngrams, gram_bits, contexts, escape_bits))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & _ngram_mask(length)
            is_seen, indices = find_in_sorted(level.grams, suffixes)
            bits[pending[is_seen]] += level.gram_bits[indices]
            pending = pending[~is_seen]
            has_context, indices = find_in_sorted(
                level.contexts, suffixes[~is_seen] >> 8
            )
            bits[pending[has_context]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the code length in bits for each text (rows) and language (columns)."""
        ngrams = pa.array(_extract_ngrams(texts, self.order)).dictionary_encode()
        unique_ngrams = ngrams.dictionary.to_numpy()
        indices = ngrams.indices.to_numpy().astype(np.intp)
        non_empty = np.flatnonzero(np.diff(texts.bounds))
        bits = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            bits[non_empty, column] = np.add.reduceat(
                tree.bits(unique_ngrams)[indices], texts.bounds[non_empty]
            )
        return bits


@scratch_scope()
def fit_languages(
    docs: DataFrame, order: int = 3, max_nodes: int = 2_000_000
) -> LanguageModel:
    """Fit a model with contexts of up to `order` bytes on the full `text` of rows with a `lang`.

    All rows are counted, including duplicates. The model holds at most `max_nodes` n-grams, split
    equally among the languages. A tree that exceeds its budget has its rarest n-grams pruned, and
    their bytes fall back to a shorter context.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    labelled_docs = docs.select("lang", "text").dropna()
    ngram_counts = flat_map_batches(
        labelled_docs,
        partial(_count_ngrams, order),
        "lang string, gram long, seen long",
    )
    ngram_counts = ngram_counts.groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
    masks = array(
        *(lit(_ngram_mask(length)).cast("long") for length in range(order + 1))
    )
    nodes = materialize_with_cleanup(
        ngram_counts.select("*", posexplode(masks).alias("length", "mask"))
        .groupBy("lang", "length", col("gram").bitwiseAND(col("mask")).alias("gram"))
        .agg(F.sum("seen").alias("seen"))
    )
    retained_nodes = (
        _prune_rare_nodes(nodes, max_nodes).toArrow().sort_by("gram").to_pandas()
    )
    trees = {}
    for language, language_nodes in retained_nodes.groupby("lang"):
        levels = (
            language_nodes[language_nodes["length"] == length]
            for length in range(order + 1)
        )
        trees[language] = ContextTree(
            [level[["gram", "seen"]].to_numpy().T for level in levels]
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, its probability `score`, and its code length `code_bits`.

    Each row is classified independently from its full `text`. A text that is null or has no letters
    gets `und` with score 0 and null bits, as does every text if the model is empty. Ties between
    languages are broken alphabetically.
    """
    prediction = lit(None).cast(_PREDICTION_SCHEMA)
    if model.trees:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
        prediction = make_text_udf(
            lambda texts: _predict_languages(broadcast_model.value, texts),
            _PREDICTION_SCHEMA,
        )("text")
    # Store the prediction in `lang_pred`, which is overwritten next, to avoid a temporary column.
    docs = docs.withColumn("lang_pred", when(col("text").rlike(r"\p{L}"), prediction))
    return docs.withColumns(
        {
            "lang_pred": coalesce("lang_pred.language", lit(UNDETERMINED)),
            "score": coalesce("lang_pred.probability", lit(0.0)),
            "code_bits": col("lang_pred.bits"),
        }
    )


def _predict_languages(model: LanguageModel, texts: Texts) -> pa.Array:
    bits = model.code_lengths(texts)
    min_bits = bits.min(axis=1)
    probability = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    language = pa.array(list(model.trees)).take(bits.argmin(axis=1))
    return pa.StructArray.from_arrays(
        [language, probability, min_bits], ["language", "probability", "bits"]
    )


def _ngram_mask(context_length: int) -> int:
    return (1 << 8 * (context_length + 1)) - 1


def _extract_ngrams(texts: Texts, order: int) -> np.ndarray:
    ngrams = texts.data.astype(np.int64)
    lagged_bytes = texts.data
    starts = texts.bounds[texts.bounds < len(texts.data)]
    for lag in range(1, order + 1):
        lagged_bytes = np.roll(lagged_bytes, 1)
        lagged_bytes[starts] = START_BYTE
        ngrams |= np.left_shift(lagged_bytes, 8 * lag, dtype=np.int64)
    return ngrams


def _count_ngrams(order: int, batch: pa.RecordBatch) -> Iterator[list]:
    languages = batch["lang"].dictionary_encode()
    for language_index, language in enumerate(languages.dictionary):
        language_texts = batch["text"].filter(
            languages.indices.to_numpy() == language_index
        )
        for texts in Texts.of(language_texts).slices(
            _COUNT_BATCH_BYTES, len(language_texts)
        ):
            ngrams, counts = (
                pa.array(_extract_ngrams(texts, order)).value_counts().flatten()
            )
            yield [pa.repeat(language, len(ngrams)), ngrams, counts]


def _prune_rare_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Prune each language's nodes at the lowest power-of-two count threshold that fits its budget.

    An n-gram is never more frequent than its suffixes, so the remaining nodes still form a tree.
    """
    nodes = nodes.withColumn("tier", F.length(F.bin("seen")))
    tiers = materialize_with_cleanup(nodes.groupBy("lang", "tier").count())
    node_budget = max_nodes // max(tiers.select("lang").distinct().count(), 1)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("tier"))
    )
    retained_tiers = tiers.withColumn("count", cumulative_count).where(
        col("count") <= node_budget
    )
    return join_lookup(nodes, retained_tiers, ["lang", "tier"]).drop("tier", "count")
