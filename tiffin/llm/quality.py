"""Quality scoring by k-nearest-neighbour voting in a latent semantic space.

A text's terms are its words, word shapes, and the repeat distances of words and bigrams, so the
space separates prose from lists, symbol noise and repetitive text, as well as separating topics.
TF-IDF vectors are projected onto the top singular vectors of the labelled examples. The example
vectors are broadcast, and each document's exact cosine similarity to them is computed in blocks.
The nearest examples vote with their labels, weighted by similarity. Scoring needs no shuffle.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import log

from tiffin.llm.arrays import GOLDEN_RATIO_64, mix64, run_indices
from tiffin.llm.corpus import get_mean_labels, sample_texts
from tiffin.llm.tasks import flat_map_batches, make_text_udf
from tiffin.llm.texts import Texts, Words
from tiffin.storage.scratch import scratch_scope

THRESHOLD = 0.5

# Term vector layout: hashed words, hashed word shapes, and word and bigram repeat distances.
_WORD_TERMS = 1024
_SHAPE_TERMS = 480
_GAP_TERMS = 16
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + 2 * _GAP_TERMS

# Word shapes map each byte to its character class; only punctuation maps to itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
for _first, _last in (b"az", b"AZ", b"09"):
    _BYTE_CLASSES[_first : _last + 1] = _first
_BYTE_CLASSES[0x80:] = ord("a")

_BLOCK_ROWS = 128
_POWER_ITERATIONS = 4
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A projection from term vectors to the latent space, and labelled unit vectors in that space."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent_vectors(self, texts: Texts) -> np.ndarray:
        """Embed each text as a unit vector, or as a zero vector if it has no words."""
        return _normalize_rows(term_vectors(texts) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean label of each vector's k nearest neighbours, including ties."""
        scores = np.full(len(vectors), THRESHOLD)
        kth = -min(self.neighbours, len(self.labels))
        for start in range(0, len(vectors) if kth else 0, _BLOCK_ROWS):
            similarities = vectors[start : start + _BLOCK_ROWS] @ self.examples.T
            kth_similarity = np.partition(similarities, kth, axis=1)[:, [kth]]
            rows, neighbour_indices = np.nonzero(
                similarities > np.maximum(kth_similarity - _EPSILON, _EPSILON)
            )
            weights = similarities[rows, neighbour_indices]
            votes = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(similarities)
            )
            total_weight = np.bincount(rows, weights, len(similarities))
            np.divide(
                votes,
                total_weight,
                out=scores[start : start + _BLOCK_ROWS],
                where=total_weight > 0,
            )
        return scores.round(9)

    def scores(self, texts: Texts) -> pa.Array:
        """Return the quality score of each text."""
        has_words = texts.words().counts > 0
        return pa.array(self.vote(self.latent_vectors(texts)) * has_words)


@scratch_scope()
def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 7,
) -> QualityModel:
    """Fit a model on the full texts of at most `max_examples` documents with a `label` of 0 or 1.

    `max_examples` also bounds the size of the broadcast model. IDF weights are computed over all of
    `docs`. A document with several labels gets their mean and counts as one example, even if its
    row is duplicated. Null ids and labels are ignored, and other columns are not read.
    """
    idf = _inverse_document_frequencies(docs)
    sample = sample_texts(docs, get_mean_labels(docs, labels), max_examples, "quality")
    term_matrix, example_labels = _collect_examples(sample)
    term_matrix *= idf
    components = _top_singular_vectors(_normalize_rows(term_matrix), dimensions)
    examples = _normalize_rows(np.einsum("et,td->ed", term_matrix, components))
    return QualityModel(idf[:, None] * components, examples, example_labels, neighbours)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return a quality score from 0 to 1, computed on the full text regardless of length.

    A text that is null or has no words scores 0. A text that is similar to no example scores 0.5,
    including when the model has no examples.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return make_text_udf(lambda texts: broadcast_model.value.scores(texts), "double")(
        text
    )


def term_vectors(texts: Texts) -> np.ndarray:
    """Return the square root of each term's count in each text."""
    words = texts.words()
    rows = run_indices(words.counts)
    hashes = words.hashes()
    salted_hashes = mix64(hashes + rows.view(np.uint64))
    feature_groups = [
        (_WORD_TERMS, hashes),
        (_SHAPE_TERMS, _hash_word_shapes(words)),
        (_GAP_TERMS, _log_repeat_distances(salted_hashes)),
        (
            _GAP_TERMS,
            _log_repeat_distances(
                salted_hashes + _lag_hashes(salted_hashes, words) * GOLDEN_RATIO_64
            ),
        ),
    ]
    counts = [
        np.bincount(
            rows * width + (terms % width).astype(np.int64),
            minlength=len(texts) * width,
        )
        for width, terms in feature_groups
    ]
    return np.sqrt(
        np.hstack([part.reshape(len(texts), -1) for part in counts]), dtype=np.float32
    )


def _collect_examples(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sample's term vectors and labels, ordered by `doc_id`.

    The vectors are sparse, so they are compressed for transfer to the driver.
    """
    compress = lambda texts: pa.array(
        [zlib.compress(row, 1) for row in term_vectors(texts)]
    )
    compressed_terms = make_text_udf(compress, "binary")("text")
    rows = sorted(sample.select("doc_id", "label", compressed_terms).collect())
    term_matrix = np.empty((len(rows), _NUM_TERMS), np.float32)
    for vector, (*_, compressed) in zip(term_matrix, rows):
        vector[:] = np.frombuffer(zlib.decompress(compressed), np.float32)
    return term_matrix, np.array([row["label"] for row in rows])


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's shape: the classes of its first and last bytes and its log-scaled length."""
    first_class = _BYTE_CLASSES[words.data[words.starts]]
    last_class = _BYTE_CLASSES[words.data[words.ends - 1]]
    length_bucket = _bit_lengths(words.ends - words.starts).astype(np.uint64)
    return mix64((length_bucket * 256 + first_class) * 256 + last_class)


def _lag_hashes(hashes: np.ndarray, words: Words) -> np.ndarray:
    previous = np.append(np.uint64(0), hashes)
    previous[words.bounds] = 0
    return previous[:-1]


def _log_repeat_distances(hashes: np.ndarray) -> np.ndarray:
    """Return the bit length of the distance to each value's previous occurrence, or 0 if none."""
    index_bits = np.uint64(len(hashes).bit_length())
    keys = np.sort(hashes << index_bits | np.arange(len(hashes), dtype=np.uint64))
    values = keys >> index_bits
    positions = (keys - (keys >> index_bits << index_bits)).view(np.int64)
    gaps = np.zeros(len(hashes), np.int64)
    gaps[positions[1:]] = np.diff(positions) * (values[1:] == values[:-1])
    return np.minimum(_bit_lengths(gaps), _GAP_TERMS - 1)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top right singular vectors as columns, using randomized subspace iteration."""
    basis = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, 2 * n_components), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    reduced = (matrix @ basis).astype(float)
    return (
        basis
        @ np.linalg.eigh(reduced.T @ reduced).eigenvectors[:, : -n_components - 1 : -1]
    )


def _count_document_frequencies(batch: pa.RecordBatch) -> Iterator[list]:
    counts = sum(
        (term_vectors(texts) > 0).sum(axis=0)
        for texts in Texts.of(batch["text"]).slices()
    )
    yield [np.arange(_NUM_TERMS), counts, np.full(_NUM_TERMS, len(batch))]


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    schema = "term int, having long, all long"
    doc_frequencies = flat_map_batches(
        docs.select("text"), _count_document_frequencies, schema
    )
    idf = 1 + log((1 + F.sum("all")) / (1 + F.sum("having")))
    idf_by_term = dict(doc_frequencies.groupBy("term").agg(idf).collect())
    return np.array(
        [idf_by_term.get(term, 1) for term in range(_NUM_TERMS)], np.float32
    )
