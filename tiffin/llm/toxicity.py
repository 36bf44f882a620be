"""Toxicity scoring with non-negative positive-unlabelled (PU) learning.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). Moderation
provides confirmed toxic documents, while the rest of the corpus contains both classes. The
negative-class risk is estimated as the loss on unlabelled examples minus the prior-weighted loss on
positive examples. The estimate is kept non-negative to prevent overfitting.

The classifier is a logistic model over binary term features: whether a word or word prefix occurs
at least once or at least twice. Weights are non-negative, so surrounding a toxic passage with
benign text cannot lower its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, desc, lit, log, lower

from tiffin.llm.arrays import (
    run_offsets,
    find_in_sorted,
    is_run_start,
    mix64,
    run_indices,
)
from tiffin.llm.corpus import get_mean_labels, sample_texts
from tiffin.llm.tasks import flat_map_batches, materialize_with_cleanup, make_text_udf
from tiffin.llm.texts import SLICE_ROWS, Texts
from tiffin.storage.scratch import scratch_scope

THRESHOLD = 0.7
STEM_BYTES = range(4, 9)

_WORD_BYTES = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_ROW_BITS = (SLICE_ROWS - 1).bit_length()
_MIN_LOG_LIKELIHOOD_RATIO = 5.0
_STEPS, _STEP_SIZE = 400, 0.15

# L1 penalty per unit of weight, as a fraction of the loss from one false negative.
_SPARSITY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, their weights, and the bias (log-odds when no term is present)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> pa.Array:
        """Score each text. The input must already be lowercased."""
        rows, columns = _find_known_terms(self.terms, texts)
        return pa.array(
            _sigmoid(self.bias + np.bincount(rows, self.weights[columns], len(texts)))
        )


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_positives: int = 8192,
    max_unlabelled: int = 32768,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a PU model on documents whose `label` is 1 and a sample drawn regardless of label.

    Training uses the full text of up to `max_positives` and `max_unlabelled` documents respectively
    and selects up to `max_terms` terms. `prior` is the toxic fraction of the corpus and defaults to
    that of the labelled documents; negative examples are used only for this estimate. Duplicate
    rows count once, null ids and labels are ignored, and conflicting labels are resolved by
    majority vote, with ties treated as toxic. Other columns are not read. If there are no positive
    examples, the model always scores 0.
    """
    labels = get_mean_labels(docs, labels)
    positive_ids = labels.filter(col("label") >= 0.5).select("doc_id")
    all_ids = docs.select("doc_id").dropna().distinct()
    positives = sample_texts(docs, positive_ids, max_positives, "toxic")
    unlabelled = sample_texts(docs, all_ids, max_unlabelled, "unlabelled")
    examples = positives.withColumn("is_positive", lit(True))
    examples = examples.union(unlabelled.withColumn("is_positive", lit(False)))
    examples = materialize_with_cleanup(examples.withColumn("text", lower("text")))

    is_positive = col("is_positive")
    sample_sizes = examples.agg(count_if(is_positive), count_if(~is_positive)).first()
    if not sample_sizes[0]:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
    if prior is None:
        prior = labels.agg(avg("label")).first()[0]

    terms = _select_discriminative_terms(examples, *sample_sizes, max_terms)
    term_indices_udf = make_text_udf(
        lambda texts: _build_term_index_lists(terms, texts), "array<int>"
    )
    table = examples.select(
        "doc_id", is_positive, term_indices_udf("text").alias("present")
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("is_positive", "ascending")])
    term_indices = table["present"].combine_chunks()
    rows = run_indices(term_indices.value_lengths().to_numpy())
    columns = term_indices.flatten().to_numpy()
    parameters = minimize_pu_risk(
        rows, columns, table["is_positive"].to_numpy(), len(terms), prior
    )
    return ToxicityModel(terms, parameters[:-1], parameters[-1])


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score text of any length from 0 to 1 without truncation, treating null as empty."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return make_text_udf(lambda texts: broadcast_model.value.scores(texts), "double")(
        lower(text)
    )


def compute_pu_risk_gradients(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk (sigmoid loss) with respect to each logit.

    If the estimated negative-class risk is below zero, return its negated gradient instead, so that
    the next update increases it.
    """
    scores = _sigmoid(logits)
    positive_weights = np.where(is_positive, prior / is_positive.sum(), 0)
    negative_weights = np.where(
        is_positive, -positive_weights, 1 / (~is_positive).sum()
    )
    loss_weights = (
        negative_weights - positive_weights
        if negative_weights @ scores >= 0
        else -negative_weights
    )
    return loss_weights * scores * (1 - scores)


def minimize_pu_risk(
    rows: np.ndarray,
    columns: np.ndarray,
    is_positive: np.ndarray,
    term_count: int,
    prior: float,
) -> np.ndarray:
    """Minimize the PU risk with Adam and return the weights followed by the bias.

    Features are in coordinate (COO) format: example `rows[i]` contains term `columns[i]`.
    """
    parameters = np.zeros(term_count + 1)
    parameters[-1] = np.log(prior)
    l1_penalty = _SPARSITY * prior / is_positive.sum()
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _STEPS + 1):
        logits = parameters[-1] + np.bincount(
            rows, parameters[columns], len(is_positive)
        )
        logit_grads = compute_pu_risk_gradients(logits, is_positive, prior)
        gradient = np.append(
            np.bincount(columns, logit_grads[rows], term_count) + l1_penalty,
            logit_grads.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        parameters -= _STEP_SIZE * first_moment / (1 - 0.9**step) / scale
        parameters[:-1] = parameters[:-1].clip(0)
    return parameters


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _extract_distinct_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, term hash) pairs; a second occurrence is a separate term."""
    words = texts.words(_WORD_BYTES)
    rows = run_indices(words.counts)
    lengths = words.ends - words.starts
    keys = [words.hashes().view(np.int64) << _ROW_BITS | rows]
    prefixes = words.eight_bytes_at(words.starts)
    for length in STEM_BYTES:
        stems = mix64(prefixes[lengths > length] << np.uint64(64 - 8 * length))
        keys.append(stems.view(np.int64) << _ROW_BITS | rows[lengths > length])
    keys = np.sort(np.concatenate(keys))
    is_first = is_run_start(keys)
    distinct_keys = keys[is_first]
    repeated_keys = keys[1:][is_first[:-1] & ~is_first[1:]]
    terms = np.concatenate([distinct_keys >> _ROW_BITS, ~repeated_keys >> _ROW_BITS])
    return np.concatenate([distinct_keys, repeated_keys]) & (1 << _ROW_BITS) - 1, terms


def _find_known_terms(terms: np.ndarray, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    rows, text_terms = _extract_distinct_terms(texts)
    is_known, columns = find_in_sorted(terms, text_terms)
    return rows[is_known], columns


def _build_term_index_lists(terms: np.ndarray, texts: Texts) -> pa.Array:
    rows, columns = _find_known_terms(terms, texts)
    offsets = run_offsets(np.bincount(rows, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets, columns[np.argsort(rows, kind="stable")].astype("i4")
    )


def _count_terms(batch: pa.RecordBatch) -> Iterator[list]:
    for is_positive in (True, False):
        class_texts = batch["text"].filter(
            batch["is_positive"].to_numpy(False) == is_positive
        )
        for chunk in Texts.of(class_texts).slices(8 << 20, len(class_texts)):
            terms = np.concatenate(
                [_extract_distinct_terms(texts)[1] for texts in chunk.slices()]
            )
            terms, counts = np.unique(terms, return_counts=True)
            yield [terms, counts * is_positive, counts * (not is_positive)]


def _select_discriminative_terms(
    examples: DataFrame, num_positives: int, num_unlabelled: int, max_terms: int
) -> np.ndarray:
    """Select the terms most overrepresented in toxic examples by Poisson log-likelihood ratio."""
    counts = flat_map_batches(
        examples, _count_terms, "term long, toxic long, mixed long"
    )
    counts = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "mixed"))
    )
    observed = col("toxic")
    expected = (col("mixed") + 1) * (num_positives / num_unlabelled)
    log_likelihood_ratio = (
        observed * log(observed / expected) - observed + expected
    ).alias("evidence")
    candidates = counts.filter(observed > expected).select("term", log_likelihood_ratio)
    candidates = candidates.filter(col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
    top_terms = candidates.orderBy(desc("evidence"), "term").limit(max_terms)
    return np.sort(np.array([row["term"] for row in top_terms.collect()], np.int64))
