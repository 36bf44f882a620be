"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each
(block, shard) pair, or tile, is processed by one task, which builds an inverted index of the shard.
Each query accumulates its terms' weighted postings in a dense score array, and `np.partition`
selects the top k. A final step merges the per-shard results. Nothing is broadcast or collected.

A sparse row has a `vec_id` and two equal-length integer arrays, `terms` and `weights`.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from tiffin.llm.arrays import run_offsets, find_in_sorted, run_indices
from tiffin.llm.tasks import materialize_with_cleanup, get_partition_count
from tiffin.operators.keyed import top_n_per_key
from tiffin.shipping import ship_library

_LONG = np.iinfo(np.int64)
_SPARSE_ROW_COLUMNS = ["vec_id", "terms", "weights"]
_TILES_PER_TASK = 16


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each `embedding` to a sparse row with weights `floor(scale * embedding[i])`.

    Terms are the component indices `i`. Vectors that are null or have a null or non-finite
    component are dropped. Weights are clamped to the range of a long.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    entries = transform(
        vector, lambda x, i: struct(i.alias("terms"), floor(x * scale).alias("weights"))
    )
    nonzero = F.filter(entries, lambda entry: entry["weights"] != 0).alias("entries")
    sparse = vectors.filter(is_finite).select("vec_id", nonzero)
    return sparse.select("vec_id", "entries.terms", "entries.weights")


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    queries_per_block: int = 4096,
    rows_per_shard: int = 8192,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Ties are broken by smallest `vec_id`, and a query never matches its own id. Pairs with no common
    terms score 0, and scores are clamped to the range of a long. Rows with nulls are dropped, and
    other columns are ignored. Duplicate candidates are ranked once per occurrence, duplicate
    queries are deduplicated, and distinct queries with the same id share one ranking.
    """
    queries = _deduplicate_with_counts(queries)
    candidates = _deduplicate_with_counts(candidates)
    num_blocks = max(math.ceil(queries.count() / queries_per_block), 1)
    num_shards = max(math.ceil(candidates.count() / rows_per_shard), 1)
    num_partitions = get_partition_count(
        queries.sparkSession, num_blocks * num_shards, _TILES_PER_TASK
    )

    def group_by_tile(df: DataFrame, block: Column, shard: Column):
        tiled = df.select("*", block.alias("block"), shard.alias("shard"))
        return tiled.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    ship_library(queries.sparkSession)
    hits = (
        group_by_tile(
            queries, _hash_partition_id(num_blocks), _explode_partition_ids(num_shards)
        )
        .cogroup(
            group_by_tile(
                candidates,
                _explode_partition_ids(num_blocks),
                _hash_partition_id(num_shards),
            )
        )
        .applyInArrow(
            lambda block, shard: _search_tile(block, shard, k),
            "query_id long, vec_id long, score long, copies long",
        )
    )
    hits = hits.select("*", explode(sequence(lit(1), least("copies", lit(k)))))
    top_hits = top_n_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_hits.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), "terms", "weights").dropna()
    return materialize_with_cleanup(
        df.groupBy(*_SPARSE_ROW_COLUMNS).agg(count("*").alias("copies"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64(*_SPARSE_ROW_COLUMNS), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _unpack_sparse_rows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened terms, flattened weights and number of entries per row."""
    terms = table["terms"].combine_chunks()
    weights = table["weights"].combine_chunks()
    return (
        terms.flatten().to_numpy(),
        weights.flatten().to_numpy().astype(np.int64),
        terms.value_lengths().to_numpy(),
    )


class _InvertedIndex:
    """Maps each term in a shard to a posting list of row indices and weights."""

    def __init__(self, shard: pa.Table):
        terms, weights, lengths = _unpack_sparse_rows(shard)
        order = np.argsort(terms, kind="stable")
        self.row_count = len(shard)
        self.rows = run_indices(lengths)[order]
        self.weights = weights[order]
        self.terms, posting_counts = np.unique(terms, return_counts=True)
        self.bounds = run_offsets(posting_counts)
        self.greatest_weight = np.abs(weights.astype(float)).max(initial=0)

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the inner product of one query with every row."""
        may_overflow = (
            np.abs(weights.astype(float)).sum() * self.greatest_weight > _LONG.max / 2
        )
        scores = np.zeros(self.row_count, object if may_overflow else np.int64)
        is_indexed, term_indices = find_in_sorted(self.terms, terms)
        for term_index, weight in zip(
            term_indices.tolist(), weights[is_indexed].tolist()
        ):
            postings = slice(self.bounds[term_index], self.bounds[term_index + 1])
            products = weight * self.weights[postings].astype(scores.dtype, copy=False)
            np.add.at(scores, self.rows[postings], products)
        return (
            scores.clip(_LONG.min, _LONG.max).astype(np.int64)
            if may_overflow
            else scores
        )


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    copies = shard["copies"].to_numpy()
    index = _InvertedIndex(shard)
    terms, weights, lengths = _unpack_sparse_rows(block)
    offsets = run_offsets(lengths)
    hits = [np.zeros((4, 0), np.int64)]
    for query_id, start, stop in zip(block["vec_id"].to_numpy(), offsets, offsets[1:]):
        scores = index.scores(terms[start:stop], weights[start:stop])
        candidate_indices = np.flatnonzero(ids != query_id)
        top_k = candidate_indices[_top_k_indices(scores[candidate_indices], k)]
        hits.append(
            np.stack(
                [
                    np.full(len(top_k), query_id),
                    ids[top_k],
                    scores[top_k],
                    copies[top_k],
                ]
            )
        )
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score", "copies"])


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    kth_score = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > kth_score), np.flatnonzero(scores == kth_score)]
    )[:k]
