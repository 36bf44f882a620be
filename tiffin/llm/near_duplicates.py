"""Near-duplicate clustering using fast similarity sketches, LSH banding and exact verification.

Exact duplicates are linked by digest, and only one copy of each text is banded. Buckets of any size
are then resolved without materializing all their pairs:

1. Each member is verified against the bucket's hub, the member whose buckets have the largest total
   size. This links a group of duplicates with about one comparison per document.
2. A bucket that still spans several clusters is compared exhaustively, in tiles of bounded size.
   Pairs within a cluster are skipped; the rest are verified unless an exact bound on their
   difference, computed from their sizes and parity bitmaps, rules them out.

Every link is verified on the full shingle sets, so there are no false positives. With the default
settings, the probability that a pair shares no bucket is 3e-7 exactly at the threshold and 2e-11 at
a similarity of 0.85.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tiffin.llm.arrays import run_offsets
from tiffin.llm.sketches import SKETCH_SCHEMA, parity_bitmaps, shingle_set, sketch_texts
from tiffin.llm.tasks import (
    flat_map_batches,
    materialize_with_cleanup,
    materialize_result,
    make_text_udf,
)
from tiffin.llm.texts import Texts
from tiffin.operators.components import connected_components
from tiffin.operators.keyed import first_per_key, join_lookup

_BUCKET_KEY = ["band", "bucket"]
_PAIR_SCHEMA = "doc_id long, partner long"
_BITMAP_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity threshold and candidate pair generation."""

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    band_width: int = 7
    block_rows: int = 512

    @property
    def sketch_size(self) -> int:
        """The number of bins in a sketch."""
        return self.bands * self.band_width


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for every row.

    Texts are linked if the Jaccard similarity of their shingle sets is at least `percent` percent.
    `component_id` is the smallest `doc_id` in the connected component, and that document is kept.
    Texts are never truncated; null texts and texts without words are never linked. Rows that share
    a `doc_id` count as one document with the links of all their texts. A row with a null `doc_id`
    is never linked, has no component and is kept. Other columns are ignored.
    """

    def assign_clusters() -> DataFrame:
        sketches = _compute_sketches(docs, config)
        roots = _find_cluster_roots(docs, sketches, config)
        return _with_root(sketches.select("doc_id", "n_shingles"), roots)

    clustered = materialize_result(docs.sparkSession, assign_clusters)
    is_kept = col("doc_id").eqNullSafe(col("root")).alias("kept")
    return clustered.select(
        "doc_id", "n_shingles", col("root").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, with all their columns.

    Rows that share a `doc_id` are deduplicated to one row whose text sorts last.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, config).filter(~col("kept")).select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    unique_docs = first_per_key(
        rows.dropna(subset="doc_id"), ["doc_id"], [desc("row.text")]
    )
    deduplicated = unique_docs.join(duplicate_ids, "doc_id", "left_anti").select(
        "row.*"
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketch_fn = partial(
        sketch_texts, width=config.shingle_words, size=config.sketch_size
    )
    rows = docs.select(
        col("doc_id").cast("long"),
        unhex(sha2("text", 256)).alias("digest"),
        make_text_udf(sketch_fn, SKETCH_SCHEMA)("text").alias("sketched"),
    )
    return materialize_with_cleanup(rows.select("doc_id", "digest", "sketched.*"))


def _find_cluster_roots(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each non-root `doc_id` to its `root`, the smallest id in its cluster."""
    sketches = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    unique_sketches = materialize_with_cleanup(
        first_per_key(sketches, ["digest"], ["doc_id"])
    )
    canonical_ids = unique_sketches.select("digest", col("doc_id").alias("partner"))
    exact_pairs = join_lookup(
        sketches.select("doc_id", "digest"), canonical_ids, ["digest"]
    ).drop("digest")

    members = materialize_with_cleanup(_find_shared_buckets(unique_sketches, config))
    hub_scores = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    texts = docs.select(col("doc_id").cast("long"), "text")
    texts = materialize_with_cleanup(
        join_lookup(texts, hub_scores.select("doc_id"), ["doc_id"]).distinct()
    )
    roots = _find_components(
        exact_pairs.union(
            _verify_pairs(_generate_hub_pairs(members, hub_scores), texts, config)
        )
    )

    remaining_pairs = materialize_with_cleanup(
        _generate_remaining_pairs(_with_root(members, roots), texts, config)
    )
    cross_cluster_edges = materialize_with_cleanup(
        _verify_pairs(remaining_pairs, texts, config)
    )
    if cross_cluster_edges.isEmpty():
        return roots
    partner_to_root = (
        _with_root(cross_cluster_edges, roots)
        .select("partner", "root")
        .toDF("doc_id", "partner")
    )
    merged_roots = _find_components(
        _with_root(partner_to_root, roots).select("partner", "root")
    )
    member_roots = _with_root(roots.toDF("follower", "doc_id"), merged_roots).select(
        "follower", "root"
    )
    return materialize_with_cleanup(merged_roots.union(member_roots))


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).toDF("doc_id", "root")


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return join_lookup(df, roots, ["doc_id"], "left").withColumn(
        "root", coalesce("root", "doc_id")
    )


def _find_shared_buckets(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of every bucket with more than one document, with the bucket's `size`."""
    width = config.band_width
    band = explode(lit(list(range(config.bands)))).alias("band")
    bucket = xxhash64(substring("sketch", col("band") * width + 1, width)).alias(
        "bucket"
    )
    members = sketches.select("doc_id", "sketch", band).select("doc_id", "band", bucket)
    bucket_sizes = members.groupBy(*_BUCKET_KEY).agg(count("*").alias("size"))
    return join_lookup(members, bucket_sizes.filter(col("size") > 1), _BUCKET_KEY)


def _generate_hub_pairs(members: DataFrame, hub_scores: DataFrame) -> DataFrame:
    scored_members = join_lookup(members, hub_scores, ["doc_id"])
    hubs = first_per_key(scored_members, _BUCKET_KEY, [desc("company"), "doc_id"])
    pairs = join_lookup(
        members, hubs.select(*_BUCKET_KEY, col("doc_id").alias("partner")), _BUCKET_KEY
    )
    return (
        pairs.select("doc_id", "partner")
        .filter(col("doc_id") != col("partner"))
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batch(batch: pa.RecordBatch) -> Iterator[list]:
        get_shingles = lru_cache(maxsize=4)(
            partial(shingle_set, width=config.shingle_words)
        )
        doc_texts = Texts.of(batch["text"])
        partner_texts = Texts.of(batch["partner_text"])
        is_match = []
        for row in range(len(batch)):
            left = get_shingles(doc_texts.text(row))
            right = get_shingles(partner_texts.text(row))
            overlap = len(left & right)
            is_match.append(
                100 * overlap >= config.percent * (len(left) + len(right) - overlap)
            )
        yield batch.select(["doc_id", "partner"]).filter(is_match).columns

    pairs = join_lookup(pairs, texts, ["doc_id"])
    pairs = join_lookup(pairs, texts.toDF("partner", "partner_text"), ["partner"])
    return flat_map_batches(pairs, verify_batch, _PAIR_SCHEMA)


def _generate_remaining_pairs(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs that share a bucket, are in different clusters and pass the prefilter.

    A bucket's members are hash-partitioned into blocks: first those outside its largest cluster, then
    those inside. A tile is a pair of blocks; tiles entirely within the largest cluster are skipped.
    """
    members = materialize_with_cleanup(members)
    cluster_sizes = members.groupBy(*_BUCKET_KEY, "root").count()
    count_blocks = lambda row_count: ceil(row_count / config.block_rows)
    bucket_stats = cluster_sizes.groupBy(*_BUCKET_KEY).agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        count_blocks(F.max("count")).alias("inner"),
        count_blocks(F.sum("count") - F.max("count")).alias("outer"),
    )
    rows = join_lookup(members, bucket_stats.filter(col("outer") > 0), _BUCKET_KEY)
    bitmap_udf = make_text_udf(
        partial(parity_bitmaps, width=config.shingle_words), SKETCH_SCHEMA
    )
    bitmaps = texts.select("doc_id", bitmap_udf("text").alias("bitmap")).select(
        "doc_id", "bitmap.*"
    )
    rows = join_lookup(rows, bitmaps, ["doc_id"])

    in_largest = col("root") == col("largest")
    inner_blocks = col("inner")
    outer_blocks = col("outer")
    doc_hash = xxhash64("doc_id")
    block = when(in_largest, outer_blocks + pmod(doc_hash, inner_blocks)).otherwise(
        pmod(doc_hash, outer_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    rows = rows.select("*", block.alias("block"), explode(paired_blocks).alias("met"))
    member = struct("doc_id", "root", "block", "n_shingles", "sketch")
    tiles = rows.groupBy(*_BUCKET_KEY, least("block", "met"), greatest("block", "met"))
    tiles = tiles.agg(collect_list(member).alias("members")).select("members")
    return flat_map_batches(
        tiles, partial(_prefilter_tile_pairs, config.percent), _PAIR_SCHEMA
    ).distinct()


def _prefilter_tile_pairs(percent: int, batch: pa.RecordBatch) -> Iterator[list]:
    *numeric_columns, bitmaps = batch["members"].flatten().flatten()
    doc_ids, roots, blocks, sizes = (column.to_numpy() for column in numeric_columns)
    bitmaps = Texts.of(bitmaps)
    for start, stop in pairwise(
        run_offsets(batch["members"].value_lengths().to_numpy())
    ):
        pairs = left, right = np.add(np.triu_indices(stop - start, 1), start)
        max_diff = (100 - percent) * (sizes[left] + sizes[right]) // (100 + percent)
        is_candidate = (roots[left] != roots[right]) & (
            abs(sizes[left] - sizes[right]) <= max_diff
        )
        if (is_cross_block := blocks[left] != blocks[right]).any():
            is_candidate &= is_cross_block
        pairs = pairs[:, is_candidate]
        max_diff = max_diff[is_candidate]
        pairs = pairs[
            :,
            _difference_lower_bounds(bitmaps.between(start, stop), pairs - start)
            <= max_diff,
        ]
        if pairs.size:
            yield list(np.sort(doc_ids[pairs], axis=0))


def _difference_lower_bounds(bitmaps: Texts, pairs: np.ndarray) -> np.ndarray:
    """Return a lower bound on the size of the symmetric difference of each pair's shingle sets."""
    lengths = np.diff(bitmaps.bounds) // 8
    min_lengths = lengths[pairs].min(axis=0)
    differences = np.zeros(len(min_lengths), np.int64)
    for length in np.unique(min_lengths):
        folded = np.zeros((len(bitmaps), length), np.uint64)
        for row in np.flatnonzero(lengths >= length):
            segments = np.frombuffer(bitmaps.text(row), np.uint64).reshape(-1, length)
            folded[row] = np.bitwise_xor.reduce(segments)
        pair_indices = np.flatnonzero(min_lengths == length)
        for batch_indices in np.array_split(
            pair_indices, 1 + len(pair_indices) * length // _BITMAP_WORDS_PER_BATCH
        ):
            left, right = folded[pairs[:, batch_indices]]
            differences[batch_indices] = np.bitwise_count(left ^ right).sum(axis=1)
    return differences
