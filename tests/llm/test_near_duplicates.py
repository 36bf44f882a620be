from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    run_reference_sql,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
)
from tiffin.llm import queries
from tiffin.llm.arrays import mix64
from tiffin.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tiffin.llm.sketches import compute_minhash_bins


def brute_force_clusters(rows, width):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {b" ".join(words[start : start + width]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(
        [row for row in shingle_sets if row[0] is not None], 2
    ):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            merged = clusters[id_a] | clusters[id_b]
            clusters |= dict.fromkeys(merged, merged)
    return to_multiset(
        (i, len(shingles), min(clusters[i]), i == min(clusters[i]))
        for i, shingles in shingle_sets
    )


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("width, block_rows", [(2, 512), (2, 3), (5, 8)])
def test_clusters_match_brute_force(spark, width, block_rows):
    long_text = generate_text(1, 80_000)
    rows = [
        # Variants with similarities on both sides of the threshold and no central text linking them.
        *[
            (i, replace_random_words(generate_text(2, 100), i, 2 + i % 4))
            for i in range(60)
        ],
        *[
            (i, replace_random_words(generate_text(3, 200), i, 2 + i % 3))
            for i in range(100, 140)
        ],
        # A transitive chain of near-duplicates whose endpoints share no shingles.
        *[(300 - 7 * i % 40, numbered_words(5 * i, 5 * i + 60)) for i in range(40)],
        # With 2-word shingles, one pair is exactly at the threshold and the other just below it.
        *[(400, numbered_words(1000, 1101)), (401, numbered_words(1000, 1081))],
        *[(402, numbered_words(2000, 2101)), (403, numbered_words(2000, 2080))],
        *[
            (500, "One  WORD"),
            (501, "one\nword"),
            (502, "É"),
            (503, "é"),
            (-504, "word one"),
        ],
        *[
            (600, generate_text(4, 30)),
            (601, generate_text(5, 30)),
            (602, generate_text(4, 30)),
            (602, generate_text(5, 30)),
        ],
        *[
            (603, generate_text(6, 30)),
            (603, generate_text(6, 30)),
            (None, generate_text(6, 30)),
        ],
        *[
            (700, long_text),
            (701, replace_random_words(long_text, 1, 500)),
            (702, long_text[:400_000]),
        ],
        *enumerate(EDGE_CASE_TEXTS * 2, 800),
    ]
    config = SimilarityConfig(width, block_rows=block_rows)
    actual = cluster_near_duplicates(documents(spark, rows), config).collect()
    assert to_multiset(actual) == brute_force_clusters(rows, width)


def test_keeps_one_row_per_cluster(spark, as_if_large):
    text = generate_text(1, 300)
    rows = [
        *[(i, replace_random_words(text, i, i % 2)) for i in range(5, 400)],
        (5, replace_random_words(text, 5, 1)),
    ]
    rows += [
        (1, generate_text(2, 50)),
        (2, None),
        (3, None),
        (None, text),
        (None, text),
    ]
    deduped_rows = drop_near_duplicates(documents(spark, rows)).collect()
    assert preserves_conflicting_columns(deduped_rows)
    assert to_multiset([row.doc_id] for row in deduped_rows) == to_multiset(
        [[1], [2], [3], [5], [None], [None]]
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_minhash_fills_all_bins_and_estimates_jaccard_with_low_variance(union):
    size = SimilarityConfig().sketch_size
    match_counts = []
    for trial in range(200):
        elements = mix64(np.arange(trial * union, (trial + 1) * union, dtype=np.uint64))
        full_sketch = compute_minhash_bins(elements, size)
        subset_sketch = compute_minhash_bins(elements[union // 5 :], size)
        assert subset_sketch.max() >> np.uint64(32) < 2 * size
        match_counts.append((full_sketch == subset_sketch).sum())
    assert np.mean(match_counts) == pytest.approx(0.8 * size, rel=0.01)
    assert np.std(match_counts) < 1.15 * (size * 0.8 * 0.2) ** 0.5
    assert min(match_counts) > 0.7 * size


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.near_dedup(spark, sample_dir).collect()
    assert not all(row.kept for row in actual)
    assert to_multiset(actual) == run_reference_sql(
        "near_dedup", sample_dir, "documents"
    )
