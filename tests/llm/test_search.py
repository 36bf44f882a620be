import math
import random

import pytest

from tests.llm.corpora import to_multiset, run_reference_sql, with_conflicting_columns
from tiffin.llm import queries
from tiffin.llm.search import quantize, top_inner_products


def run_search(spark, vectors, **options):
    input_df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    df = with_conflicting_columns(quantize(with_conflicting_columns(input_df)))
    return to_multiset(
        top_inner_products(df.filter("vec_id % 10 = 0"), df, **options).collect()
    )


def brute_force_top_k(vectors, k):
    clamp = lambda value: max(-(2**63), min(value, 2**63 - 1))
    is_valid = lambda vector: all(x is not None and math.isfinite(x) for x in vector)
    rows = [
        (vec_id, tuple(clamp(math.floor(1024 * x)) for x in vector))
        for vec_id, vector in vectors
        if vec_id is not None and vector is not None and is_valid(vector)
    ]
    for query_id, query in {row for row in rows if row[0] % 10 == 0}:
        scores = [
            (clamp(sum(a * b for a, b in zip(query, v))), i)
            for i, v in rows
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scores, key=lambda s: (-s[0], s[1]))[:k], 1
        ):
            yield query_id, rank, vec_id, score


@pytest.mark.parametrize("tiling", [{}, {"queries_per_block": 3, "rows_per_shard": 7}])
def test_top_k_matches_brute_force(spark, tiling):
    rng = random.Random(1)
    values = [0.0, 0.0, 0.5, -0.5, -0.0001, 1.0]
    vectors = [(i, rng.choices(values, k=rng.randint(3, 6))) for i in range(-20, 100)]
    vectors += [
        (100, None),
        (110, [1.0, None]),
        (120, [math.nan]),
        (121, [-math.inf]),
        (130, []),
    ]
    vectors += [(None, [9.0]), (140, [1e30, -1e12]), *[(150, [2.0, 2.0])] * 3]
    assert run_search(spark, vectors, k=5, **tiling) == to_multiset(
        brute_force_top_k(vectors, 5)
    )


@pytest.mark.parametrize("ids", [[], [0], [1, 2], [0, 1, 2]])
def test_fewer_rows_than_k(spark, ids):
    vectors = [(vec_id, [1.0]) for vec_id in ids]
    assert run_search(spark, vectors) == to_multiset(brute_force_top_k(vectors, 10))


def test_query_matches_reference_sql(spark, sample_dir):
    actual = to_multiset(queries.exact_top_k(spark, sample_dir).collect())
    assert actual and actual == run_reference_sql(
        "exact_top_k", sample_dir, "embeddings"
    )
