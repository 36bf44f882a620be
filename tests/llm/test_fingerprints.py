import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
)
from tiffin.llm import fingerprints
from tiffin.llm.fingerprints import (
    signature_similarity,
    order_minhash,
    with_fingerprints,
)


def spark_hash(*values: bytes) -> int:
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def brute_force_signature(
    text: str | None, k: int, tuple_size: int, coordinates: int
) -> list[int]:
    """Compute Order MinHash by ranking all k-mer occurrences per coordinate, with no early exit."""
    pack_int = struct.Struct("<I").pack
    pack_long = struct.Struct("<Q").pack
    high_bits = (
        lambda value: value >> fingerprints.POSITION_BITS << fingerprints.POSITION_BITS
    )
    symbols = []
    for word in (text or "").replace("\n", "\n ").split(" "):
        symbols += word if len(word.encode()) > fingerprints.MAX_WORD_BYTES else [word]
    starts = range(max(len(symbols) - k + 1, 1))
    kmers = [
        spark_hash(*map(str.encode, symbols[start : start + k])) for start in starts
    ]

    occurrences = Counter()
    rankings = [[] for _ in range(coordinates)]
    for position, kmer in enumerate(kmers):
        key = high_bits(
            spark_hash(pack_long(high_bits(kmer >> 1)), pack_int(occurrences[kmer]))
        )
        occurrences[kmer] += 1
        for probe in range(coordinates):
            rank_hash = spark_hash(pack_long(key | probe)) >> fingerprints.POSITION_BITS
            coordinate = ((key >> 56) + probe * (key >> 48 | 1)) % coordinates
            rankings[coordinate].append(
                (probe, rank_hash % 2**fingerprints.RANK_BITS, position)
            )
    assert all(len(ranking) == len(kmers) for ranking in rankings)
    selected = [
        sorted(position for *_, position in sorted(ranking)[:tuple_size])
        for ranking in rankings
    ]
    return [
        spark_hash(pack_int(coordinate), *(pack_long(kmers[i]) for i in positions))
        >> 32
        for coordinate, positions in enumerate(selected)
    ]


def compute_similarities(spark, pairs, **options) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    signatures = (order_minhash(col(name), **options) for name in pairs_df.columns)
    return [
        row[0] for row in pairs_df.select(signature_similarity(*signatures)).collect()
    ]


@pytest.mark.parametrize("spare_visits", [9, 0])
@pytest.mark.parametrize("k, tuple_size, coordinates", [(2, 2, 64), (3, 3, 8)])
def test_signatures_match_brute_force(
    spark, monkeypatch, spare_visits, k, tuple_size, coordinates
):
    monkeypatch.setattr(fingerprints, "_SPARE_VISITS", spare_visits)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b a b a",
        "東京" * 40,
        *(generate_text(n, n) for n in (2, 3, 30, 300, 900)),
    ]
    docs = documents(spark, [(None, text) for text in texts * 2])
    rows = with_fingerprints(
        docs, k=k, tuple_size=tuple_size, coordinates=coordinates
    ).collect()
    assert len(rows) == 2 * len(texts) and preserves_conflicting_columns(rows)
    expected = {
        text: brute_force_signature(text, k, tuple_size, coordinates) for text in texts
    }
    for row in rows:
        assert row.signature == expected[row.text]
        assert row.fingerprint == "".join(f"{value:08x}" for value in row.signature)


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text(1, 400)
    similarities = compute_similarities(
        spark,
        [
            (text, replace_random_words(text, 1, num_edits))
            for num_edits in (0, 8, 60, 400)
        ],
    )
    assert (
        similarities[0] == 1 > similarities[1] > similarities[2] > similarities[3] == 0
    )


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    words = list(dict.fromkeys(generate_text(2, 300).split()))
    text = " ".join(words)
    reversed_similarity, repeated_similarity = compute_similarities(
        spark, [(text, " ".join(reversed(words))), (text, f"{text} {text}")], k=1
    )
    assert reversed_similarity == 0 and 0 < repeated_similarity < 0.5


def test_long_text_is_not_truncated(spark):
    prefix = generate_text(3, 100_000)
    [similarity] = compute_similarities(
        spark,
        [
            (
                f"{prefix} {generate_text(4, 50_000)}",
                f"{prefix} {generate_text(5, 50_000)}",
            )
        ],
    )
    assert 0.1 < similarity < 0.45


def test_handles_empty_table_and_overwrites_existing_column(spark):
    docs = documents(spark, []).withColumn("fingerprint", lit(1))
    assert with_fingerprints(docs).collect() == []
    assert dict(with_fingerprints(docs).dtypes)["fingerprint"] == "string"


def test_physical_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    docs = with_fingerprints(spark.read.parquet(f"{small_dir}/documents.parquet"))
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
