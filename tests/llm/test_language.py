import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
)
from tiffin.llm import queries
from tiffin.llm.language import START_BYTE, fit_languages, identify_languages
from tiffin.llm.texts import Texts

OTHER_SYLLABLES = "zé qu ox wy ß"
TRAINING_ROWS = [
    *[("aa", generate_text(seed, 60)) for seed in (1, 2, 2)],
    *[("zz", generate_text(seed, 60, OTHER_SYLLABLES)) for seed in (3, 4)],
    *[("aa", None), ("aa", ""), ("empty", ""), (None, "unlabelled")],
]


def fit(spark, rows, **options):
    return fit_languages(
        spark.createDataFrame(rows, "lang string, text string"), **options
    )


def brute_force_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the PPM code length byte by byte, using escape method C and explicit exclusion."""

    def iter_contexts(text: str):
        data = bytes([START_BYTE] * order) + text.encode()
        for i in range(order, len(data)):
            yield [data[i - length : i] for length in range(order, -1, -1)], data[i]

    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        step
        for training_text in training_texts
        for step in iter_contexts(training_text)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(next_byte_counts.get, contexts)):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_brute_force(spark, order):
    texts = [
        generate_text(5, 40),
        "",
        generate_text(6, 40, OTHER_SYLLABLES),
        "kalo 東京 Zq",
        "k",
    ]
    model = fit(spark, TRAINING_ROWS, order=order)
    assert list(model.trees) == ["aa", "zz"]
    for language, actual in zip(
        model.trees, model.code_lengths(Texts.of(pa.array(texts))).T
    ):
        training_texts = [
            text for lang, text in TRAINING_ROWS if lang == language and text
        ]
        assert actual == pytest.approx(
            [brute_force_bits(training_texts, text, order) for text in texts]
        )


def test_handles_edge_case_rows(spark):
    mixed_language_text = (
        f"{generate_text(7, 20_000)} {generate_text(8, 100_000, OTHER_SYLLABLES)}"
    )
    docs = documents(
        spark,
        [
            (None, text)
            for text in [*EDGE_CASE_TEXTS, "kalo", "kalo", mixed_language_text]
        ],
    )
    docs = docs.withColumns({"score": lit("old"), "lang_pred": lit(0)})
    rows = identify_languages(docs, fit(spark, TRAINING_ROWS)).collect()
    assert preserves_conflicting_columns(rows) and [
        row.lang_pred for row in rows[-3:]
    ] == ["aa", "aa", "zz"]
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("aa", "zz") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0, None)


def test_ties_and_empty_tables(spark):
    docs = documents(spark, [(1, "same")])
    tied_model = fit(spark, [("b", "same"), ("a", "same")])
    assert identify_languages(docs, tied_model).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)
    assert identify_languages(docs, fit(spark, [])).first().lang_pred == "und"
    assert identify_languages(documents(spark, []), tied_model).collect() == []


def test_pruned_model_respects_max_nodes_and_stays_normalized(spark):
    model = fit(spark, TRAINING_ROWS, max_nodes=300)
    levels = [level for tree in model.trees.values() for level in tree.levels]
    assert 0 < sum(len(level.grams) for level in levels) <= 300
    bits = model.code_lengths(
        Texts.of(pa.array([b"kal", *(b"kal%c" % b for b in range(256))]))
    )
    assert (2 ** (bits[0] - bits[1:])).sum(axis=0) == pytest.approx([1, 1])


def test_held_out_accuracy(spark, sample_dir):
    ground_truth_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        queries.language_id(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )
