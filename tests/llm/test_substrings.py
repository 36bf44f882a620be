import random

import pytest
from pyspark.sql.functions import lit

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
from tiffin.llm.substrings import remove_repeated_passages


def brute_force_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    iter_ngrams = lambda words: enumerate(
        zip(*(words[offset:] for offset in range(window)))
    )
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for _, ngram in iter_ngrams(words):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, words in tokenized:
        masked_words = list(words)
        for start, ngram in iter_ngrams(words):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                masked_words[start : start + window] = [None] * window
        yield doc_id, len(words), masked_words.count(None), tuple(
            filter(None, masked_words)
        )


def assert_matches_brute_force(spark, rows, window, **options):
    actual = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    assert preserves_conflicting_columns(actual)
    tokenize = lambda row: tuple((row.text or "").encode().split())
    summary = to_multiset(
        (row.doc_id, row.n_words, row.n_removed, tokenize(row)) for row in actual
    )
    assert summary == to_multiset(brute_force_dedup(rows, window))


def test_repeated_passages_and_edge_cases_match_brute_force(spark, either_size):
    passage = generate_text(1, 120).split()
    long_text = generate_text(2, 90_000)
    excerpt = lambda start, stop: " ".join(passage[start:stop])
    rows = [
        (1, f"{generate_text(3, 30)} {excerpt(0, 70)}"),
        (2, f"{excerpt(40, 120)}\n\n{generate_text(4, 30)}"),
        (3, f"{generate_text(5, 9)} {excerpt(0, 49)} {generate_text(6, 9)}"),
        (4, f"{generate_text(7, 9)} {excerpt(5, 55)} {generate_text(8, 9)}"),
        (5, "\t".join(passage * 2)),
        (6, excerpt(0, 120).upper()),
        (7, f"{generate_text(9, 60)} {generate_text(9, 60)}"),
        *[
            (8, generate_text(10, 80)),
            (8, generate_text(10, 80)),
            (8, generate_text(11, 80)),
            (9, generate_text(11, 75)),
        ],
        *[
            (None, excerpt(0, 120)),
            (None, generate_text(12, 60)),
            (10, generate_text(12, 60)),
        ],
        *[(11, "la " * 700), (12, "la " * 2000), (-13, "la " * 49)],
        *[(14, long_text), (15, replace_random_words(long_text, 1, 300))],
        *[
            (doc_id, replace_random_words(generate_text(13, 200), doc_id, doc_id % 3))
            for doc_id in range(100, 160)
        ],
        *enumerate(EDGE_CASE_TEXTS * 2, 200),
    ]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("window", [1, 4, 9])
def test_small_vocabulary_with_low_automaton_size_limit(spark, window):
    rng = random.Random(window)
    texts = [
        rng.choices(["a", "aa", "b"], [4, 2, 1], k=rng.randrange(40))
        for _ in range(120)
    ]
    rows = [(rng.randrange(100), " ".join(words)) for words in texts]
    assert_matches_brute_force(spark, rows, window, automaton_bytes=60)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " b  c\td "), (2, "\na\n\nb c\nd  e\tf"), (3, None)]
    docs = documents(spark, rows).withColumn("n_removed", lit("old"))
    actual = remove_repeated_passages(docs, window=3).select(
        "doc_id", "text", "n_removed"
    )
    assert sorted(actual.collect()) == [
        (1, " b  c\td ", 0),
        (2, "\na\n\ne\tf", 3),
        (3, None, 0),
    ]


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 50)


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.substring_dedup(spark, sample_dir).collect()
    assert any(row.n_removed for row in actual)
    assert to_multiset(actual) == run_reference_sql(
        "substring_dedup", sample_dir, "documents"
    )
