import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
)
from tiffin.llm import bpe, queries
from tiffin.llm.texts import Texts
from tiffin.llm.vocabulary import Vocabulary

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'ll",
    "'re",
    "r",
    "e",
    "a",
    "1",
    "!",
    "é",
    " ",
    "  ",
    "\n",
    " ",
    "　",
]
fragments = st.sampled_from(
    [*EDGE_CASE_FRAGMENTS, "\x1c", "\x85", "<|endoftext|>", "<|", "endoftext|>"]
)
texts = st.lists(
    st.lists(fragments | st.text(max_size=3), max_size=12).map("".join), max_size=8
)


def encode_with_reference(tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def encode_with_bpe(vocabulary, values: list[str]) -> list[bytes]:
    return bpe.encode_texts(
        Texts.of(pa.array(values, pa.string())), vocabulary
    ).to_pylist()


@settings(max_examples=500, deadline=None, database=None)
@given(texts)
def test_token_ids_match_reference_tokenizer(vocabulary, tokenizer, values):
    assert encode_with_bpe(vocabulary, values) == [
        encode_with_reference(tokenizer, value) for value in values
    ]


def test_repeated_symbols_merge_left_to_right(vocabulary, tokenizer):
    runs = [
        symbol * count
        for symbol in ("a", "-", "ab", "0", "\n", "ÃÂ")
        for count in range(70)
    ]
    assert encode_with_bpe(vocabulary, runs) == [
        encode_with_reference(tokenizer, run) for run in runs
    ]


@pytest.mark.parametrize("index_bytes", [bpe.INDEX_BYTES, 10])
def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer, index_bytes):
    values = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|> over  ",
        generate_text(1, 100_000),
    ]
    docs = documents(spark, [(None, value) for value in values])
    docs = docs.withColumn("ids", bpe.encode(col("text"), vocabulary, index_bytes))
    rows = docs.withColumn("decoded", bpe.decode(col("ids"), vocabulary)).collect()
    assert len(rows) == len(values) and preserves_conflicting_columns(rows)
    for row in rows:
        assert (row.ids, row.decoded) == (
            encode_with_reference(tokenizer, row.text),
            row.text or "",
        )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    id_lists = [
        [127],
        [64, 127, 64],
        [50256, 99_999, 65],
        [8582],
        list(range(0, 300, 7)),
    ]
    binary_rows = [(np.array(ids, "<u4").tobytes(),) for ids in id_lists]
    df = spark.createDataFrame([*binary_rows, (None,)], "ids binary")
    actual = [row[0] for row in df.select(bpe.decode(col("ids"), vocabulary)).collect()]
    assert actual == [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
    ]


def test_invalid_utf8_and_empty_table(spark, vocabulary, tokenizer):
    # The input is deliberately invalid UTF-8.
    ids = bpe.encode(lit(b"a\xffb").cast("string"), vocabulary)
    assert spark.range(1).select(ids).first()[0] == encode_with_reference(
        tokenizer, "a�b"
    )
    assert spark.range(0).select(ids).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_round_trip_query_on_sample_data(spark, small_dir, tokenizer):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    encoded_rows = [
        (doc.doc_id, encode_with_reference(tokenizer, doc.text), doc.text)
        for doc in docs
    ]
    expected_df = spark.createDataFrame(
        encoded_rows, "doc_id long, ids binary, text string"
    ).selectExpr("doc_id", "length(ids) div 4", "sha2(ids, 256)", "sha2(text, 256)")
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == sorted(
        expected_df.collect()
    )
