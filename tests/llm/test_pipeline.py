import numpy as np
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic placeholder for abusive language.
TOXIC_WORD = "blorgwit"


def write_corpus(spark, corpus_dir, texts, labels) -> str:
    rows = [
        (doc_id, text, None, "test", text and len(text) or None)
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, tokenizer):
    clean = {i: generate_text(i, 150) for i in range(200)}
    toxic = {i: f"{generate_text(i, 150)} {TOXIC_WORD}" for i in range(200, 240)}
    low_quality = {
        i: generate_text(i, 150).replace(" ", "$$$ ") for i in range(240, 280)
    }
    near_duplicates = {301: clean[1], 303: replace_random_words(clean[3], 1, 2)}
    substring_duplicates = {
        401: f"{generate_text(401, 100)}\n{generate_text(5, 60)}",
        403: f"{generate_text(7, 70)} {generate_text(9, 70)}",
    }
    texts = (
        clean
        | toxic
        | low_quality
        | near_duplicates
        | substring_duplicates
        | {501: None, 503: "", None: generate_text(505, 150)}
    )
    labels = [(i, int(i not in low_quality), int(i in toxic)) for i in range(0, 280, 2)]
    corpus_dir = write_corpus(
        spark, tmp_path, [*texts.items(), (11, clean[11])], labels
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes, remaining_ids = docs.dtypes, set(texts)
    dropped_by_stage = [toxic, [*low_quality, 501, 503], near_duplicates, [403]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs, remaining_ids = spark.read.parquet(
            f"{corpus_dir}/{name}"
        ), remaining_ids.difference(dropped_ids)
        rows = docs.collect()
        assert docs.dtypes == expected_dtypes and preserves_conflicting_columns(rows)
        assert {row.doc_id for row in rows} == remaining_ids, name
    expected = {doc_id: texts[doc_id] for doc_id in remaining_ids} | {
        401: f"{generate_text(401, 100)}\n"
    }
    assert len(rows) == len(expected)
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text)) for row in rows
    )

    token_ids_by_doc = dict.fromkeys(expected, b"")
    for chunk in corpus_pipeline.run(spark, corpus_dir).orderBy(col("piece")).collect():
        token_ids_by_doc[chunk.doc_id] += chunk.ids
    for doc_id, ids in token_ids_by_doc.items():
        assert np.frombuffer(ids, "<u4").tolist() == [
            *tokenizer.encode(expected[doc_id]).ids,
            2,
        ]


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
