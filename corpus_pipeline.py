"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py CORPUS OUTPUT

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, from which
the classifiers read `labels`. Every stage except the last preserves its input schema. See each
operator's docstring for how it handles nulls, empty texts and duplicate rows.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tiffin.llm import packing, quality, toxicity
from tiffin.llm.corpus import read_documents, read_training_labels
from tiffin.llm.near_duplicates import drop_near_duplicates
from tiffin.llm.substrings import remove_repeated_passages
from tiffin.llm.tasks import materialize_result
from tiffin.llm.vocabulary import Vocabulary
from tiffin.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a toxicity score below 0.7, or all of them if none is labelled toxic."""
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return docs.filter(toxicity.toxicity_score(col("text"), model) < toxicity.THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a k-NN quality score of at least 0.5; drop null and blank texts."""
    model = quality.fit_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    return docs.filter(quality.quality_score(col("text"), model) >= quality.THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word windows that occur in an earlier document, and update `n_chars` if present.

    A document is dropped if this removes all of its words.
    """
    metadata = struct("*").withField("text", lit("")).alias("rest")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", metadata))
    is_unchanged = col("n_removed") == 0
    row = col("rest").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("rest.n_chars")).otherwise(n_chars)
        )
    filtered_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    return filtered_df.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and its position in a 1024-token sequence."""
    return packing.pack_chunks(packing.chunk_documents(docs, Vocabulary.load()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on `documents`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    chunks_df = run(build_session(), args.corpus)
    packing.assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
