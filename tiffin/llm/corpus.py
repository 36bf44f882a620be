"""Corpus table readers, the held-out split, and bounded sampling for classifier training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, crc32, desc, lit, xxhash64

from tiffin.llm.tasks import materialize_with_cleanup
from tiffin.operators.keyed import first_per_key
from tiffin.operators.partitions import repartition_if_small

FOLDS = 3
HELD_OUT_FOLD = 1


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_if_small(read_table(spark, corpus_dir, "documents"))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fold excluded from training; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_column: str
) -> DataFrame:
    """Read `doc_id` and `label_column` (as `label`) from `labels`, excluding the held-out fold."""
    labels = read_table(spark, corpus_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))


def get_mean_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the mean non-null `label` for each labelled `doc_id` in `docs`."""
    valid_labels = labels.select("doc_id", col("label").cast("double")).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    return materialize_with_cleanup(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )


def sample_texts(docs: DataFrame, ids: DataFrame, size: int, salt: str) -> DataFrame:
    """Sample up to `size` rows from `ids` and join each document's full `text`.

    `ids` must be unique on `doc_id`. Rows are selected by a hash of the id and `salt`, so the sample
    is independent of partitioning and row order. If an id has several texts, the lexicographically
    greatest is kept.
    """
    sampled_ids = materialize_with_cleanup(
        ids.orderBy(xxhash64("doc_id", lit(salt)), "doc_id").limit(size)
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id")
    return first_per_key(texts, ["doc_id"], [desc("text")])
