"""Queries that run each corpus operator on a corpus directory, hashing large outputs."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from tiffin.llm import bpe, chat, language, packing, quality, search, toxicity
from tiffin.llm.chat_digests import digest_conversations
from tiffin.llm.corpus import (
    is_held_out,
    read_documents,
    read_table,
    read_training_labels,
)
from tiffin.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from tiffin.llm.reply_trees import as_reply_chains, select_best_branches
from tiffin.llm.substrings import remove_repeated_passages
from tiffin.llm.vocabulary import Vocabulary


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language using context trees fitted on the training split."""
    docs = read_documents(spark, corpus_dir)
    model = language.fit_languages(docs.filter(~is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def quality_votes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's quality by a vote of its nearest labelled neighbours."""
    docs = read_documents(spark, corpus_dir)
    model = quality.fit_quality(
        docs, read_training_labels(spark, corpus_dir, "quality")
    )
    return _build_predictions(
        docs, quality.quality_score(col("text"), model), quality.THRESHOLD
    )


def exact_top_k(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every 100th embedding by quantized inner product."""
    vectors = search.quantize(read_table(spark, corpus_dir, "embeddings"))
    return search.top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors)


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return counts and remaining-text hashes."""
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]+", " "
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each chunk's position."""
    chunks = packing.chunk_documents(
        read_documents(spark, corpus_dir), Vocabulary.load()
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and hashes of its ids and text."""
    vocabulary = Vocabulary.load()
    docs = read_documents(spark, corpus_dir)
    encoded = docs.select("doc_id", bpe.encode(col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        bpe.count_token_ids(col("ids")).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return digests of the turns and loss text parsed from each."""
    formatted = chat.format_conversations(select_best_branches(as_reply_chains(turns)))
    return digest_conversations(formatted).select(
        col("tree_id").alias("conv_id"),
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def near_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% word-bigram similarity threshold."""
    return cluster_near_duplicates(
        read_documents(spark, corpus_dir), SimilarityConfig(shingle_words=2)
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity after training on confirmed toxic and unlabelled examples."""
    docs = read_documents(spark, corpus_dir)
    model = toxicity.fit_toxicity(
        docs, read_training_labels(spark, corpus_dir, "toxic")
    )
    return _build_predictions(
        docs, toxicity.toxicity_score(col("text"), model), toxicity.THRESHOLD
    )


def sql_definition(name: str) -> str:
    """Return the brute-force DuckDB reference SQL for the named query function."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
