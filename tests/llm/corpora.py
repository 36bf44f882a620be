"""Small synthetic test corpora and helpers for comparing results with DuckDB."""

import random
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiffin.llm.queries import sql_definition

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "other",
    "place",
    "item",
    "result",
    "passages",
    "label",
    "root",
    "rest",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !?",
    "\x00",
    "né 東京 🙂 a b",
    "y" * 5000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri po de vu"
) -> str:
    """Generate text made of random words with two to five syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus conflicting columns set to their own names."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def run_reference_sql(query_name: str, corpus_dir: str, table: str) -> Counter:
    """Run a query's reference SQL in DuckDB and return the rows as a multiset."""
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    return to_multiset(connection.sql(sql_definition(query_name)).fetchall())
