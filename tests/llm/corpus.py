"""Small test corpora. All words, addresses and chat turns are synthetic."""

import re
from collections.abc import Iterable, Mapping
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

Texts = Mapping[int, str | None]

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "su",
    "ren",
    "tä",
    "Vo",
    "É",
    "né",
    "xi",
    "pra",
    "du",
    "ße",
    "qui",
]

# Synthetic texts covering the edge cases of every word and line rule.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two  words",
    "two words\n",
    "É İ ẞ K wide space line break \x85 \x00 😀 ǅ",
    "é i̇ ß k wide space line break \x85 \x00 😀 ǆ",
    "a" * 700,
    "la " * 400,
]


def generate_words(rng: Random, n_words: int) -> list[str]:
    """Generate random words, varied enough that two texts share no long n-gram by chance."""
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assign_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign non-contiguous ids to the texts, starting from a negative value."""
    return {3 * i - 4: text for i, text in enumerate(texts)}


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    return table(spark, "doc_id BIGINT, text STRING", list(texts.items())[::-1])


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(3)


def read_texts(
    data_dir: str, table_name: str = "documents", id_column: str = "doc_id"
) -> dict[int, str | None]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {row[id_column]: row["text"] for row in rows}


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict keyed by id, asserting that the ids are unique."""
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
