"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    " one  two\nthree ",
    "a a a a",
    "\xc9t\xe9 \xe9t\xe9\xa0caf\xe9 ΣΟΣ \U0001f525\x85x \x00 \x1c",
    "line\nline\n\n \n \nline\r\nline",
]

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = (
    "row slice size n digest kept score spans key step word shard component _salt _start a.b"
).split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text) if lower else text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def generate_text(
    seed: int, n_words: int, word_length_range: tuple[int, int] = (2, 8)
) -> str:
    """Generate a text of random words, 12 per line."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(*word_length_range)))
        + ("\n" if i % 12 == 11 else " ")
        for i in range(n_words)
    )


def replace_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose name collisions."""
    rows, names = list(rows), [field.split()[0] for field in schema.split(",")]
    columns = [[row[i] for row in rows] for i in range(len(names))]
    df = spark.createDataFrame(pa.table(columns, names), schema).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], *extra_rows: tuple
) -> DataFrame:
    """Create documents with each text's index as its ID, plus any extra (ID, text) rows."""
    return table(spark, [*enumerate(texts), *extra_rows], "doc_id long, text string")


def stored(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
