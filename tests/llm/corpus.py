"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ñe öl".split()

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "shard",
    "salt",
    "start",
    "variant",
    "document",
    "page",
    "host",
    "key",
    "size",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\x00",
    "é" * 70,
    "漢字😀" * 30,
    "a" * 20_000,
]


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(generate_words(rng, rng.randint(4, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(generate_words(rng, 2))
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ),
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
