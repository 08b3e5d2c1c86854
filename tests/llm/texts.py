"""Helpers for generating synthetic test documents."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    "spans",
    "row",
    "rest",
    "size",
    "count",
    "n_words",
    "kept",
    "score",
    "x",
    "group",
    "n_tokens",
)


def words(seed: int, n_words: int) -> list[str]:
    """Generate random words. Different seeds produce texts with no phrase in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulnrstdé", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def apply_word_edits(original: list[str], interval: int, start: int = 0) -> list[str]:
    """Return a copy edited at regular intervals, cycling through word substitution, insertion and deletion."""
    result = list(original)
    for edit_index, pos in reversed(
        list(enumerate(range(start + interval, len(original) - interval, interval)))
    ):
        result[pos : pos + 1] = [[f"new{pos}"], [f"new{pos}", result[pos]], []][
            edit_index % 3
        ]
    return result


def split(text: str | None, word_pattern: bytes = rb"[^\x20\x09-\x0D]+") -> list[bytes]:
    return re.findall(word_pattern, (text or "").encode().lower())


def documents(spark: SparkSession, texts: dict | list) -> DataFrame:
    """Build a DataFrame from an id-to-text dict or (id, text) pairs, with extra columns to expose name collisions."""
    df = spark.createDataFrame(
        list(texts.items()) if isinstance(texts, dict) else texts,
        "doc_id long, text string",
    )
    metadata_columns = {
        "lang": F.lit("en"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    return df.coalesce(3).withColumns(
        metadata_columns | dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
