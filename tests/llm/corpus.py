"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key size seed words position spans group block slice state fate copy item count id host draw".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns to expose column name collisions."""
    return spark.createDataFrame(list(rows), ddl).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def prose(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéñ"
) -> list[str]:
    """Generate ``count`` random words."""
    return [
        "".join(rng.choices(alphabet, k=rng.choice([2, 3, 4, 5, 6, 9, 18])))
        for _ in range(count)
    ]


def replace_random_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    """Return a copy of ``words`` with ``count`` randomly chosen words replaced."""
    indices = set(rng.sample(range(len(words)), count))
    return [
        prose(rng, 1)[0] + "x" if index in indices else word
        for index, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[bytes]:
    """Split text into UTF-8 encoded words on ASCII whitespace."""
    return (text or "").encode().split()


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))
