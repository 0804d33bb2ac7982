"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_words(
    rng: random.Random, count: int, alphabet: str = ascii_lowercase
) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def generate_text(
    rng: random.Random, count: int, alphabet: str = ascii_lowercase
) -> str:
    """Generate one line of random words."""
    return " ".join(generate_words(rng, count, alphabet))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create English documents from a single source, using each text's index as its ID."""
    rows = [
        (doc_id, text, "en", "a", len(text or "")) for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows, sorted by their first column."""
    return sorted(df.collect(), key=lambda row: row[0])
