"""Two small crawls of synthetic cards, with hand-computed expected results."""

import json
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfscope.schemas import CARD_FIELDS, RAW_LISTING_SCHEMA
from tests.support import create_df

_CARD_ROWS = [
    (
        "Notebook Dell Inspiron",
        None,
        "Loja A",
        "4.6",
        "+100 vendidos",
        "4.000",
        "3.000",
    ),
    ("MacBook Air", None, "Loja B", "4,9", "+1.2 mil vendidos", None, "10.000"),
    ("Notebook Ideapad 3", "LENOVO", "Loja A", None, None, "2.000", None),
    ("Notebook Ideapad 1", None, "Loja A", "4.0", "+5 vendidos", None, "1.800"),
    ("Notebook HP 256ssd", None, None, "4.5", "+500 vendidos", "299", "1.000"),
    ("Notebook Acer 512GB SSD", None, "Loja B", "4.7", "+50 vendidos", None, "3.200"),
    ("Capa Dell", None, "Loja C", "4.1", "+5 vendidos", None, "1.100"),
    ("Notebook Asus Go", None, "Loja C", "4.2", "+25 vendidos", None, "999"),
    ("Notebook Dell XPS", "Genérica", "Loja C", "5.0", "+5 vendidos", None, "9.000"),
    ("Dell programador", None, "Loja B", "4.8", "4.8", "4.500", "5.000"),
    ("Notebook Vaio", None, "Loja C", None, None, "abc", None),
    (
        "Notebook Dell Inspiron",
        "DELL",
        "Loja A",
        "4.7",
        "+100 vendidos",
        "4.000",
        "3.000",
    ),
    (
        "Notebook Dell Inspiron",
        None,
        "Loja B",
        "7",
        "+10mil vendidos",
        "4.000",
        "3.600",
    ),
]

# Each card's URL is its ID, so output rows can be traced back to their source cards.
CARDS = {
    card_id: dict(zip(CARD_FIELDS, (*row, str(card_id)), strict=True))
    for card_id, row in enumerate(_CARD_ROWS, start=1)
}
BATCHES = {"a.jsonl": range(1, 10), "b.jsonl": range(10, 14)}
ACCESSORY_CARD_ID = 7
SURVIVORS_OF_A = [1, 2, 3, 5]
SURVIVORS_OF_B = [10, 12, 13]
SURVIVORS = [2, 3, 5, 10, 12, 13]


def raw_listings(spark: SparkSession) -> DataFrame:
    """Return both crawls as one DataFrame. The later file has the lower line IDs."""
    rows = [
        CARDS[card_id]
        | {"source_file": name, "line_id": card_id % 10 - 10 * batch_index}
        for batch_index, (name, card_ids) in enumerate(BATCHES.items())
        for card_id in card_ids
    ]
    return create_df(spark, RAW_LISTING_SCHEMA, rows)


def write_raw_batch(
    raw_dir: Path, name: str, card_ids: Iterable[int] | None = None, tail: str = ""
) -> None:
    """Write the given cards as a JSONL file, defaulting to those in ``BATCHES[name]``."""
    cards = [
        CARDS[card_id] for card_id in (BATCHES[name] if card_ids is None else card_ids)
    ]
    (raw_dir / name).write_text(
        "".join(json.dumps(card) + "\n" for card in cards) + tail
    )


def get_card_ids(listings: DataFrame) -> list[int]:
    """Return the sorted source card IDs of the clean listings."""
    return sorted(int(row["_source"]) for row in listings.collect())
