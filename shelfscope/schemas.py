"""Record schemas shared between jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def require_columns(df: DataFrame, required: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from the DataFrame."""
    if missing := sorted(set(required) - set(df.columns)):
        raise ValueError(f"The input lacks required columns: {', '.join(missing)}")


CARD_FIELDS = (
    "name",
    "brand",
    "seller",
    "reviews_rating_number",
    "sales_bucket",
    "old_money",
    "new_money",
    "url",
)

# Listings have no ID, so these cleaned columns form the natural key of an offer.
OFFER_KEY = ("brand", "name", "old_money", "new_money", "seller", "sales_bucket")

# Card fields stay strings until cleaning: parsed as a number, the price "3.500" would become 3.5.
_CARD_TYPES = dict.fromkeys(CARD_FIELDS, StringType())

CARD_SCHEMA = record(**_CARD_TYPES)

RAW_LISTING_SCHEMA = record(
    line_id=LongType(),
    source_file=StringType(),
    crawled_at=TimestampNTZType(),
    **_CARD_TYPES,
)

RESULT_PAGE_SCHEMA = record(
    page_id=LongType(),
    crawled_at=TimestampNTZType(),
    fetched_at=TimestampNTZType(),
    url=StringType(),
    html=StringType(),
)

CLEAN_LISTING_SCHEMA = record(
    name=StringType(),
    brand=StringType(),
    seller=StringType(),
    reviews_rating_number=DoubleType(),
    sales_bucket=StringType(),
    old_money=DoubleType(),
    new_money=DoubleType(),
    _source=StringType(),
    source_file=StringType(),
    _datetime=TimestampNTZType(),
)
