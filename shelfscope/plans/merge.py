"""Incremental load: upsert incoming offers into the table instead of overwriting it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from shelfscope.plans.warehouse import Warehouse
from shelfscope.scaling.groups import keep_latest_per_key
from shelfscope.schemas import CLEAN_LISTING_SCHEMA, OFFER_KEY


def merge_offers(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge both inputs into one row per offer, with ``action`` "updated", "inserted" or "kept".

    An incoming row replaces the existing one but inherits its ``listing_id``. Existing duplicates
    resolve to the row with the highest id. The union and aggregation need only one shuffle.
    """
    listing_id = col("listing_id") if "listing_id" in existing.columns else lit(None)
    columns = CLEAN_LISTING_SCHEMA.names
    combined = existing.select(
        *columns,
        listing_id.cast("bigint").alias("stored_id"),
        lit(False).alias("is_fresh")
    ).union(incoming.select(*columns, lit(None), lit(True)))
    merged = keep_latest_per_key(
        combined,
        OFFER_KEY,
        ["is_fresh", "stored_id"],
        listing_id=F.max("stored_id"),
        is_new=bool_and("is_fresh"),
    )
    action = when(col("is_new"), "inserted").when(col("is_fresh"), "updated")
    return merged.select(
        *columns, "listing_id", action.otherwise("kept").alias("action")
    )


def upsert(incoming: DataFrame, warehouse: Warehouse) -> None:
    """Merge clean listings into the warehouse's table and refresh its views.

    Readers see the previous table version until the merged one is complete.
    """
    warehouse.replace_table(
        merge_offers(warehouse.listings(), incoming), keep_if_empty=False
    )
    warehouse.register()
