"""Entity resolution for adverts that a seller relists under new URLs and titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, md5, trim, unhex

from shelfscope.functions.links import item_of
from shelfscope.scaling.components import connected_components
from shelfscope.scaling.groups import salted_lookup
from shelfscope.sources.scratch import checkpoint_eagerly


def group_relisted_adverts(raw: DataFrame) -> DataFrame:
    """Group adverts that are transitively connected by a shared seller and title.

    Each ``item`` is labelled with its group's smallest item and the group's size. A blank seller or
    title creates no edges. Adverts with the same seller and title are connected to their minimum
    node rather than pairwise, so a title posted n times produces only n edges.
    """
    has_seller_and_title = (trim("seller") != "") & (trim("name") != "")
    adverts = checkpoint_eagerly(
        raw.select(item_of(col("url")).alias("item"), "seller", "name")
        .filter(col("item") != "")
        .distinct()
    )
    # URLs can be very long, so use their 16-byte digests as node IDs.
    node_id = unhex(md5("item"))
    postings = adverts.filter(has_seller_and_title).select(
        "seller", "name", node_id.alias("a")
    )
    relisted = (
        postings.groupBy("seller", "name")
        .agg(F.min("a").alias("b"), count("*").alias("items"))
        .filter(col("items") > 1)
    )
    edges = salted_lookup(postings, relisted, ["seller", "name"])

    items = adverts.select("item").distinct()
    item_components = (
        items.withColumn("node", node_id)
        .join(connected_components(edges), "node")
        .drop("node")
    )
    groups = item_components.groupBy("component").agg(
        F.min("item").alias("group_item"), count("*").alias("group_size")
    )
    grouped_items = salted_lookup(item_components, groups, ["component"])
    return items.join(grouped_items, "item", "left").select(
        "item",
        coalesce("group_item", "item").alias("group_item"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
