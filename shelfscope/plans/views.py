"""The three SQL views that analysts query on top of the clean table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from shelfscope.functions.categories import PRICE_BANDS

VIEW_NAMES = ("vw_brand_summary", "vw_price_buckets", "vw_top_sellers")

# Number of sellers sampled as range partition boundaries. Each partition is ranked independently.
_RANKING_BOUNDARY_COUNT = 1023


def quote_table_name(name: str) -> str:
    """Quote a table name, optionally database-qualified, as a safe SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _rounded_mean_sql(column: str) -> str:
    """Build SQL for a rounded mean, using decimals so exact half cents round away from zero."""
    return f"""CASE WHEN max(abs({column})) < 1e15
        THEN CAST(round(avg(try_cast({column} AS DECIMAL(27, 12))), 2) AS DOUBLE)
        ELSE round(avg({column}), 2) END"""


def _brand_summary_sql(table: str) -> str:
    discount_pct = "try_divide(100 * (old_money - new_money), old_money)"
    return f"""
        SELECT brand,
               count(*) AS total_listings,
               {_rounded_mean_sql("new_money")} AS avg_price,
               {_rounded_mean_sql("old_money")} AS avg_old_price,
               {_rounded_mean_sql("reviews_rating_number")} AS avg_rating,
               round(round(avg({discount_pct}), 10), 2) AS avg_discount_pct
        FROM {table} WHERE brand IS NOT NULL GROUP BY brand"""


def _price_buckets_sql(table: str) -> str:
    labels = ", ".join(f"'{label}'" for label in PRICE_BANDS.labels)
    band_index = " + ".join(
        f"int(new_money >= {limit})" for limit in PRICE_BANDS.limits
    )
    return f"""
        SELECT array({labels})[band] AS price_bucket, count(*) AS total_listings
        FROM (SELECT {band_index} AS band FROM {table} WHERE new_money IS NOT NULL)
        GROUP BY band"""


def _top_sellers_sql(table: str) -> str:
    """Build SQL that ranks all sellers without a single-partition sort.

    Sellers sampled by hash define the range partition boundaries. Each seller is assigned to a
    partition by binary search. Its global rank is its row number within that partition plus the
    total size of the preceding partitions.
    """
    search_steps = ", ".join(
        str(2**exponent)
        for exponent in reversed(range(_RANKING_BOUNDARY_COUNT.bit_length()))
    )
    return f"""
        WITH sellers AS (
            SELECT seller, count(*) AS total_listings, {_rounded_mean_sql("new_money")} AS avg_price,
                   struct(-count(*) AS fewer, seller) AS standing
            FROM {table} WHERE seller IS NOT NULL GROUP BY seller
        ), cuts AS (
            SELECT sort_array(collect_list(standing)) AS points
            FROM (SELECT standing FROM sellers
                  ORDER BY xxhash64(seller), seller LIMIT {_RANKING_BOUNDARY_COUNT})
        ), pieces AS (
            SELECT seller, total_listings, avg_price,
                   aggregate(array({search_steps}), 0, (passed, step) ->
                       if(get(points, passed + step - 1) <= standing, passed + step, passed)
                   ) AS piece
            FROM (SELECT *, (SELECT points FROM cuts) AS points FROM sellers)
        ), offsets AS (
            SELECT piece, sum(count(*)) OVER (ORDER BY piece) - count(*) AS ahead
            FROM pieces GROUP BY piece
        )
        SELECT seller,
               ahead + row_number() OVER (PARTITION BY piece ORDER BY total_listings DESC, seller)
                   AS position,
               total_listings, avg_price
        FROM pieces JOIN offsets USING (piece)"""


def get_view_definitions(table_name: str) -> dict[str, str]:
    """Return the SQL definition of each view over a table, keyed by view name.

    * ``vw_brand_summary``: listing count and mean prices, rating and discount per brand.
    * ``vw_price_buckets``: listing count per price band.
    * ``vw_top_sellers``: every seller's rank by listing count, with its mean price.
    """
    sql_builders = (_brand_summary_sql, _price_buckets_sql, _top_sellers_sql)
    return {
        name: build_sql(quote_table_name(table_name))
        for name, build_sql in zip(VIEW_NAMES, sql_builders, strict=True)
    }


def create_views(
    spark: SparkSession, table_name: str, definitions: Mapping[str, str]
) -> None:
    """Create or replace views over a table. The views are temporary if the table is."""
    temporary_keyword = (
        "TEMPORARY"
        if spark.catalog.getTable(quote_table_name(table_name)).isTemporary
        else ""
    )
    for name, definition in definitions.items():
        if not temporary_keyword:
            # A temporary view with the same name would shadow the new one.
            spark.catalog.dropTempView(name)
        spark.sql(
            f"CREATE OR REPLACE {temporary_keyword} VIEW {quote_table_name(name)} AS {definition}"
        )


def refresh_views(
    spark: SparkSession, table_name: str, view_names: Sequence[str] = VIEW_NAMES
) -> None:
    """Recreate the named views from ``get_view_definitions`` over any table of clean listings."""
    definitions = get_view_definitions(table_name)
    create_views(spark, table_name, {name: definitions[name] for name in view_names})
