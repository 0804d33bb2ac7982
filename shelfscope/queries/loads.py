"""Queries that run a load job against a scratch warehouse and return the persisted output."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import cleaning
from shelfscope.operators.enrichment import get_market_slice
from shelfscope.operators.overview import brand_league
from shelfscope.plans import backfill, merge
from shelfscope.plans.views import refresh_views
from shelfscope.plans.warehouse import Warehouse
from shelfscope.queries import RUN_TIME
from shelfscope.queries import shared_sql as sql
from shelfscope.schemas import CLEAN_LISTING_SCHEMA
from shelfscope.sources import jsonl
from shelfscope.sources.scratch import new_scratch_dir
from shelfscope.sources.tables import read_rules, read_table


def _read_and_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_listings")
    return cleaning.clean_listings(raw, read_rules(spark, data_dir), RUN_TIME)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean table from all raw listings and return it."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "rebuild"))
    warehouse.replace_table(_read_and_clean_listings(spark, data_dir))
    return warehouse.listings()


CLEAN_LISTINGS_SQL = f"WITH {sql.clean_rows_cte()} SELECT * FROM clean"


def raw_to_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings and rank brands by listing count, with mean price and discount."""
    return brand_league(get_market_slice(clean_listings(spark, data_dir)))


RAW_TO_BRAND_REPORT_SQL = f"""
    WITH {sql.clean_rows_cte()}, {sql.enriched_rows_cte("clean")}, {sql.BRAND_RANKING_CTE}
    SELECT * FROM league"""


def upsert_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw listings, upsert them into the stored table and return the result."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "merge"), "merged_offers")
    warehouse.replace_table(
        read_table(spark, data_dir, "stored_listings"), keep_if_empty=False
    )
    merge.upsert(_read_and_clean_listings(spark, data_dir), warehouse)
    return warehouse.read_table()


UPSERT_OFFERS_SQL = f"""
    WITH {sql.clean_rows_cte()},
    target AS (
        SELECT *, row({sql.OFFER_KEY_SQL}) AS offer FROM stored_listings
        QUALIFY listing_id = max(listing_id) OVER (PARTITION BY {sql.OFFER_KEY_SQL})),
    fresh AS (SELECT *, row({sql.OFFER_KEY_SQL}) AS offer FROM clean)
    SELECT fresh.* EXCLUDE (offer), listing_id,
           if(listing_id IS NULL, 'inserted', 'updated') AS action
    FROM fresh LEFT JOIN target ON fresh.offer IS NOT DISTINCT FROM target.offer
    UNION ALL BY NAME
    SELECT * EXCLUDE (offer), 'kept' AS action
    FROM target ANTI JOIN fresh ON fresh.offer IS NOT DISTINCT FROM target.offer"""


def backfill_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily snapshots and return the run log."""
    raw = read_table(spark, data_dir, "raw_listings")
    landing_files = read_table(spark, data_dir, "landing_files")
    snapshots_dir = new_scratch_dir(spark, "backfill")
    backfill.backfill(
        raw, landing_files, snapshots_dir, read_rules(spark, data_dir), RUN_TIME
    )
    return backfill.build_backfill_run_log(raw, landing_files, snapshots_dir)


BACKFILL_DAILY_LOADS_SQL = f"""
    WITH files AS (
        SELECT source_file, landed_at::DATE AS run_date FROM landing_files
        WHERE ends_with(source_file, '.jsonl')),
    dated AS (SELECT * FROM raw_listings JOIN files USING (source_file)),
    {sql.keyed_rows_cte("dated", within="run_date,")},
    days AS (
        SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS day
        FROM files),
    runs AS (
        SELECT day AS run_date,
               (SELECT count(*) FROM files f WHERE f.run_date = day) AS new_files,
               (SELECT count(*) FROM dated d WHERE d.run_date = day) AS rows_read,
               (SELECT count(*) FROM keyed k
                WHERE k.run_date = day AND line_id = last_line AND flaw IS NULL) AS rows_clean
        FROM days)
    SELECT *, coalesce(last_value(nullif(rows_clean, 0) IGNORE NULLS) OVER (ORDER BY run_date), 0)
                  AS table_rows
    FROM runs"""


def export_clean_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored table as sorted JSONL and read it back with each row's position."""
    listings = read_table(spark, data_dir, "stored_listings")
    export_dir = jsonl.export_by_name(
        listings, new_scratch_dir(spark, "export"), ties=["listing_id"]
    )
    exported = jsonl.read_jsonl_with_position(spark, export_dir, listings.schema)
    return exported.select("listing_id", "position", *CLEAN_LISTING_SCHEMA.names)


EXPORT_CLEAN_JSONL_SQL = """
    SELECT listing_id, row_number() OVER (ORDER BY name NULLS LAST, listing_id) AS position,
           * EXCLUDE (listing_id)
    FROM stored_listings"""


def _read_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    read_table(spark, data_dir, "stored_listings").createOrReplaceTempView(
        "stored_listings"
    )
    refresh_views(spark, "stored_listings", (name,))
    return spark.table(name)


def _rounded_mean_sql(column: str) -> str:
    """Return SQL for a two-decimal mean, using integers scaled by 1e9 to round ties exactly."""
    scaled_sum = f"sum(round({column} * 1e9)::HUGEINT)"
    divisor = f"(nullif(count({column}), 0)::HUGEINT * 10000000)"
    return f"(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor}))) / 100"


def vw_brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view of listing counts and mean prices, rating and discount per brand."""
    return _read_view(spark, data_dir, "vw_brand_summary")


VW_BRAND_SUMMARY_SQL = f"""
    SELECT brand, count(*) AS total_listings,
           {_rounded_mean_sql("new_money")} AS avg_price,
           {_rounded_mean_sql("old_money")} AS avg_old_price,
           {_rounded_mean_sql("reviews_rating_number")} AS avg_rating,
           {_rounded_mean_sql("discount")} AS avg_discount_pct
    FROM (SELECT *, 100 * (old_money - new_money) / nullif(old_money, 0) AS discount
          FROM stored_listings)
    WHERE brand IS NOT NULL GROUP BY brand"""


def vw_price_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view of listing counts per price bucket."""
    return _read_view(spark, data_dir, "vw_price_buckets")


VW_PRICE_BUCKETS_SQL = """
    SELECT price_bucket, count(*) AS total_listings
    FROM stored_listings
    JOIN (VALUES ('Até R$2k', '-inf'::DOUBLE, 2000), ('R$2k–4k', 2000, 4000),
                 ('R$4k–6k', 4000, 6000), ('R$6k–8k', 6000, 8000),
                 ('Acima R$8k', 8000, 'inf'::DOUBLE)) bands(price_bucket, low, high)
      ON new_money >= low AND new_money < high
    GROUP BY price_bucket"""


def vw_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view that ranks all sellers by listing count."""
    return _read_view(spark, data_dir, "vw_top_sellers")


VW_TOP_SELLERS_SQL = f"""
    SELECT seller, row_number() OVER (ORDER BY count(*) DESC, seller) AS position,
           count(*) AS total_listings, {_rounded_mean_sql("new_money")} AS avg_price
    FROM stored_listings WHERE seller IS NOT NULL GROUP BY seller"""
