"""Queries that build the dashboard's chart datasets for the whole market."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import charts
from shelfscope.operators.enrichment import get_market_slice
from shelfscope.queries import shared_sql as sql
from shelfscope.sources.tables import read_table


def _read_market_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_market_slice(read_table(spark, data_dir, "stored_listings"))


def demand_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per demand level."""
    return charts.demand_distribution(_read_market_slice(spark, data_dir))


DEMAND_DISTRIBUTION_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT demand_level, list_position({sql.DEMAND_LEVELS_SQL}, demand_level) AS position,
           count(price) AS listings
    FROM unnest({sql.DEMAND_LEVELS_SQL}) levels(demand_level) LEFT JOIN sliced USING (demand_level)
    GROUP BY demand_level"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings in 30 equal-width price bins."""
    return charts.price_histogram(_read_market_slice(spark, data_dir))


PRICE_HISTOGRAM_SQL = f"""
    WITH {sql.ENRICHED_CTE},
    bins AS (
        SELECT lo, hi, unnest(generate_series(1, if(lo = hi, 1, 30)))::INT AS bin
        FROM (SELECT min(price) AS lo, max(price) AS hi FROM sliced) WHERE lo IS NOT NULL)
    SELECT bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low, lo + bin * (hi - lo) / 30 AS bin_high,
           count(price) AS listings
    FROM bins LEFT JOIN sliced
      ON bin = if(lo = hi, 1, least(1 + floor(30 * (price - lo) / (hi - lo)), 30))
    GROUP BY ALL"""


def top_brands_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 brands by mean price."""
    return charts.top_brands_by_price(_read_market_slice(spark, data_dir))


TOP_BRANDS_BY_PRICE_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT brand, (row_number() OVER (ORDER BY round(avg(price), 8) DESC, brand))::INT AS position,
           avg(price) AS avg_price
    FROM sliced GROUP BY brand QUALIFY position <= 15"""


def brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 brands by listing count."""
    return charts.brand_market_share(_read_market_slice(spark, data_dir))


BRAND_MARKET_SHARE_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT brand, (row_number() OVER (ORDER BY count(*) DESC, brand))::INT AS position,
           count(*) AS listings
    FROM sliced GROUP BY brand QUALIFY position <= 15"""


def price_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per price segment, ranked by descending count."""
    return charts.price_segment_counts(_read_market_slice(spark, data_dir))


PRICE_SEGMENT_COUNTS_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT price_bucket,
           (row_number() OVER (ORDER BY count(price) DESC,
                                        list_position({sql.PRICE_SEGMENTS_SQL}, price_bucket)))::INT
               AS position,
           count(price) AS listings
    FROM unnest({sql.PRICE_SEGMENTS_SQL}) segments(price_bucket) LEFT JOIN sliced USING (price_bucket)
    GROUP BY price_bucket"""


def brand_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per demand level for each of the ten largest brands."""
    return charts.brand_vs_demand(_read_market_slice(spark, data_dir))


_LARGEST_BRANDS = (
    "SELECT brand FROM sliced GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 10"
)

BRAND_VS_DEMAND_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT brand, demand_level, count(*) AS listings FROM sliced
    WHERE brand IN ({_LARGEST_BRANDS}) GROUP BY ALL"""


def top_brand_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings of the ten largest brands for the demand drill-down."""
    listings = charts.top_brand_listings(_read_market_slice(spark, data_dir))
    return listings.select(
        "listing_id", "name", "brand", "price", "rating", "demand_level"
    )


TOP_BRAND_LISTINGS_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT listing_id, name, brand, price, rating, demand_level FROM sliced
    WHERE brand IN ({_LARGEST_BRANDS})"""


def rating_by_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of ratings per demand level."""
    return charts.rating_by_demand(_read_market_slice(spark, data_dir))


RATING_BY_DEMAND_SQL = f"""
    WITH {sql.ENRICHED_CTE},
    boxes AS (
        SELECT demand_level, quantile_cont(rating, 0.25) AS q1, median(rating) AS median,
               quantile_cont(rating, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
        FROM sliced GROUP BY demand_level)
    SELECT demand_level, count(*) AS listings, q1, median, q3,
           min(rating) FILTER (rating >= q1 - reach) AS whisker_low,
           max(rating) FILTER (rating <= q3 + reach) AS whisker_high,
           count(*) FILTER (rating NOT BETWEEN q1 - reach AND q3 + reach) AS outliers
    FROM sliced JOIN boxes USING (demand_level) GROUP BY demand_level, q1, median, q3"""


def discount_by_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean discount per demand level."""
    return charts.discount_by_demand(_read_market_slice(spark, data_dir))


DISCOUNT_BY_DEMAND_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT demand_level, avg(discount_pct) AS avg_discount_pct FROM sliced GROUP BY ALL"""


def price_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by demand level, brand and price, with each level's empirical price CDF."""
    return charts.price_vs_demand(_read_market_slice(spark, data_dir))


PRICE_VS_DEMAND_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT demand_level, brand, price, count(*) AS listings, max(share) AS share_at_or_below
    FROM (SELECT *, cume_dist() OVER (PARTITION BY demand_level ORDER BY price) AS share
          FROM sliced)
    GROUP BY ALL"""


def market_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one point per listing for the positioning map."""
    return charts.market_landscape(_read_market_slice(spark, data_dir))


MARKET_LANDSCAPE_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT listing_id, brand, price, rating, demand_level,
           [10, 20, 40, 70, 110, 160][list_position({sql.DEMAND_LEVELS_SQL}, demand_level)] AS demand_size
    FROM sliced"""


def landscape_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a weighted, stratified sample small enough to plot on the positioning map."""
    return charts.sample_landscape(_read_market_slice(spark, data_dir), seed=seed)
