"""Queries for the dashboard's filters, KPIs, summaries and published report."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import correlation, enrichment, kpis, overview
from shelfscope.operators.enrichment import MarketFilter, enrich, get_market_slice
from shelfscope.plans.report import get_headline_metrics, publish_report
from shelfscope.queries import shared_sql as sql
from shelfscope.rules import UNKNOWN_BRAND
from shelfscope.sources.scratch import new_scratch_dir
from shelfscope.sources.tables import read_table

EXPLORER_SELECTION = MarketFilter(
    brands=("Velmora", "Ocerra", "Dravik", "Araucênia", UNKNOWN_BRAND),
    price_min=2000,
    price_max=6000,
    demand_levels=("100-500", "500-1k", "1k-5k", "10k+"),
    min_rating=4.5,
)
REPORT_SELECTION = MarketFilter(
    excluded_brands=(UNKNOWN_BRAND,), price_min=1500, price_max=8000, min_rating=4.0
)


def _read_stored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_listings")


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored listing's price segment, sales estimate, demand level and discount."""
    listings = _read_stored_listings(spark, data_dir)
    return enrich(listings).drop(*set(listings.columns) - {"listing_id", "brand"})


ENRICH_LISTINGS_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT listing_id, brand, price, old_price, rating, price_bucket, sales_estimate, demand_level,
           discount_amount, discount_pct
    FROM enriched"""


def explorer_rows(
    spark: SparkSession, data_dir: str, selection: MarketFilter = EXPLORER_SELECTION
) -> DataFrame:
    """Return enriched listings filtered by brand, price, demand level and rating."""
    return enrichment.explorer_rows(
        get_market_slice(_read_stored_listings(spark, data_dir), selection)
    )


EXPLORER_ROWS_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT listing_id, name, brand, seller, sales_bucket, _source, source_file, _datetime, price,
           old_price, rating, price_bucket, sales_estimate, demand_level, discount_amount,
           discount_pct
    FROM enriched
    WHERE brand IN ('Velmora', 'Ocerra', 'Dravik', 'Araucênia', 'Unknown')
      AND price BETWEEN 2000 AND 6000
      AND demand_level IN ('100-500', '500-1k', '1k-5k', '10k+')
      AND rating >= 4.5"""


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available options for the dashboard's filters."""
    return overview.filter_domains(enrich(_read_stored_listings(spark, data_dir)))


FILTER_DOMAINS_SQL = f"""
    WITH {sql.ENRICHED_CTE},
    choices AS (
        SELECT 'brand' AS dimension, brand AS choice, row_number() OVER (ORDER BY brand) AS place
        FROM enriched GROUP BY brand
        UNION ALL SELECT 'demand_level', unnest({sql.DEMAND_LEVELS_SQL}), unnest(range(1, 7))
        UNION ALL SELECT 'price_bucket', unnest({sql.PRICE_SEGMENTS_SQL}), unnest(range(1, 4))
        UNION ALL SELECT 'price', 'all', 1)
    SELECT dimension, choice, place::INT AS position, count(listing_id) AS listings,
           min(price) AS min_price, max(price) AS max_price
    FROM choices LEFT JOIN enriched
      ON choice = CASE dimension WHEN 'brand' THEN brand WHEN 'demand_level' THEN demand_level
                                 WHEN 'price_bucket' THEN price_bucket ELSE 'all' END
    GROUP BY ALL"""


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five executive KPIs for the whole market, as numbers and formatted strings."""
    return kpis.market_kpis(get_market_slice(_read_stored_listings(spark, data_dir)))


MARKET_KPIS_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT *, format('{{:,}}', total_listings) AS listings_text,
           format('R$ {{:,}}', round_even(avg_price, 0)::BIGINT) AS price_text,
           format('{{:.2f}}', avg_rating) AS rating_text,
           format('{{:.1f}}%', pct_discounted) AS discounted_text,
           format('{{:,}}', high_traction_count) AS traction_text
    FROM (SELECT {sql.KPI_AGGREGATES_SQL} FROM sliced)"""


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI cube over brand, price segment and demand level, including all subtotals."""
    return kpis.kpi_cube(get_market_slice(_read_stored_listings(spark, data_dir)))


KPI_CUBE_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT brand, price_bucket, demand_level, total_listings, sellers, avg_price, avg_rating,
           pct_discounted, high_traction_count
    FROM (SELECT brand, price_bucket, demand_level, count(DISTINCT seller) AS sellers, {sql.KPI_AGGREGATES_SQL}
          FROM sliced GROUP BY CUBE (brand, price_bucket, demand_level))
    WHERE total_listings > 0"""


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved filter."""
    filters = read_table(spark, data_dir, "saved_filters")
    return kpis.saved_filter_kpis(
        get_market_slice(_read_stored_listings(spark, data_dir)), filters
    )


SAVED_FILTER_KPIS_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT filter_id, {sql.KPI_AGGREGATES_SQL}
    FROM saved_filters LEFT JOIN sliced
      ON (brands IS NULL OR list_contains(brands, brand))
     AND (demand_levels IS NULL OR list_contains(demand_levels, demand_level))
     AND (price_min IS NULL OR price >= price_min)
     AND (price_max IS NULL OR price <= price_max)
     AND (min_rating IS NULL OR rating >= min_rating)
    GROUP BY filter_id"""


def market_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate summary sentences for the most common brand, price segment and demand level."""
    return overview.market_insights(
        get_market_slice(_read_stored_listings(spark, data_dir))
    )


_SENTENCES = ", ".join(
    f"('{kind}', $${template}$$)"
    for kind, template in overview.INSIGHT_TEMPLATES.items()
)

MARKET_INSIGHTS_SQL = f"""
    WITH {sql.ENRICHED_CTE},
    leaders(ordinal, kind, top_value, listings) AS (
        (SELECT 1, 'brand', brand, count(*) FROM sliced GROUP BY brand
         ORDER BY count(*) DESC, brand LIMIT 1)
        UNION ALL
        (SELECT 2, 'segment', price_bucket, count(*) FROM sliced GROUP BY price_bucket
         ORDER BY count(*) DESC, min(price) LIMIT 1)
        UNION ALL
        (SELECT 3, 'demand', demand_level, count(*) FROM sliced GROUP BY demand_level
         ORDER BY count(*) DESC, min(sales_estimate) LIMIT 1)
        UNION ALL
        SELECT 1, 'none', NULL, 0 WHERE NOT EXISTS (FROM sliced))
    SELECT leaders.*, printf(template, coalesce(top_value, ''), listings::VARCHAR) AS sentence
    FROM leaders JOIN (VALUES {_SENTENCES}) sentences(kind, template) USING (kind)"""


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand ranking, with metrics as numbers and formatted strings."""
    return overview.with_ranking_display_columns(
        overview.brand_league(get_market_slice(_read_stored_listings(spark, data_dir)))
    )


BRAND_SUMMARY_SQL = f"""
    WITH {sql.ENRICHED_CTE}, {sql.BRAND_RANKING_CTE}
    SELECT *, format('R$ {{:,.2f}}', avg_price) AS price_text,
           format('{{:.2f}}', avg_rating) AS rating_text,
           format('{{:.1f}}%', avg_discount) AS discount_text,
           format('{{:.1f}}%', high_traction_share) AS traction_text
    FROM league"""


def quality_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each brand's top-rated, high-demand listings and compute the rating-demand lift."""
    return overview.compute_rating_demand_lift(
        get_market_slice(_read_stored_listings(spark, data_dir))
    )


QUALITY_CLUSTER_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT brand, count(*) AS listings,
           count(*) FILTER (rating >= 4.5) AS top_rated,
           count(*) FILTER (sales_estimate >= 500) AS high_traction,
           count(*) FILTER (rating >= 4.5 AND sales_estimate >= 500) AS cluster_size,
           cluster_size > 0 AS has_cluster,
           cluster_size * listings / nullif(top_rated * high_traction, 0) AS lift
    FROM sliced GROUP BY brand"""


def demand_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of discount, rating and price with demand, per brand and overall."""
    return correlation.compute_demand_correlations(
        get_market_slice(_read_stored_listings(spark, data_dir))
    )


DEMAND_DRIVERS_SQL = f"""
    WITH {sql.ENRICHED_CTE},
    measured AS (
        SELECT brand, list_position({sql.DEMAND_LEVELS_SQL}, demand_level) AS y,
               unnest(['discount', 'rating', 'price']) AS driver,
               unnest([round(discount_pct, 6), rating, price]) AS x
        FROM sliced),
    scoped AS (
        SELECT unnest([brand, NULL]) AS brand, driver, x, y FROM measured
        WHERE x > 0 OR driver = 'discount'),
    ranked AS (
        SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
               (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
        FROM scoped
        WINDOW by_x AS (PARTITION BY brand, driver ORDER BY x),
               by_y AS (PARTITION BY brand, driver ORDER BY y))
    SELECT brand, driver, count(*) AS n,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
           if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
    FROM ranked GROUP BY brand, driver"""


def market_report(
    spark: SparkSession, data_dir: str, selection: MarketFilter = REPORT_SELECTION
) -> DataFrame:
    """Publish a report for ``selection`` and return its headline metrics."""
    report = publish_report(
        _read_stored_listings(spark, data_dir),
        new_scratch_dir(spark, "report"),
        selection,
    )
    return get_headline_metrics(spark, report)


MARKET_REPORT_SQL = f"""
    WITH {sql.ENRICHED_CTE},
    chosen AS (
        SELECT * FROM sliced
        WHERE brand <> 'Unknown' AND price BETWEEN 1500 AND 8000 AND rating >= 4),
    figures(section, label, value) AS (
        SELECT 'kpi', label, value
        FROM (UNPIVOT (SELECT {sql.KPI_AGGREGATES_SQL} FROM chosen) ON COLUMNS(*) INTO NAME label VALUE value)
        UNION ALL
        SELECT 'demand', label, (SELECT count(*) FROM chosen WHERE demand_level = label)
        FROM unnest({sql.DEMAND_LEVELS_SQL}) levels(label)
        UNION ALL
        SELECT 'segment', label, (SELECT count(*) FROM chosen WHERE price_bucket = label)
        FROM unnest({sql.PRICE_SEGMENTS_SQL}) segments(label)
        UNION ALL
        SELECT 'discount', demand_level, avg(discount_pct) FROM chosen GROUP BY demand_level
        UNION ALL
        (SELECT 'brand_share', brand, count(*) FROM chosen GROUP BY brand
         ORDER BY count(*) DESC, brand LIMIT 15)
        UNION ALL
        (SELECT 'brand_price', brand, avg(price) FROM chosen GROUP BY brand
         ORDER BY round(avg(price), 8) DESC, brand LIMIT 15))
    SELECT * FROM figures WHERE EXISTS (FROM chosen)"""
