"""Queries that track advert history and market trends across raw crawls."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import history, relisting, sketches, trends
from shelfscope.operators.sightings import extract_observations
from shelfscope.queries import shared_sql as sql
from shelfscope.sources import snapshots
from shelfscope.sources.scratch import new_scratch_dir
from shelfscope.sources.tables import read_brand_dictionary, read_table


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_listings")


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_observations(_read_raw_listings(spark, data_dir))


def item_price_history(
    spark: SparkSession, data_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Build and return the per-advert price history table, overwriting any existing one."""
    table_dir = table_dir or new_scratch_dir(spark, "price-history")
    snapshots.replace_table(
        history.build_price_history(_read_observations(spark, data_dir)), table_dir
    )
    return snapshots.read_snapshot(spark, table_dir)


ITEM_PRICE_HISTORY_SQL = f"""
    WITH {sql.OBSERVATIONS_CTE},
    versions AS (
        SELECT item, (row_number() OVER history)::INT AS version, price, previous_price,
               crawled_at AS valid_from, lead(crawled_at) OVER history AS valid_to
        FROM per_crawl WHERE price IS DISTINCT FROM previous_price
        WINDOW history AS (PARTITION BY item ORDER BY crawled_at))
    SELECT v.*, count(*) AS sightings
    FROM versions v JOIN per_crawl s
      ON s.item = v.item AND crawled_at >= valid_from
     AND crawled_at < coalesce(valid_to, 'infinity')
    GROUP BY ALL"""


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each advert's observations into continuous listing periods."""
    return history.listing_spells(_read_observations(spark, data_dir))


LISTING_SPELLS_SQL = f"""
    WITH {sql.OBSERVATIONS_CTE},
    numbered AS (
        SELECT *, count(*) FILTER (previous_at IS NULL OR crawled_at > previous_at + INTERVAL 7 DAY)
                      OVER (PARTITION BY item ORDER BY crawled_at) AS spell
        FROM per_crawl)
    SELECT item, spell::INT AS spell, min(crawled_at) AS first_seen, max(crawled_at) AS last_seen,
           count(*) AS sightings,
           arg_min(price, crawled_at) AS first_price, arg_max(price, crawled_at) AS last_price,
           last_seen + INTERVAL 7 DAY >= (SELECT max(crawled_at) FROM per_crawl) AS is_open
    FROM numbered GROUP BY item, spell"""


def advert_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier advert survival per price segment, right-censoring open sessions."""
    return history.estimate_advert_survival(_read_observations(spark, data_dir))


ADVERT_SURVIVAL_SQL = f"""
    WITH spells AS (
        SELECT {sql.price_segment_sql("first_price")} AS price_bucket,
               (last_seen::DATE - first_seen::DATE)::INT AS days, is_open
        FROM ({LISTING_SPELLS_SQL})),
    lengths AS (
        SELECT price_bucket, days, count(*) FILTER (NOT is_open) AS ended,
               count(*) FILTER (is_open) AS open,
               (SELECT count(*) FROM spells o
                WHERE o.price_bucket = s.price_bucket AND o.days >= s.days) AS at_risk
        FROM spells s GROUP BY price_bucket, days)
    SELECT *,
           product(1 - ended / at_risk) OVER (PARTITION BY price_bucket ORDER BY days) AS survival
    FROM lengths"""


def inflated_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each seller's list prices that exceed the advert's prior 30-day high by over 10%."""
    return history.inflated_discounts(_read_observations(spark, data_dir))


INFLATED_DISCOUNTS_SQL = f"""
    WITH {sql.OBSERVATIONS_CTE},
    claimed AS (
        SELECT seller, old_price,
               (SELECT max(e.price) FROM per_crawl e
                WHERE e.item = s.item AND e.crawled_at < s.crawled_at
                  AND e.crawled_at >= s.crawled_at - INTERVAL 30 DAY) AS recent_high
        FROM per_crawl s WHERE seller IS NOT NULL AND old_price > price)
    SELECT seller, count(*) AS claims, count(recent_high) AS checkable,
           count(*) FILTER (10 * old_price > 11 * recent_high) AS inflated,
           inflated / nullif(checkable, 0) AS inflated_share
    FROM claimed GROUP BY seller"""


def price_cut_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly competitors respond to each seller's price cuts."""
    return history.price_cut_responses(_read_observations(spark, data_dir))


PRICE_CUT_RESPONSES_SQL = f"""
    WITH {sql.OBSERVATIONS_CTE},
    price_cuts AS (
        SELECT * FROM per_crawl
        WHERE seller IS NOT NULL AND name <> '' AND 20 * price <= 19 * previous_price),
    answered AS (
        SELECT seller,
               (SELECT min(epoch_us(b.crawled_at) - epoch_us(a.crawled_at)) / 3600e6
                FROM price_cuts b
                WHERE b.name = a.name AND b.seller <> a.seller AND b.crawled_at > a.crawled_at
                  AND b.crawled_at <= a.crawled_at + INTERVAL 168 HOUR) AS delay
        FROM price_cuts a)
    SELECT seller, count(*) AS cuts, count(delay) AS followed, avg(delay) AS avg_hours
    FROM answered GROUP BY seller"""


def weekly_brand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly advert count, market share and median price."""
    return trends.weekly_brand_trend(
        _read_observations(spark, data_dir), read_brand_dictionary(spark, data_dir)
    )


WEEKLY_BRAND_TREND_SQL = f"""
    WITH {sql.OBSERVATIONS_CTE},
    weeks AS (
        SELECT week, brand, count(*) AS item_count,
               count(*) / sum(count(*)) OVER (PARTITION BY week) AS share,
               median(price) AS median_price
        FROM per_week GROUP BY week, brand)
    SELECT w.*, 100 * (w.median_price / p.median_price - 1) AS change_pct
    FROM weeks w LEFT JOIN weeks p ON p.brand = w.brand AND p.week = w.week - 7"""


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per brand from adverts matched across consecutive weeks."""
    return trends.matched_price_index(
        _read_observations(spark, data_dir), read_brand_dictionary(spark, data_dir)
    )


MATCHED_PRICE_INDEX_SQL = f"""
    WITH {sql.OBSERVATIONS_CTE},
    links AS (
        SELECT w.week, w.brand, count(p.price) AS matched,
               coalesce(geomean(w.price / p.price), 1) AS link
        FROM per_week w LEFT JOIN per_week p ON p.item = w.item AND p.week = w.week - 7
        GROUP BY w.week, w.brand)
    SELECT *, 100 * product(link) OVER (PARTITION BY brand ORDER BY week) AS price_index
    FROM links"""


def weekly_item_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, churned and repriced adverts per week."""
    return trends.weekly_item_churn(_read_observations(spark, data_dir))


WEEKLY_ITEM_CHURN_SQL = f"""
    WITH {sql.OBSERVATIONS_CTE},
    weeks AS (
        SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
        FROM per_week),
    moves AS (
        SELECT * FROM (SELECT item, week, price, min(week) OVER (PARTITION BY item) AS debut
                       FROM per_week)
        FULL JOIN (SELECT item, week + 7 AS week, price AS before FROM per_week) USING (item, week))
    SELECT week, count(price) AS active, count(*) FILTER (week = debut) AS first_seen,
           count(*) FILTER (week > debut AND before IS NULL) AS returned,
           count(*) FILTER (price < before) AS cheaper, count(*) FILTER (price > before) AS dearer,
           count(*) FILTER (price = before) AS unchanged,
           count(before) FILTER (price IS NULL) AS gone
    FROM weeks LEFT JOIN moves USING (week) GROUP BY week"""


def demand_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week advert transitions between demand levels."""
    return trends.demand_transitions(_read_observations(spark, data_dir))


DEMAND_TRANSITIONS_SQL = f"""
    WITH {sql.OBSERVATIONS_CTE},
    levelled AS (
        SELECT *, {sql.demand_level_sql("sales")} AS level
        FROM (SELECT *, {sql.sales("sales_bucket")} AS sales FROM per_week))
    SELECT p.level AS from_level, w.level AS to_level, count(*) AS moves,
           count(*) / sum(count(*)) OVER (PARTITION BY p.level) AS share,
           count(*) FILTER (w.price < p.price) AS with_price_cut
    FROM levelled w JOIN levelled p ON p.item = w.item AND p.week = w.week - 7
    GROUP BY p.level, w.level"""


def market_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day market snapshots."""
    return trends.market_as_of(_read_observations(spark, data_dir))


MARKET_AS_OF_SQL = f"""
    WITH {sql.OBSERVATIONS_CTE},
    days AS (
        SELECT unnest(generate_series(min(crawled_at::DATE), max(crawled_at::DATE),
                                      INTERVAL 1 DAY))::DATE AS as_of
        FROM per_crawl),
    standing AS (
        SELECT as_of, arg_max(price, crawled_at) AS price, max(crawled_at)::DATE AS seen_on
        FROM days JOIN per_crawl ON crawled_at::DATE BETWEEN as_of - 13 AND as_of
        GROUP BY as_of, item)
    SELECT as_of, {sql.price_segment_sql("price")} AS price_bucket, count(*) AS item_count,
           count(*) FILTER (seen_on < as_of) AS carried, avg(price) AS avg_price
    FROM standing GROUP BY as_of, price_bucket"""


def relisting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shared group ID to adverts that a seller relisted under new URLs and titles."""
    return relisting.group_relisted_adverts(_read_raw_listings(spark, data_dir))


RELISTING_GROUPS_SQL = f"""
    WITH RECURSIVE postings AS (
        SELECT DISTINCT {sql.ITEM_KEY_SQL} AS item, seller, name FROM raw_listings WHERE item <> ''),
    links AS (
        SELECT DISTINCT a.item AS here, b.item AS there
        FROM postings a JOIN postings b USING (seller, name)
        WHERE trim(seller, ' ') <> '' AND trim(name, ' ') <> ''),
    reach(item, other) AS (
        SELECT item, item FROM postings
        UNION SELECT item, there FROM reach JOIN links ON other = here)
    SELECT item, min(other) AS group_item, count(*) AS group_size FROM reach GROUP BY item"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per brand and for the whole market."""
    return sketches.estimate_price_quantiles(
        _read_raw_listings(spark, data_dir), read_brand_dictionary(spark, data_dir)
    )


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct advert, title and seller counts per day and over the trailing 28 days."""
    return sketches.estimate_market_reach(_read_raw_listings(spark, data_dir))


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which sellers account for at least 0.1% of all search results."""
    return sketches.estimate_frequent_sellers(_read_raw_listings(spark, data_dir))
