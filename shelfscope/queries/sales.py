"""Queries on the sellers' daily sales reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import sales
from shelfscope.plans.sales_mart import load_sales, read_mart
from shelfscope.queries import shared_sql as sql
from shelfscope.scaling.groups import estimate_partition_count
from shelfscope.sources.scratch import new_scratch_dir
from shelfscope.sources.tables import read_brand_dictionary, read_table

_SALES_DAYS = f"""
    reports AS (
        SELECT * FROM advert_sales
        QUALIFY sale_id = max(sale_id) OVER (PARTITION BY item, sold_on)),
    cards AS (
        SELECT {sql.ITEM_KEY_SQL} AS item, crawled_at::DATE AS sold_on, {sql.ROW_BRAND_SQL} AS brand, seller
        FROM raw_listings r
        QUALIFY row_number() OVER (PARTITION BY item, sold_on
                                   ORDER BY crawled_at DESC, line_id DESC) = 1),
    sales_days AS (
        SELECT reports.*, coalesce(brand, 'Unknown') AS brand, seller,
               units * (price - unit_cost) AS margin
        FROM reports ASOF LEFT JOIN cards USING (item, sold_on)
        WHERE item <> '' AND price > 0 AND unit_cost > 0 AND units >= 0)"""


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales mart and return weekly units, revenue and margin per brand."""
    reports, raw = (
        read_table(spark, data_dir, name) for name in ("advert_sales", "raw_listings")
    )
    mart_dir = new_scratch_dir(spark, "sales")
    load_sales(reports, raw, mart_dir, read_brand_dictionary(spark, data_dir))
    return sales.aggregate_weekly_brand_sales(read_mart(spark, mart_dir))


SALES_MART_SQL = f"""
    WITH {_SALES_DAYS}
    SELECT date_trunc('week', sold_on)::DATE AS week, brand, count(DISTINCT item) AS adverts,
           count(DISTINCT seller) AS sellers, sum(units)::BIGINT AS units,
           sum(units * price) AS revenue, sum(margin) AS margin,
           revenue / nullif(sum(revenue) OVER (PARTITION BY week), 0) AS revenue_share
    FROM sales_days GROUP BY week, brand"""


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit sales lift and margin impact of each brand's price cuts."""
    reports, raw = (
        read_table(spark, data_dir, name) for name in ("advert_sales", "raw_listings")
    )
    brand_dictionary = read_brand_dictionary(spark, data_dir)
    num_partitions = estimate_partition_count(reports, raw)
    daily_sales = sales.attribute_sales(
        sales.sales_days(reports), raw, brand_dictionary, num_partitions
    )
    return sales.promotion_lift(daily_sales)


PROMOTION_LIFT_SQL = f"""
    WITH {_SALES_DAYS},
    islands AS (
        SELECT *, round(price * 100) AS cents,
               row_number() OVER (PARTITION BY item ORDER BY sold_on)
               - row_number() OVER (PARTITION BY item, cents ORDER BY sold_on) AS island
        FROM sales_days),
    periods AS (
        SELECT item, cents, min(sold_on) AS first_day, arg_min(brand, sold_on) AS brand,
               count(*) AS n_days, sum(units) AS units, sum(margin) AS margin
        FROM islands GROUP BY item, cents, island),
    compared AS (
        SELECT *, 100 * (lag(cents) OVER advert - cents) / lag(cents) OVER advert AS cut,
               lag(units / n_days) OVER advert * n_days AS baseline_units,
               lag(margin / n_days) OVER advert * n_days AS baseline_margin
        FROM periods WINDOW advert AS (PARTITION BY item ORDER BY first_day))
    SELECT brand, if(cut >= 20, '20+', if(cut >= 10, '10-20', '5-10')) AS depth,
           count(*) AS promotions, sum(n_days)::BIGINT AS promotion_days,
           sum(units)::BIGINT AS units, sum(baseline_units) AS baseline_units,
           sum(margin) AS margin, sum(baseline_margin) AS baseline_margin,
           sum(units) / nullif(sum(baseline_units), 0) AS lift
    FROM compared WHERE cut >= 5 GROUP BY brand, depth"""
