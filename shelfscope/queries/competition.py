"""Queries that compare the sellers, products and listings of the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.operators import positioning, products, rivals, sellers
from shelfscope.operators.enrichment import enrich
from shelfscope.operators.title_matching import match_titles
from shelfscope.queries import shared_sql as sql
from shelfscope.sources.tables import read_table


def _read_stored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_listings")


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each seller's assortment, top brand, prices, discounts, ratings and traction."""
    return sellers.seller_scorecard(enrich(_read_stored_listings(spark, data_dir)))


SELLER_SCORECARD_SQL = f"""
    WITH {sql.ENRICHED_CTE}
    SELECT seller, count(*) AS listings, count(DISTINCT brand) AS brands,
           count(DISTINCT name) AS titles,
           first(brand ORDER BY brand_rows DESC, brand) AS top_brand,
           median(price) FILTER (price > 0) AS median_price,
           avg(rating) FILTER (rating > 0) AS avg_rating,
           100 * count(*) FILTER (old_money > 0 AND old_money > new_money) / count(*)
               AS pct_discounted,
           count(*) FILTER (sales_estimate >= 500) AS high_traction_count
    FROM (SELECT *, count(*) OVER (PARTITION BY seller, brand) AS brand_rows FROM enriched)
    WHERE seller IS NOT NULL GROUP BY seller"""


def seller_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map seller names that differ only in case or whitespace to a canonical name."""
    return sellers.get_canonical_seller_names(_read_stored_listings(spark, data_dir))


SELLER_SPELLINGS_SQL = r"""
    SELECT seller, listings, first_value(seller) OVER alike AS canonical_seller,
           count(*) OVER alike AS spellings, sum(listings) OVER alike::BIGINT AS total_listings
    FROM (SELECT seller, count(*) AS listings FROM stored_listings
          WHERE seller IS NOT NULL GROUP BY seller)
    WINDOW alike AS (PARTITION BY trim(regexp_replace(lower(seller), '[\s\pZ]+', ' ', 'g'))
                     ORDER BY listings DESC, seller
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seller concentration metrics, including HHI, per brand and price segment."""
    return sellers.seller_concentration(enrich(_read_stored_listings(spark, data_dir)))


SELLER_CONCENTRATION_SQL = f"""
    WITH {sql.ENRICHED_CTE},
    sellers AS (
        SELECT brand, price_bucket, count(*) AS size,
               sum(count(*)) OVER (PARTITION BY brand, price_bucket) AS total,
               sum(count(*)) OVER largest_first AS so_far, row_number() OVER largest_first AS place
        FROM enriched WHERE seller IS NOT NULL AND price IS NOT NULL
        GROUP BY brand, price_bucket, seller
        WINDOW largest_first AS (PARTITION BY brand, price_bucket ORDER BY count(*) DESC, seller))
    SELECT brand, price_bucket, sum(size)::BIGINT AS listings, count(*) AS sellers,
           10000 * sum((size / total) ** 2) AS hhi,
           sum(size / total) FILTER (place <= 3) AS top3_share,
           min(place) FILTER (5 * so_far >= 4 * total) AS sellers_for_80
    FROM sellers GROUP BY brand, price_bucket"""


def seller_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's price index, controlling for product mix."""
    return sellers.seller_price_levels(_read_stored_listings(spark, data_dir))


_SWEEPS = "".join(f""",
    effects_{iteration} AS (
        SELECT seller, count(*) AS listings, sum(y - level) / (count(*) + 5) AS effect
        FROM (SELECT seller, y, avg(y - effect) OVER (PARTITION BY name) AS level
              FROM offers JOIN effects_{iteration - 1} USING (seller))
        GROUP BY seller)""" for iteration in range(1, 11))

SELLER_PRICE_LEVELS_SQL = f"""
    WITH offers AS (
        SELECT name, seller, ln(new_money) AS y FROM stored_listings
        WHERE name IS NOT NULL AND seller IS NOT NULL AND new_money > 0),
    effects_0 AS (SELECT DISTINCT seller, 0 AS effect FROM offers){_SWEEPS}
    SELECT seller, listings, 100 * exp(effect) AS price_level FROM effects_10"""


def seller_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each seller's top five competitors by number of shared products."""
    return rivals.find_seller_competitors(_read_stored_listings(spark, data_dir))


SELLER_RIVALS_SQL = f"""
    WITH {sql.BEST_OFFERS_CTE},
    ranges AS (SELECT *, count(*) OVER (PARTITION BY seller) AS products FROM best_offers)
    SELECT a.seller, b.seller AS rival,
           (row_number() OVER (PARTITION BY a.seller ORDER BY count(*) DESC, b.seller))::INT
               AS position,
           count(*) AS shared_products, count(*) / (a.products + b.products - count(*)) AS overlap,
           count(*) FILTER (a.price < b.price) AS cheaper_on,
           count(*) FILTER (a.price > b.price) AS dearer_on
    FROM ranges a JOIN ranges b ON a.name = b.name AND a.seller <> b.seller
    GROUP BY a.seller, b.seller, a.products, b.products QUALIFY position <= 5"""


def product_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price range across sellers and its cheapest seller."""
    return products.product_price_spread(_read_stored_listings(spark, data_dir))


PRODUCT_PRICE_SPREAD_SQL = f"""
    WITH {sql.BEST_OFFERS_CTE}
    SELECT name, count(*) AS sellers, min(price) AS min_price, median(price) AS median_price,
           max(price) AS max_price, 100 * (max_price - min_price) / min_price AS spread_pct,
           first(seller ORDER BY price, seller) AS cheapest_seller,
           list(price ORDER BY price)[2] AS runner_up_price
    FROM best_offers GROUP BY name HAVING count(*) >= 2"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers among each product's listings using the modified z-score."""
    return products.price_outliers(_read_stored_listings(spark, data_dir))


PRICE_OUTLIERS_SQL = """
    WITH centred AS (
        SELECT listing_id, name, new_money AS price, median(new_money) OVER product AS median_price
        FROM stored_listings WHERE name IS NOT NULL AND new_money > 0
        WINDOW product AS (PARTITION BY name) QUALIFY count(*) OVER product >= 5)
    SELECT *, 0.6745 * (price - median_price) / mad AS score
    FROM (SELECT *, median(abs(price - median_price)) OVER (PARTITION BY name) AS mad FROM centred)
    WHERE mad >= 0.001 AND abs(score) > 3.5"""


def best_value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings on each brand's Pareto frontier of price, rating and sales."""
    return positioning.best_value_frontier(
        enrich(_read_stored_listings(spark, data_dir))
    )


BEST_VALUE_FRONTIER_SQL = f"""
    WITH {sql.ENRICHED_CTE},
    points AS (
        SELECT listing_id, brand, price, rating, sales_estimate FROM enriched
        WHERE price > 0 AND rating > 0)
    SELECT a.*, count(b.listing_id) = 0 AS market_best
    FROM points a LEFT JOIN points b
      ON b.price <= a.price AND b.rating >= a.rating AND b.sales_estimate >= a.sales_estimate
     AND (b.price, b.rating, b.sales_estimate) <> (a.price, a.rating, a.sales_estimate)
    GROUP BY ALL HAVING count(*) FILTER (b.brand = a.brand) = 0"""


def nearest_rival_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each branded listing to another brand's closest-priced listing at its demand level."""
    branded_df = _read_stored_listings(spark, data_dir).filter(col("brand").isNotNull())
    return positioning.nearest_rival_listing(enrich(branded_df))


NEAREST_RIVAL_LISTING_SQL = f"""
    WITH used AS (SELECT * FROM stored_listings WHERE brand IS NOT NULL AND new_money > 0),
    {sql.enriched_rows_cte("used")},
    nearest AS (
        SELECT a.listing_id, a.demand_level, a.price,
               min({{gap: abs(round(100 * a.price) - round(100 * b.price)), price: b.price,
                     id: b.listing_id, brand: b.brand}}) AS rival
        FROM enriched a LEFT JOIN enriched b
          ON a.demand_level = b.demand_level AND a.brand <> b.brand
        GROUP BY ALL)
    SELECT listing_id, demand_level, price,
           rival.id AS rival_id, rival.brand AS rival_brand, rival.price AS rival_price
    FROM nearest"""


def match_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of near-duplicate product titles with their prices."""
    return match_titles(_read_stored_listings(spark, data_dir))


MATCH_PRODUCT_TITLES_SQL = r"""
    WITH titles AS (
        SELECT brand, name, min(new_money) AS price,
               list_distinct(regexp_extract_all(lower(name), '[\pL\pN]+')) AS words
        FROM stored_listings WHERE brand IS NOT NULL AND name IS NOT NULL AND new_money > 0
        GROUP BY brand, name),
    pairs AS (
        SELECT a.brand, a.name AS name_a, b.name AS name_b, a.price AS price_a, b.price AS price_b,
               len(list_intersect(a.words, b.words)) AS shared,
               len(a.words) + len(b.words) - shared AS either
        FROM titles a JOIN titles b ON a.brand = b.brand AND a.name < b.name)
    SELECT brand, name_a, name_b, shared / either AS similarity, price_a, price_b
    FROM pairs WHERE shared > 0 AND 10 * shared >= 9 * either"""
