"""DuckDB expressions and common table expressions (CTEs) shared by the reference queries."""

from shelfscope.queries import RUN_TIME

OFFER_KEY_SQL = "brand, name, old_money, new_money, seller, sales_bucket"
DEMAND_LEVELS_SQL = "['0-100', '100-500', '500-1k', '1k-5k', '5k-10k', '10k+']"
PRICE_SEGMENTS_SQL = "['Budget', 'Mid-range', 'Premium']"
ITEM_KEY_SQL = "regexp_extract(url, '^[^?#]*')"


def parse_number_sql(text: str) -> str:
    """Return SQL that parses a finite number, ignoring surrounding whitespace, or yields null."""
    pattern = r"^[\s\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\pZ]*$"
    value = f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def price(column: str) -> str:
    """Return SQL that parses a Brazilian-formatted price string as a number."""
    return parse_number_sql(f"replace(replace({column}, '.', ''), ',', '.')")


def parse_rating_sql(column: str) -> str:
    """Return SQL that parses a rating string as a number."""
    return parse_number_sql(f"replace(replace({column}, ',', '.'), 'ou', '')")


def sales(column: str) -> str:
    """Return SQL that parses a sales bucket string as a unit count."""
    digits = f"coalesce(regexp_extract({column}, '[0-9]+'), '')"
    amount = (
        f"coalesce(TRY_CAST('0' || {digits} AS BIGINT), 9223372036854775807)::HUGEINT"
    )
    multiplier = (
        f"CASE WHEN regexp_matches(lower({column}), 'mil|k') THEN 1000 ELSE 1 END"
    )
    return f"least({amount} * {multiplier}, 9223372036854775807)::BIGINT"


def demand_level_sql(amount: str) -> str:
    """Return SQL that maps a sales count to its demand level."""
    level_index = " + ".join(
        f"({amount} >= {threshold})::INT" for threshold in (100, 500, 1000, 5000, 10000)
    )
    return f"{DEMAND_LEVELS_SQL}[1 + {level_index}]"


def price_segment_sql(amount: str) -> str:
    """Return SQL that maps a price to its segment."""
    return f"{PRICE_SEGMENTS_SQL}[CASE WHEN {amount} < 2000 THEN 1 WHEN {amount} < 5000 THEN 2 ELSE 3 END]"


def first_keyword_match_sql(
    text: str, column: str = "brand", dictionary: str = "brand_keywords"
) -> str:
    """Return SQL that looks up ``column`` for the first keyword, by priority, found in ``text``."""
    return f"""(SELECT arg_min(k.{column}, k.priority) FROM {dictionary} k
                WHERE contains(lower({text}), k.keyword))"""


ROW_BRAND_SQL = first_keyword_match_sql("coalesce(r.brand, r.name)")

TERM_PATTERNS_CTE = r"""term_patterns AS (
    SELECT DISTINCT term,
           if(regexp_matches(term, '^[\pL\pN_]'), '(^|[^\pL\pN_])', '[\pL\pN_]')
           || '\Q' || term || '\E'
           || if(regexp_matches(term, '[\pL\pN_]$'), '($|[^\pL\pN_])', '[\pL\pN_]') AS pattern
    FROM noise_terms)"""


def matched_terms_sql(text: str) -> str:
    """Return SQL listing the distinct noise terms in ``text``. Requires ``TERM_PATTERNS_CTE``."""
    return f"""(SELECT coalesce(list(t.term), []) FROM term_patterns t
                WHERE CASE WHEN contains(lower({text}), t.term)
                           THEN regexp_matches(lower({text}), t.pattern) END)"""


def keyed_rows_cte(source: str = "raw_listings", within: str = "") -> str:
    """Build the ``keyed`` CTE: rows with their offer key, its latest line ID and any rejection reason."""
    return f"""{TERM_PATTERNS_CTE},
    parsed AS (
        SELECT r.* REPLACE (
            {ROW_BRAND_SQL} AS brand,
            {price("r.old_money")} AS old_money,
            coalesce({price("r.new_money")}, {price("r.old_money")}) AS new_money,
            coalesce({parse_rating_sql("r.reviews_rating_number")}, 0) AS reviews_rating_number),
            len({matched_terms_sql("r.name")}) > 0 AS is_accessory
        FROM {source} r),
    healed AS (
        SELECT * REPLACE (
            CASE WHEN old_money IS NULL OR old_money < 500 OR old_money < new_money
                 THEN new_money ELSE old_money END AS old_money)
        FROM parsed),
    keyed AS (
        SELECT *,
               first_value(line_id) OVER (PARTITION BY {within} {OFFER_KEY_SQL}
                                          ORDER BY source_file DESC, line_id DESC) AS last_line,
               CASE WHEN name IS NULL THEN 'no_title'
                    WHEN is_accessory THEN 'accessory'
                    WHEN new_money IS NULL THEN 'no_price'
                    WHEN new_money < 1000 THEN 'price_low'
                    WHEN new_money > 10000 THEN 'price_high'
                    WHEN brand IS NULL THEN 'unknown_brand' END AS flaw
        FROM healed)"""


def clean_rows_cte(source: str = "raw_listings") -> str:
    """Build the ``clean`` CTE: the valid, deduplicated listings from ``source``."""
    return f"""{keyed_rows_cte(source)},
    clean AS (
        SELECT name, brand, seller, reviews_rating_number, sales_bucket, old_money, new_money,
               url AS _source, source_file, TIMESTAMP '{RUN_TIME}' AS _datetime
        FROM keyed WHERE line_id = last_line AND flaw IS NULL)"""


def enriched_rows_cte(source: str = "stored_listings") -> str:
    """Build the ``enriched`` (derived columns) and ``sliced`` (non-null price and rating) CTEs."""
    return f"""
    counted AS (SELECT *, {sales("sales_bucket")} AS sales_estimate FROM {source}),
    enriched AS (
        SELECT * REPLACE (coalesce(brand, 'Unknown') AS brand),
               new_money AS price,
               old_money AS old_price,
               CASE WHEN reviews_rating_number IS NOT NULL
                    THEN least(greatest(reviews_rating_number, 0), 5) END AS rating,
               {price_segment_sql("new_money")} AS price_bucket,
               {demand_level_sql("sales_estimate")} AS demand_level,
               CASE WHEN old_money < new_money THEN 0 ELSE old_money - new_money END
                   AS discount_amount,
               CASE WHEN old_money > 0 AND old_money > new_money
                    THEN least(100 * (old_money - new_money) / old_money, 100) ELSE 0 END
                   AS discount_pct
        FROM counted),
    sliced AS (SELECT * FROM enriched WHERE price IS NOT NULL AND rating IS NOT NULL)"""


ENRICHED_CTE = enriched_rows_cte()

OBSERVATIONS_CTE = f"""
    priced AS (
        SELECT r.* REPLACE (coalesce({ROW_BRAND_SQL}, 'Unknown') AS brand),
               {ITEM_KEY_SQL} AS item, {price("new_money")} AS price, {price("old_money")} AS old_price,
               date_trunc('week', crawled_at)::DATE AS week
        FROM raw_listings r),
    sightings AS (SELECT * FROM priced WHERE item <> '' AND price BETWEEN 1000 AND 10000),
    per_crawl AS (
        SELECT *, lag(price) OVER history AS previous_price,
               lag(crawled_at) OVER history AS previous_at
        FROM (SELECT * FROM sightings
              QUALIFY line_id = max(line_id) OVER (PARTITION BY item, crawled_at))
        WINDOW history AS (PARTITION BY item ORDER BY crawled_at)),
    per_week AS (
        SELECT * FROM sightings
        QUALIFY row_number() OVER (PARTITION BY item, week
                                   ORDER BY crawled_at DESC, line_id DESC) = 1)"""

BEST_OFFERS_CTE = """best_offers AS (
    SELECT name, seller, min(new_money) AS price FROM stored_listings
    WHERE name IS NOT NULL AND seller IS NOT NULL AND new_money > 0 GROUP BY ALL)"""

KPI_AGGREGATES_SQL = """count(price) AS total_listings,
    coalesce(avg(price) FILTER (price > 0), 0) AS avg_price,
    coalesce(avg(rating) FILTER (rating > 0), 0) AS avg_rating,
    100 * avg((discount_pct > 0)::INT) AS pct_discounted,
    count(*) FILTER (sales_estimate >= 500) AS high_traction_count"""

BRAND_RANKING_CTE = """league AS (
    SELECT brand,
           (row_number() OVER (ORDER BY count(*) DESC, round(avg(price), 8) DESC, brand))::INT
               AS position,
           count(*) AS total_listings, avg(price) AS avg_price, avg(rating) AS avg_rating,
           avg(discount_pct) AS avg_discount,
           100 * avg((sales_estimate >= 500)::INT) AS high_traction_share
    FROM sliced GROUP BY brand)"""
