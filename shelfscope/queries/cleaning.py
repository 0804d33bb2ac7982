"""Queries that show each cleaning step on the raw listings, and audit the word lists."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import cleaning, cleaning_audit, word_list_audit
from shelfscope.plans.quarantine import quarantine_rejected_rows
from shelfscope.queries import shared_sql as sql
from shelfscope.rules import CleaningRules
from shelfscope.sources import tables
from shelfscope.sources.scratch import new_scratch_dir


def _read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "raw_listings")


def resolve_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw listing's canonical brand from ``brand``, or its title if that is null."""
    brand_dictionary = tables.read_brand_dictionary(spark, data_dir)
    return cleaning_audit.explain_brands(
        _read_raw_listings(spark, data_dir), brand_dictionary
    )


RESOLVE_BRANDS_SQL = f"""
    SELECT line_id,
           CASE WHEN brand IS NOT NULL THEN 'brand' WHEN name IS NOT NULL THEN 'name' END
               AS brand_source,
           {sql.first_keyword_match_sql("coalesce(r.brand, r.name)", "keyword")} AS keyword,
           {sql.ROW_BRAND_SQL} AS brand
    FROM raw_listings r"""


def repair_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and repair each raw listing's prices, flagging the repairs applied."""
    repaired_df = cleaning.repair_prices(_read_raw_listings(spark, data_dir))
    return repaired_df.select(
        "line_id", "old_money", "new_money", "used_fallback", "old_healed"
    )


REPAIR_PRICES_SQL = f"""
    WITH parsed AS (
        SELECT line_id, {sql.price("old_money")} AS was, {sql.price("new_money")} AS asked
        FROM raw_listings)
    SELECT line_id,
           if(was IS NULL OR was < 500 OR was < asked, coalesce(asked, was), was) AS old_money,
           coalesce(asked, was) AS new_money,
           asked IS NULL AND was IS NOT NULL AS used_fallback,
           old_money IS DISTINCT FROM was AS old_healed
    FROM parsed"""


def parse_card_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw listing's rating and sales estimate."""
    return cleaning_audit.audit_label_parsing(_read_raw_listings(spark, data_dir))


PARSE_CARD_LABELS_SQL = f"""
    SELECT line_id, coalesce(parsed, 0) AS rating, parsed IS NOT NULL AS rating_parsed,
           {sql.sales("sales_bucket")} AS sales_estimate,
           coalesce(reviews_rating_number = sales_bucket, false) AS single_label
    FROM (SELECT *, {sql.parse_rating_sql("reviews_rating_number")} AS parsed FROM raw_listings)"""


def filter_accessories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw title passes the accessory filter and count its matched noise terms."""
    noise_terms = tables.read_noise_terms(spark, data_dir)
    return cleaning_audit.audit_accessory_filter(
        _read_raw_listings(spark, data_dir), noise_terms
    )


FILTER_ACCESSORIES_SQL = f"""
    WITH {sql.TERM_PATTERNS_CTE}
    SELECT line_id, terms_hit, name IS NOT NULL AND terms_hit = 0 AS is_kept
    FROM (SELECT *, len({sql.matched_terms_sql("r.name")})::INT AS terms_hit FROM raw_listings r)"""


def dedup_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate offers across all files before filtering, keeping the latest record of each."""
    rules = CleaningRules(brand_keywords=tables.read_brand_dictionary(spark, data_dir))
    return cleaning_audit.deduplicate_raw_offers(
        _read_raw_listings(spark, data_dir), rules
    )


DEDUP_OFFERS_SQL = f"""
    WITH {sql.keyed_rows_cte()}
    SELECT line_id, {sql.OFFER_KEY_SQL}, url, source_file,
           min(source_file) OVER offer AS first_file, count(*) OVER offer AS copies
    FROM keyed WINDOW offer AS (PARTITION BY last_line) QUALIFY line_id = last_line"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining and removed at each cleaning stage."""
    return cleaning_audit.compute_cleaning_funnel(
        _read_raw_listings(spark, data_dir), tables.read_rules(spark, data_dir)
    )


CLEANING_FUNNEL_SQL = f"""
    WITH {sql.keyed_rows_cte()},
    fates AS (
        SELECT CASE WHEN line_id <> last_line THEN 2
                    WHEN flaw IN ('no_title', 'accessory') THEN 3
                    WHEN flaw LIKE '%price%' THEN 4
                    WHEN flaw = 'unknown_brand' THEN 5 ELSE 6 END AS dropped_at
        FROM keyed)
    SELECT stage_no, stage,
           (SELECT count(*) FROM fates WHERE dropped_at > stage_no) AS rows_left,
           (SELECT count(*) FROM fates WHERE dropped_at = stage_no) AS rows_removed
    FROM (VALUES (1, 'input'), (2, 'dedup'), (3, 'noise'), (4, 'price'), (5, 'brand'))
        stages(stage_no, stage)"""


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that cleaning drops and read them back with rejection reasons."""
    rejected_df = quarantine_rejected_rows(
        _read_raw_listings(spark, data_dir),
        new_scratch_dir(spark, "rejected"),
        tables.read_rules(spark, data_dir),
    )
    return rejected_df.select("line_id", "source_file", "reason", "superseded_by")


REJECTED_LISTINGS_SQL = f"""
    WITH {sql.keyed_rows_cte()}
    SELECT line_id, source_file, if(line_id <> last_line, 'duplicate', flaw) AS reason,
           nullif(last_line, line_id) AS superseded_by
    FROM keyed WHERE reason IS NOT NULL"""


def noise_term_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each noise term removes and its false positives on labelled laptop titles."""
    return word_list_audit.noise_term_impact(
        _read_raw_listings(spark, data_dir),
        tables.read_table(spark, data_dir, "title_labels"),
        tables.read_noise_terms(spark, data_dir),
    )


NOISE_TERM_IMPACT_SQL = f"""
    WITH {sql.TERM_PATTERNS_CTE},
    hits AS (
        SELECT *, unnest(terms) AS term
        FROM (SELECT *, {sql.matched_terms_sql("n.name")} AS terms
              FROM (SELECT name, true AS is_raw, NULL AS is_laptop FROM raw_listings
                    UNION ALL SELECT name, false, is_laptop FROM title_labels) n))
    SELECT term,
           count(*) FILTER (is_raw) AS rows_hit,
           count(DISTINCT name) FILTER (is_raw) AS titles_hit,
           count(*) FILTER (is_raw AND len(terms) = 1) AS rows_only,
           count(*) FILTER (is_laptop) AS labelled_laptops,
           count(*) FILTER (NOT is_laptop) AS labelled_others
    FROM term_patterns LEFT JOIN hits USING (term) GROUP BY term"""


def brand_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword matches, takes precedence and conflicts with the raw brand."""
    keyword_rows = tables.read_keyword_rows(spark, data_dir)
    return word_list_audit.brand_keyword_audit(
        _read_raw_listings(spark, data_dir), keyword_rows
    )


BRAND_KEYWORD_AUDIT_SQL = f"""
    WITH texts AS (
        SELECT lower(name) AS title, {sql.first_keyword_match_sql("r.name", "priority")} AS winner,
               {sql.first_keyword_match_sql("r.name")} AS title_brand, {sql.first_keyword_match_sql("r.brand")} AS printed_brand
        FROM raw_listings r)
    SELECT priority, keyword, brand,
           count(title) AS rows_matched,
           count(*) FILTER (winner = priority) AS rows_won,
           count(*) FILTER (title_brand <> brand) AS rows_shadowed,
           count(*) FILTER (winner = priority AND printed_brand <> brand) AS rows_contradicted
    FROM brand_keywords LEFT JOIN texts ON contains(title, keyword)
    GROUP BY priority, keyword, brand"""


def brand_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer brands from titles and product-line aliases for listings that would be dropped."""
    return word_list_audit.infer_missing_brands(
        _read_raw_listings(spark, data_dir),
        tables.read_brand_dictionary(spark, data_dir),
        tables.read_brand_dictionary(spark, data_dir, "brand_aliases"),
    )


BRAND_RECOVERY_SQL = f"""
    WITH guesses AS (
        SELECT line_id, {sql.first_keyword_match_sql("r.name")} AS by_title,
               {sql.first_keyword_match_sql("r.name", dictionary="brand_aliases")} AS by_alias
        FROM raw_listings r WHERE {sql.ROW_BRAND_SQL} IS NULL)
    SELECT line_id, coalesce(by_title, by_alias) AS recovered_brand,
           CASE WHEN by_title IS NOT NULL THEN 'title'
                WHEN by_alias IS NOT NULL THEN 'alias' ELSE 'none' END AS method
    FROM guesses"""


def unknown_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the otherwise valid rows dropped for each raw brand missing from the dictionary."""
    return word_list_audit.find_unknown_brands(
        _read_raw_listings(spark, data_dir), tables.read_rules(spark, data_dir)
    )


UNKNOWN_BRANDS_SQL = f"""
    WITH printed AS (
        SELECT *, lower(trim(brand, ' ')) AS printed_brand FROM raw_listings
        WHERE brand IS NOT NULL),
    {sql.keyed_rows_cte("printed")}
    SELECT printed_brand, count(*) AS rows_lost, count(DISTINCT seller) AS sellers,
           count({sql.first_keyword_match_sql("r.name")}) AS rows_with_known_title
    FROM keyed r WHERE flaw = 'unknown_brand' GROUP BY printed_brand"""


def noise_term_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest noise terms that match labelled accessories missed by the current terms."""
    return word_list_audit.suggest_noise_terms(
        _read_raw_listings(spark, data_dir),
        tables.read_table(spark, data_dir, "title_labels"),
        tables.read_noise_terms(spark, data_dir),
    )


NOISE_TERM_CANDIDATES_SQL = rf"""
    WITH {sql.TERM_PATTERNS_CTE},
    words AS (
        SELECT *, unnest(list_distinct(regexp_extract_all(lower(name), '[\pL\pN]+'))) AS word
        FROM (SELECT name, true AS is_raw, NULL AS is_laptop FROM raw_listings
              UNION ALL SELECT name, false, is_laptop FROM title_labels) n
        WHERE len({sql.matched_terms_sql("n.name")}) = 0)
    SELECT word, count(*) FILTER (NOT is_laptop) AS labelled_others,
           count(*) FILTER (is_laptop) AS labelled_laptops, count(*) FILTER (is_raw) AS rows_hit
    FROM words GROUP BY word HAVING labelled_others >= 4 * (labelled_laptops + 1)"""


def stored_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that violate each cleaning rule, per stored load."""
    listings = tables.read_table(spark, data_dir, "stored_listings")
    return cleaning_audit.count_rule_violations(
        listings, tables.read_rules(spark, data_dir)
    )


STORED_RULE_BREACHES_SQL = f"""
    WITH {sql.TERM_PATTERNS_CTE},
    checks AS (
        SELECT _datetime,
               name IS NOT NULL AND len({sql.matched_terms_sql("s.name")}) = 0 AS laptop_title,
               brand IN (SELECT brand FROM brand_keywords) AS canonical_brand,
               new_money BETWEEN 1000 AND 10000 AS plausible_price,
               old_money >= new_money AS old_price_not_lower,
               old_money >= 500 OR old_money = new_money AS old_price_no_instalment,
               row_number() OVER (PARTITION BY _datetime, {sql.OFFER_KEY_SQL}) = 1 AS offer_stored_once,
               reviews_rating_number BETWEEN 0 AND 5 AS rating_in_range
        FROM stored_listings s)
    SELECT _datetime, count(*) AS listings, rule, count(*) FILTER (holds IS NOT TRUE) AS breaches
    FROM checks UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS(* EXCLUDE (_datetime))))
    GROUP BY _datetime, rule"""
