"""Queries that parse and validate raw feed files and reconcile them with the manifest."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import feeds
from shelfscope.plans.load import load_accepted_files
from shelfscope.plans.quarantine import parse_and_quarantine_lines
from shelfscope.plans.warehouse import Warehouse
from shelfscope.queries import RUN_TIME
from shelfscope.queries import shared_sql as sql
from shelfscope.scaling.rows import ensure_min_parallelism
from shelfscope.schemas import CARD_FIELDS
from shelfscope.sources.scratch import new_scratch_dir
from shelfscope.sources.tables import read_rules, read_table

_OTHER_FIELDS = ", ".join(
    f"(card ->> '{field}') AS {field}" for field in CARD_FIELDS[1:]
)

_FEED = rf"""
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_id) AS line_no,
               regexp_full_match(json_text, '[\s\pZ]*') AS is_blank,
               CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\s*[{{]')
                    THEN json_text END AS card
        FROM feed_lines),
    cards AS (
        SELECT line_id, source_file, line_no, card IS NOT NULL AS is_valid,
               coalesce(card ->> 'name', card ->> 'title') AS name, {_OTHER_FIELDS}
        FROM numbered WHERE NOT is_blank),
    verdicts AS (
        SELECT source_file, count(*) AS total_lines, count(*) FILTER (is_blank) AS blank_lines,
               count(*) FILTER (card IS NULL AND NOT is_blank) AS bad_lines,
               min(line_no) FILTER (card IS NULL AND NOT is_blank) AS first_bad_line,
               concat_ws(',',
                   if(bool_or(list_has_any(keys, ['name', 'title'])), NULL, 'name'),
                   if(bool_or('new_money' IN keys), NULL, 'new_money'),
                   if(bool_or('old_money' IN keys), NULL, 'old_money'),
                   if(bool_or('reviews_rating_number' IN keys), NULL, 'reviews_rating_number'))
                   AS missing_keys,
               bad_lines = 0 AND missing_keys = '' AS accepted
        FROM (SELECT *, json_keys(card) AS keys FROM numbered) GROUP BY source_file)"""


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse non-blank JSONL lines into cards with line numbers, quarantining malformed lines."""
    return parse_and_quarantine_lines(
        read_table(spark, data_dir, "feed_lines"), new_scratch_dir(spark, "lines")
    )


READ_FEED_LINES_SQL = f"WITH {_FEED} SELECT * FROM cards"


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's validation status and any reasons for rejection."""
    return feeds.validate_files(
        ensure_min_parallelism(read_table(spark, data_dir, "feed_lines"))
    )


VALIDATE_FEED_FILES_SQL = f"WITH {_FEED} SELECT * FROM verdicts"


def load_accepted_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the raw files that pass validation and return the clean table."""
    warehouse = Warehouse(spark, new_scratch_dir(spark, "accepted"))
    lines = read_table(spark, data_dir, "feed_lines")
    load_accepted_files(lines, warehouse, read_rules(spark, data_dir), RUN_TIME)
    return warehouse.listings()


LOAD_ACCEPTED_FEEDS_SQL = f"""
    WITH {_FEED},
    sound AS (SELECT cards.* FROM cards JOIN verdicts USING (source_file) WHERE accepted),
    {sql.clean_rows_cte("sound")}
    SELECT * FROM clean"""


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's ingestion status (new, skipped, ignored or gone) and row count."""
    return feeds.reconcile_files(
        read_table(spark, data_dir, "landing_files"),
        read_table(spark, data_dir, "processed_log"),
        read_table(spark, data_dir, "raw_listings"),
    )


INGEST_COUNTS_SQL = """
    WITH files AS (
        SELECT source_file, landed_at,
               (SELECT count(*) FROM processed_log p WHERE p.source_file = n.source_file)
                   AS log_entries,
               (SELECT count(*) FROM raw_listings r WHERE r.source_file = n.source_file)
                   AS row_count
        FROM (SELECT source_file FROM landing_files UNION SELECT source_file FROM processed_log
              UNION SELECT source_file FROM raw_listings) n
        LEFT JOIN landing_files USING (source_file))
    SELECT source_file,
           CASE WHEN landed_at IS NULL THEN 'gone'
                WHEN NOT ends_with(source_file, '.jsonl') THEN 'ignored'
                WHEN log_entries > 0 THEN 'skipped' ELSE 'new' END AS status,
           landed_at, log_entries, row_count
    FROM files"""


def crawl_quality_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag crawls where a field's missing-value rate spikes above its rolling baseline."""
    return feeds.detect_missing_field_drift(read_table(spark, data_dir, "raw_listings"))


CRAWL_QUALITY_DRIFT_SQL = rf"""
    WITH counts AS (
        SELECT source_file, field, count(*) AS row_count,
               count(*) FILTER (regexp_full_match(coalesce(text, ''), '[ \t\r\n]*')) AS missing
        FROM raw_listings UNPIVOT INCLUDE NULLS (text FOR field IN ({", ".join(CARD_FIELDS)}))
        GROUP BY ALL),
    pooled AS (
        SELECT *, sum(missing) OVER earlier AS base_missing, sum(row_count) OVER earlier AS base
        FROM counts
        WINDOW earlier AS (PARTITION BY field ORDER BY source_file
                           ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
    SELECT source_file, field, row_count, missing / row_count AS missing_rate,
           base_missing / base AS baseline_rate,
           coalesce(4 * (missing * base - base_missing * row_count) > row_count * base, false)
               AS alarm
    FROM pooled"""
