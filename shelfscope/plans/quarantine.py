"""Jobs that quarantine rejected rows and malformed lines for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shelfscope.operators import feeds
from shelfscope.operators.cleaning_audit import get_rejected_rows
from shelfscope.rules import DEFAULT_RULES, CleaningRules
from shelfscope.schemas import CARD_FIELDS
from shelfscope.sources import snapshots
from shelfscope.sources.folders import literal_path


def _publish_partitioned(
    df: DataFrame, table_dir: str, partition_col: str
) -> DataFrame:
    """Write a new table version partitioned by ``partition_col`` and read it back."""
    spark = df.sparkSession
    with snapshots.new_version(spark, table_dir) as version_dir:
        df.write.partitionBy(partition_col).parquet(version_dir)
    return (
        spark.read.schema(df.schema)
        .parquet(literal_path(version_dir))
        .select(*df.columns)
    )


def quarantine_rejected_rows(
    raw: DataFrame, quarantine_dir: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write the raw rows rejected by cleaning, partitioned by reason, and return them."""
    return _publish_partitioned(get_rejected_rows(raw, rules), quarantine_dir, "reason")


def parse_and_quarantine_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse and number JSONL lines in one pass, and return all non-blank lines.

    Cards are written to ``outcome=parsed``. Malformed lines go to ``outcome=quarantined`` with
    their source file, line number and original text.
    """
    is_valid = col("is_valid")
    classified_lines = feeds.parse_lines(feeds.add_line_numbers(lines)).select(
        "line_id",
        "source_file",
        "line_no",
        "is_valid",
        *CARD_FIELDS,
        when(~is_valid, col("json_text")).alias("json_text"),
        when(is_valid, "parsed").otherwise("quarantined").alias("outcome"),
    )
    return _publish_partitioned(classified_lines, output_dir, "outcome").drop(
        "json_text", "outcome"
    )
