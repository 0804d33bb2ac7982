"""Readers for input tables, stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, Row, SparkSession

from shelfscope.rules import BrandDictionary, CleaningRules

# Word lists are configuration embedded in the query plan, so their size is capped.
MAX_WORD_LIST_ROWS = 10_000


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory, inferring its schema from the files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _read_word_list(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> list[Row]:
    df = spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
    rows = df.take(MAX_WORD_LIST_ROWS + 1)
    if len(rows) > MAX_WORD_LIST_ROWS:
        raise ValueError(
            f"The word list {table_name} has more than {MAX_WORD_LIST_ROWS} entries"
        )
    return sorted(rows)


def read_keyword_rows(
    spark: SparkSession, data_dir: str, table_name: str = "brand_keywords"
) -> list[tuple[int, str, str]]:
    """Read a brand dictionary's (priority, keyword, brand) rows, sorted by ascending priority."""
    rows = _read_word_list(
        spark, data_dir, table_name, "priority bigint, keyword string, brand string"
    )
    return [tuple(row) for row in rows]


def read_brand_dictionary(
    spark: SparkSession, data_dir: str, table_name: str = "brand_keywords"
) -> BrandDictionary:
    """Read a brand dictionary as (keyword, brand) pairs in order of match precedence."""
    return tuple(
        (keyword, brand)
        for _, keyword, brand in read_keyword_rows(spark, data_dir, table_name)
    )


def read_noise_terms(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the terms that identify a listing as an accessory."""
    return tuple(
        row.term
        for row in _read_word_list(spark, data_dir, "noise_terms", "term string")
    )


def read_rules(spark: SparkSession, data_dir: str) -> CleaningRules:
    """Build cleaning rules from the word lists in ``data_dir`` and the default price limits."""
    return CleaningRules(
        read_brand_dictionary(spark, data_dir), read_noise_terms(spark, data_dir)
    )
