"""Sales load: build the attributed daily sales and quarantine tables from daily seller reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import sales
from shelfscope.rules import BRAND_KEYWORDS, BrandDictionary
from shelfscope.scaling.groups import estimate_partition_count
from shelfscope.sources import snapshots
from shelfscope.sources.folders import literal_path


def load_sales(
    reports: DataFrame,
    raw: DataFrame,
    mart_dir: str,
    dictionary: BrandDictionary = BRAND_KEYWORDS,
) -> None:
    """Atomically replace both mart tables. Every report ends up in exactly one of them."""
    with snapshots.new_version(reports.sparkSession, mart_dir) as version_dir:
        num_partitions = estimate_partition_count(reports, raw)
        attributed_sales = sales.attribute_sales(
            sales.sales_days(reports), raw, dictionary, num_partitions
        )
        attributed_sales.write.parquet(f"{version_dir}/sales_days")
        sales.get_rejected_reports(reports).write.parquet(f"{version_dir}/quarantine")


def read_mart(
    spark: SparkSession, mart_dir: str, table_name: str = "sales_days"
) -> DataFrame:
    """Read the current version of the mart's "sales_days" or "quarantine" table."""
    version_dir = snapshots.get_current_version(spark, mart_dir)
    if version_dir is None:
        raise FileNotFoundError(
            f"No sales have been published in {mart_dir}; run a load first"
        )
    return spark.read.parquet(literal_path(f"{version_dir}/{table_name}"))
