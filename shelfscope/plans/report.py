"""The dashboard job: every table that the dashboard shows, for one selection of listings."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfscope.operators import charts, overview
from shelfscope.operators.enrichment import (
    WHOLE_MARKET,
    MarketFilter,
    explorer_rows,
    get_market_slice,
)
from shelfscope.operators.kpis import KPI_NAMES, market_kpis
from shelfscope.sources import snapshots
from shelfscope.sources.constants import create_literal_df
from shelfscope.sources.folders import literal_path

Report = dict[str, DataFrame]

SUMMARY_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "rating_by_demand": charts.rating_by_demand,
    "price_vs_demand": charts.price_vs_demand,
    "price_histogram": charts.price_histogram,
    "demand_distribution": charts.demand_distribution,
    "top_brands_by_price": charts.top_brands_by_price,
    "brand_market_share": charts.brand_market_share,
    "price_segment_counts": charts.price_segment_counts,
    "brand_vs_demand": charts.brand_vs_demand,
    "discount_by_demand": charts.discount_by_demand,
    "market_landscape": charts.market_landscape,
    "kpis": market_kpis,
    "insights": overview.market_insights,
    "brand_table": lambda sliced: overview.with_ranking_display_columns(
        overview.brand_league(sliced)
    ),
}

# Headline section: the table, label column and figure column that it is taken from.
_HEADLINE_SECTIONS = {
    "demand": ("demand_distribution", "demand_level", "listings"),
    "segment": ("price_segment_counts", "price_bucket", "listings"),
    "discount": ("discount_by_demand", "demand_level", "avg_discount_pct"),
    "brand_share": ("brand_market_share", "brand", "listings"),
    "brand_price": ("top_brands_by_price", "brand", "avg_price"),
}

# Each summary ends in a few small tasks, so several run at once to keep the cluster busy.
_CONCURRENT_JOBS = 6


def _materialize_table(table: DataFrame, folder: str) -> DataFrame:
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(literal_path(folder))


def publish_report(
    listings: DataFrame, report_dir: str, selection: MarketFilter = WHOLE_MARKET
) -> Report:
    """Publish all tables as one new version of ``report_dir`` and return them as stored.

    The slice is written first, as the explorer rows, and every summary is computed from that
    copy, so they agree even if the clean table is replaced meanwhile. An empty slice publishes
    nothing and returns no tables.

    Raises:
        ValueError: naming each needed column that the listings lack.
    """
    spark = listings.sparkSession
    selected = explorer_rows(get_market_slice(listings, selection))
    if selected.isEmpty():
        return {}

    with snapshots.new_version(spark, report_dir) as folder:
        sliced = _materialize_table(selected, f"{folder}/explorer_rows")

        def summarise(name: str) -> DataFrame:
            return _materialize_table(
                SUMMARY_BUILDERS[name](sliced), f"{folder}/{name}"
            )

        with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
            jobs = {
                name: pool.submit(inheritable_thread_target(spark)(summarise), name)
                for name in SUMMARY_BUILDERS
            }
        summaries = {name: job.result() for name, job in jobs.items()}
    return {"explorer_rows": sliced, **summaries}


def read_report(spark: SparkSession, report_dir: str) -> Report:
    """The tables of the report published last; none if there is no report."""
    folder = snapshots.get_current_version(spark, report_dir)
    names = ("explorer_rows", *SUMMARY_BUILDERS) if folder else ()
    return {
        name: spark.read.parquet(literal_path(f"{folder}/{name}")) for name in names
    }


def get_headline_metrics(spark: SparkSession, report: Report) -> DataFrame:
    """A report's KPIs and bar charts as one long table of (section, label, value)."""
    if not report:
        return create_literal_df(spark, "section string, label string, value double")
    kpis = report["kpis"].select(
        lit("kpi").alias("section"), *(col(name).cast("double") for name in KPI_NAMES)
    )
    sections = [
        report[table].select(lit(section), label, col(figure).cast("double"))
        for section, (table, label, figure) in _HEADLINE_SECTIONS.items()
    ]
    return reduce(
        DataFrame.union, sections, kpis.unpivot("section", None, "label", "value")
    )
