"""Command-line interface, run with ``python -m shelfscope <job> ...`` or spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators.cleaning import clean_listings
from shelfscope.operators.enrichment import MarketFilter
from shelfscope.operators.sales import aggregate_weekly_brand_sales
from shelfscope.plans import backfill, crawl, load, merge, report, run_log, sales_mart
from shelfscope.plans.views import VIEW_NAMES
from shelfscope.plans.warehouse import DEFAULT_TABLE_NAME, Warehouse
from shelfscope.queries.index import all_queries
from shelfscope.rules import DEFAULT_RULES, CleaningRules
from shelfscope.schemas import RAW_LISTING_SCHEMA, RESULT_PAGE_SCHEMA
from shelfscope.session import build_session
from shelfscope.sources.inbox import stream_table
from shelfscope.sources.tables import read_rules
from shelfscope.streaming import daily_prices, ingest, offers, pages, price_alerts

Arguments = argparse.Namespace

_LISTING_STREAM_STARTERS = {
    "offers": offers.start_offer_upsert,
    "daily-prices": daily_prices.start_daily_prices,
    "price-alerts": price_alerts.start_price_alerts,
}


def _build_cleaning_rules(spark: SparkSession, args: Arguments) -> CleaningRules:
    rules = read_rules(spark, args.word_lists) if args.word_lists else DEFAULT_RULES
    return replace(rules, price_min=args.price_min, price_max=args.price_max)


def _build_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.table, getattr(args, "shared_catalog", False)
    )


def _save_or_show(df: DataFrame, args: Arguments) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=60)


def _run_extract(spark: SparkSession, args: Arguments) -> None:
    """Extract product cards from stored pages into one JSONL batch per crawl."""
    crawl.extract_feed(spark.read.parquet(args.pages), args.raw_dir)


def _run_load(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the clean table with listings from batches not yet loaded."""
    warehouse = _build_warehouse(spark, args)
    rules = _build_cleaning_rules(spark, args)
    load.load_new_batches(args.raw_dir, warehouse, rules, skip_broken=args.skip_broken)


def _run_crawl(spark: SparkSession, args: Arguments) -> None:
    """Extract product cards from stored pages and load the resulting batches."""
    pages_df = spark.read.parquet(args.pages)
    crawl.extract_and_load(
        pages_df,
        args.raw_dir,
        _build_warehouse(spark, args),
        _build_cleaning_rules(spark, args),
    )


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Load new batches as a file stream, with a checkpoint instead of a manifest."""
    warehouse = _build_warehouse(spark, args)
    rules = _build_cleaning_rules(spark, args)
    ingest.ingest_new_batches(args.raw_dir, warehouse, rules, max_files=args.max_files)


def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Clean raw listings and upsert them into the clean table."""
    updates_df = clean_listings(
        spark.read.parquet(args.raw_listings), _build_cleaning_rules(spark, args)
    )
    merge.upsert(updates_df, _build_warehouse(spark, args))


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the snapshot that each daily load would have published."""
    raw_df = spark.read.parquet(args.raw_listings)
    landing_files_df = spark.read.parquet(args.landing_files)
    backfill.backfill(
        raw_df,
        landing_files_df,
        args.output,
        _build_cleaning_rules(spark, args),
        days=args.days,
    )


def _show_load_log(spark: SparkSession, args: Arguments) -> None:
    """Show each load's source files and row counts after each cleaning stage, latest first."""
    runs_df = run_log.read_run_log(_build_warehouse(spark, args))
    _save_or_show(runs_df.orderBy(runs_df.run_no.desc(), "source_file"), args)


def _run_sales(spark: SparkSession, args: Arguments) -> None:
    """Load the daily sales reports and aggregate weekly sales by brand."""
    sales_df = spark.read.parquet(args.advert_sales)
    raw_df = spark.read.parquet(args.raw_listings)
    rules = read_rules(spark, args.word_lists) if args.word_lists else DEFAULT_RULES
    sales_mart.load_sales(sales_df, raw_df, args.output, rules.brand_keywords)
    _save_or_show(
        aggregate_weekly_brand_sales(sales_mart.read_mart(spark, args.output)), args
    )


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Publish the dashboard tables for a filtered subset of the clean table."""
    market_filter = MarketFilter(
        args.brands, args.min_price, args.max_price, args.demand, args.min_rating
    )
    tables = report.publish_report(
        _build_warehouse(spark, args).read_table(), args.output, market_filter
    )
    if not tables:
        raise SystemExit("No listing passes the selection, so no report was published")
    tables["kpis"].show(vertical=True)


def _query_view(spark: SparkSession, args: Arguments) -> None:
    """Query one of the SQL views over the clean table."""
    _build_warehouse(spark, args).register()
    _save_or_show(spark.table(args.view), args)


def _stream_listings(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a table from a Parquet file stream of raw listings."""
    raw_stream = stream_table(spark, args.inbox, RAW_LISTING_SCHEMA, args.max_files)
    start_query = _LISTING_STREAM_STARTERS[args.kind]
    start_query(
        raw_stream, args.job_dir, _build_cleaning_rules(spark, args), args.every
    ).awaitTermination()


def _stream_pages(spark: SparkSession, args: Arguments) -> None:
    """Extract product cards from a Parquet file stream of pages."""
    page_stream = stream_table(spark, args.inbox, RESULT_PAGE_SCHEMA, args.max_files)
    pages.start_page_extraction(
        page_stream, args.raw_dir, args.job_dir, args.every
    ).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a directory of tables."""
    _save_or_show(all_queries()[args.name](spark, args.data_dir), args)


_ARGUMENTS = {
    "pages": {"help": "Parquet table of stored result pages"},
    "raw_dir": {"help": "folder of raw JSONL batches"},
    "raw_listings": {"help": "Parquet table of raw listings"},
    "advert_sales": {"help": "Parquet table of daily sales reports"},
    "landing_files": {"help": "Parquet table of file names and landing times"},
    "warehouse": {"help": "folder of the clean table, its copy and the manifest"},
    "output": {"help": "folder to publish to"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "job_dir": {"help": "folder of the stream's checkpoint and table"},
    "view": {"choices": VIEW_NAMES},
    "kind": {"choices": _LISTING_STREAM_STARTERS},
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of those listed below",
    },
    "data_dir": {"help": "folder of <table>.parquet"},
    "--table": {"default": DEFAULT_TABLE_NAME, "help": "name of the clean table"},
    "--shared-catalog": {
        "action": "store_true",
        "help": "register the table in the metastore",
    },
    "--skip-broken": {
        "action": "store_true",
        "help": "set unsound batches aside, do not fail",
    },
    "--word-lists": {
        "help": "folder of brand_keywords.parquet and noise_terms.parquet"
    },
    "--price-min": {
        "type": float,
        "default": DEFAULT_RULES.price_min,
        "help": "drop below this",
    },
    "--price-max": {
        "type": float,
        "default": DEFAULT_RULES.price_max,
        "help": "drop above this",
    },
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "redo only these days",
    },
    "--brands": {"nargs": "*", "help": "brands to report on"},
    "--min-price": {"type": float, "help": "lowest price to report on"},
    "--max-price": {"type": float, "help": "highest price to report on"},
    "--demand": {"nargs": "*", "help": "demand levels to report on, such as 500-1k"},
    "--min-rating": {"type": float, "help": "lowest rating to report on"},
    "--max-files": {"type": int, "help": "files per micro-batch"},
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its start"
    },
}
_CLEANING_ARGS = "--word-lists --price-min --price-max"
_TARGET_ARGS = "warehouse --table --shared-catalog"
_JOBS: dict[str, tuple[Callable[[SparkSession, Arguments], None], str]] = {
    "extract": (_run_extract, "pages raw_dir"),
    "load": (_run_load, f"raw_dir {_TARGET_ARGS} --skip-broken {_CLEANING_ARGS}"),
    "crawl": (_run_crawl, f"pages raw_dir {_TARGET_ARGS} {_CLEANING_ARGS}"),
    "ingest": (_run_ingest, f"raw_dir {_TARGET_ARGS} --max-files {_CLEANING_ARGS}"),
    "merge": (_run_merge, f"raw_listings {_TARGET_ARGS} {_CLEANING_ARGS}"),
    "backfill": (
        _run_backfill,
        f"raw_listings landing_files output --days {_CLEANING_ARGS}",
    ),
    "log": (_show_load_log, "warehouse --table --save"),
    "sales": (_run_sales, "advert_sales raw_listings output --word-lists --save"),
    "report": (
        _run_report,
        "warehouse output --table --brands --min-price --max-price --demand --min-rating",
    ),
    "view": (_query_view, "view warehouse --table --save"),
    "stream": (
        _stream_listings,
        f"kind inbox job_dir --max-files --every {_CLEANING_ARGS}",
    ),
    "stream-pages": (_stream_pages, "inbox raw_dir job_dir --max-files --every"),
    "query": (_run_query, "name data_dir --save"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "shelfscope",
        description="Marketplace listing analytics",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        metavar=("KEY", "VALUE"),
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arg_names) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in all_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("shelfscope").setLevel(logging.INFO)
    try:
        args.job(build_session(args.master, dict(args.set or [])), args)
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from exc
