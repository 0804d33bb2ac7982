"""In-process tests for the CLI. All pages and cards are synthetic."""

from datetime import datetime

import pytest

from shelfscope.cli import main
from shelfscope.plans.backfill import read_snapshots
from shelfscope.plans.report import read_report
from shelfscope.queries.loads import clean_listings
from shelfscope.streaming.offers import read_offers
from shelfscope.streaming.pages import read_crawl_stats
from tests.awkward_tables import render_card, write_tables
from tests.example_crawls import CARDS, SURVIVORS, get_card_ids
from tests.support import assert_rows_equal


def run_cli(*args) -> None:
    main(list(map(str, args)))


@pytest.fixture
def stored_pages(tmp_path):
    crawled_at = datetime(2025, 3, 1)
    page = (1, crawled_at, crawled_at, "/s/", "".join(map(render_card, CARDS.values())))
    return write_tables(tmp_path, {"result_pages": [page]}) + "/result_pages.parquet"


@pytest.fixture
def target(warehouse):
    return warehouse.root, "--table", warehouse.table_name


def test_extract_load_report_and_view_end_to_end(
    spark, stored_pages, raw_dir, target, tmp_path, capsys
):
    args_file = tmp_path / "settings.txt"
    args_file.write_text("--price-min=1500\n--price-max=9000\n")

    run_cli("extract", stored_pages, raw_dir)
    run_cli("load", raw_dir, *target, f"@{args_file}")
    run_cli(
        "report",
        *target,
        tmp_path / "report",
        "--min-rating",
        1,
        "--brands",
        "Dell",
        "HP",
    )
    run_cli("view", "vw_price_buckets", *target, "--save", tmp_path / "bands")

    assert "R$ 3,300" in capsys.readouterr().out
    assert get_card_ids(read_report(spark, f"{tmp_path}/report")["explorer_rows"]) == [
        12,
        13,
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bands"), [("R$2k–4k", 3), ("R$4k–6k", 1)]
    )
    with pytest.raises(SystemExit, match="No listing passes"):
        run_cli("report", *target, tmp_path / "report", "--demand")


def test_crawl_command_extracts_and_loads(
    stored_pages, raw_dir, warehouse, target, capsys
):
    run_cli("crawl", stored_pages, raw_dir, *target)
    run_cli("log", *target)
    assert "listings_20250301_0000.jsonl" in capsys.readouterr().out
    assert get_card_ids(warehouse.read_table()) == SURVIVORS


def test_streaming_commands_extract_and_load(
    spark, stored_pages, raw_dir, warehouse, target, tmp_path
):
    spark.read.parquet(stored_pages).write.parquet(f"{tmp_path}/inbox")

    run_cli("stream-pages", tmp_path / "inbox", raw_dir, tmp_path / "job")
    run_cli("ingest", raw_dir, *target)

    assert read_crawl_stats(spark, f"{tmp_path}/job").first().cards == len(CARDS)
    assert get_card_ids(warehouse.read_table()) == SURVIVORS


def test_merge_stream_and_backfill_process_raw_listings(
    spark, awkward_dir, warehouse, target, tmp_path
):
    raw_path, landing_path = (
        f"{awkward_dir}/{name}.parquet" for name in ("raw_listings", "landing_files")
    )
    spark.read.parquet(raw_path).write.parquet(f"{tmp_path}/inbox")
    word_lists_arg = f"--word-lists={awkward_dir}"

    run_cli("merge", raw_path, *target, word_lists_arg)
    run_cli("stream", "offers", tmp_path / "inbox", tmp_path / "job", word_lists_arg)
    run_cli(
        "backfill",
        raw_path,
        landing_path,
        tmp_path / "days",
        word_lists_arg,
        "--days",
        "2025-05-07",
    )

    expected_count = clean_listings(spark, awkward_dir).count()
    assert (
        warehouse.read_table().count()
        == read_offers(spark, f"{tmp_path}/job").count()
        == expected_count
    )
    run_dates_df = (
        read_snapshots(spark, f"{tmp_path}/days")
        .selectExpr("string(run_date)")
        .distinct()
    )
    assert_rows_equal(run_dates_df, [("2025-05-07",)])


def test_sales_command_loads_and_reports(spark, awkward_dir, tmp_path, capsys):
    table_paths = (
        f"{awkward_dir}/{name}.parquet" for name in ("advert_sales", "raw_listings")
    )
    run_cli("sales", *table_paths, tmp_path, f"--word-lists={awkward_dir}")
    assert "Velmora" in capsys.readouterr().out


def test_query_command_prints_named_query_result(spark, awkward_dir, capsys):
    run_cli("query", "price_segment_counts", awkward_dir)
    assert "Mid-range" in capsys.readouterr().out


def test_report_before_first_load_exits_with_hint(target, tmp_path):
    with pytest.raises(SystemExit, match="run a load first"):
        run_cli("report", *target, tmp_path)
