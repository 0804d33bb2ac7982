"""Tests for streaming jobs across restarts, batch replays and late-arriving files."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from shelfscope.operators.cleaning import clean_offers
from shelfscope.plans.load import load_new_batches
from shelfscope.plans.warehouse import Warehouse
from shelfscope.schemas import RAW_LISTING_SCHEMA, RESULT_PAGE_SCHEMA
from shelfscope.sources.inbox import stream_table
from shelfscope.sources.tables import read_rules, read_table
from shelfscope.sources.upserts import UpsertTable
from shelfscope.streaming import daily_prices, offers, pages, price_alerts
from shelfscope.streaming.ingest import ingest_new_batches
from tests import brute_force
from tests.example_crawls import (
    ACCESSORY_CARD_ID,
    SURVIVORS,
    SURVIVORS_OF_A,
    SURVIVORS_OF_B,
    get_card_ids,
    write_raw_batch,
    raw_listings,
)
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    create_df,
    read_part_file_lines,
    stop,
)


def delete_last_commit(job_dir: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash after the batch was processed."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for entry in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        entry.unlink(missing_ok=True)


def run_with_batch_replay(df, schema, job_dir: Path, start_query) -> None:
    """Stream a DataFrame in two pseudo-random splits, replaying the first batch on restart."""
    spark, inbox = df.sparkSession, f"{job_dir}/inbox"
    is_early = xxhash64("_metadata.row_index") < 0
    df.filter(is_early).write.parquet(f"{inbox}/early")
    start_query(stream_table(spark, inbox, schema)).awaitTermination()
    delete_last_commit(job_dir)
    df.filter(~is_early).repartition(2).write.parquet(f"{inbox}/late")
    start_query(stream_table(spark, inbox, schema, max_files=1)).awaitTermination()


def test_streaming_offers_match_batch_result(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "raw_listings")
    rules = read_rules(spark, awkward_dir)
    job_dir = str(tmp_path)

    run_with_batch_replay(
        raw_df,
        RAW_LISTING_SCHEMA,
        tmp_path,
        lambda df: offers.start_offer_upsert(df, job_dir, rules),
    )

    timestamp_aggs = {
        "first_seen": F.min("crawled_at"),
        "last_seen": F.max("crawled_at"),
    }
    expected_df = clean_offers(
        raw_df, rules, sightings=count("*"), **timestamp_aggs
    ).select(*offers.OFFER_SCHEMA.names)
    assert expected_df.filter("sightings > 1").count() > 10
    assert_rows_equal(offers.read_offers(spark, job_dir), expected_df.collect())


def test_streaming_daily_prices_match_batch_result(spark, awkward_dir, tmp_path):
    raw_df = read_table(spark, awkward_dir, "raw_listings")
    rules = read_rules(spark, awkward_dir)

    def start_query(stream_df):
        return daily_prices.start_daily_prices(stream_df, str(tmp_path), rules)

    run_with_batch_replay(raw_df, RAW_LISTING_SCHEMA, tmp_path, start_query)

    expected = daily_prices.aggregate_daily_brand_prices(raw_df, rules).collect()
    assert_rows_equal(daily_prices.read_daily_prices(spark, str(tmp_path)), expected)


def test_streamed_pages_are_extracted_once_and_can_be_loaded(
    spark, awkward_dir, tmp_path, raw_dir, warehouse
):
    def start_query(stream_df):
        return pages.start_page_extraction(stream_df, str(raw_dir), str(tmp_path))

    run_with_batch_replay(
        read_table(spark, awkward_dir, "result_pages"),
        RESULT_PAGE_SCHEMA,
        tmp_path,
        start_query,
    )

    expected_pages = brute_force.pages(awkward_dir)
    cards = [
        card | {"source_file": None}
        for page in expected_pages
        for card in page["cards"]
    ]
    assert_rows_equal(
        pages.read_crawl_stats(spark, str(tmp_path)),
        brute_force.compute_crawl_stats(awkward_dir),
    )
    assert sum(
        len(read_part_file_lines(batch)) for batch in raw_dir.glob("*.jsonl")
    ) == len(cards)

    load_new_batches(str(raw_dir), warehouse, read_rules(spark, awkward_dir))
    assert warehouse.read_table().count() == len(
        brute_force.clean_listings(cards, awkward_dir)
    )


def test_late_observations_add_update_and_retract_alerts(spark, tmp_path):
    inbox = f"{tmp_path}/inbox"
    job_dir = str(tmp_path)

    def ingest_and_get_alerts(*observations):
        rows = [
            {
                "line_id": line_id,
                "crawled_at": datetime(2025, 3, day),
                "new_money": price,
                "url": "/a",
            }
            for line_id, day, price in observations
        ]
        create_df(spark, RAW_LISTING_SCHEMA, rows).write.mode("append").parquet(inbox)
        stream_df = stream_table(spark, inbox, RAW_LISTING_SCHEMA)
        price_alerts.start_price_alerts(stream_df, job_dir).awaitTermination()
        alerts = price_alerts.read_alerts(spark, job_dir).collect()
        return sorted(
            (row.previous_at.day, row.crawled_at.day, row.drop_pct) for row in alerts
        )

    assert ingest_and_get_alerts((1, 2, "2.000"), (2, 9, "1.800")) == [(2, 9, 10)]
    assert ingest_and_get_alerts((3, 4, "3.600"), (4, 1, "4.000")) == [
        (1, 2, 50),
        (4, 9, 50),
    ]
    delete_last_commit(tmp_path)
    assert ingest_and_get_alerts((5, 4, "1.900"), (0, 1, "2.000")) == [(1, 2, 50)]


def test_only_late_batches_read_price_history(spark, tmp_path, monkeypatch):
    original_read_before = UpsertTable.read_before
    read_calls = []

    def spy_read_before(table, batch_id, pick):
        read_calls.append((Path(table.root).name, batch_id))
        return original_read_before(table, batch_id, pick)

    def apply_observation(batch_id, day, price):
        rows = [("/a", datetime(2025, 3, day), batch_id, price)]
        schema = "item string, crawled_at timestamp_ntz, line_id long, price double"
        price_alerts.apply_batch(
            create_df(spark, schema, rows), batch_id, str(tmp_path)
        )

    monkeypatch.setattr(UpsertTable, "read_before", spy_read_before)
    for batch_id in range(12):
        apply_observation(
            batch_id, 2 * batch_id + 1, 1800.0 if batch_id % 4 == 3 else 2000.0
        )
    apply_observation(12, 14, 1900.0)

    assert [batch_id for table, batch_id in read_calls if table == "sightings"] == [12]
    alerts = price_alerts.read_alerts(spark, str(tmp_path)).collect()
    assert sorted(row.crawled_at.day for row in alerts) == [7, 23]


def test_processing_time_trigger_keeps_ingesting_new_files(spark, tmp_path):
    inbox, job_dir = tmp_path / "inbox", str(tmp_path)
    inbox.mkdir()
    stream_df = stream_table(spark, str(inbox), RAW_LISTING_SCHEMA)
    query = offers.start_offer_upsert(stream_df, job_dir, every="50 milliseconds")
    try:
        for file_name, expected_ids in [
            ("b.jsonl", SURVIVORS_OF_B),
            ("a.jsonl", SURVIVORS),
        ]:
            crawl_df = raw_listings(spark).filter(col("source_file") == file_name)
            crawl_df.write.mode("append").parquet(str(inbox))
            query.processAllAvailable()
            assert get_card_ids(offers.read_offers(spark, job_dir)) == expected_ids
    finally:
        query.stop()


def test_each_ingest_run_publishes_only_new_files_including_late_arrivals(
    raw_dir, warehouse
):
    write_raw_batch(raw_dir, "b.jsonl")
    write_raw_batch(raw_dir, "c.jsonl.tmp", [2])
    assert ingest_new_batches(str(raw_dir), warehouse)
    assert get_card_ids(warehouse.read_table()) == SURVIVORS_OF_B

    write_raw_batch(raw_dir, "a.jsonl")
    os.utime(raw_dir / "a.jsonl", (86_400, 86_400))
    assert ingest_new_batches(str(raw_dir), warehouse)
    assert not ingest_new_batches(str(raw_dir), warehouse)
    write_raw_batch(raw_dir, "spares.jsonl", [ACCESSORY_CARD_ID])
    assert not ingest_new_batches(str(raw_dir), warehouse)

    assert get_card_ids(warehouse.read_table()) == SURVIVORS_OF_A
    assert get_card_ids(warehouse.read_copy()) == SURVIVORS_OF_A


def test_next_snapshot_includes_files_from_failed_ingest_run(
    raw_dir, warehouse, monkeypatch
):
    write_raw_batch(raw_dir, "b.jsonl")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "export_copy", stop)
        ingest_new_batches(str(raw_dir), warehouse)

    write_raw_batch(raw_dir, "a.jsonl")
    write_raw_batch(raw_dir, "a2.jsonl", [1])
    ingest_new_batches(str(raw_dir), warehouse, max_files=1)

    assert (
        get_card_ids(warehouse.read_table())
        == get_card_ids(warehouse.read_copy())
        == SURVIVORS
    )


def test_ingest_fails_until_malformed_line_is_fixed(raw_dir, warehouse):
    # The truncated line is synthetic test data.
    write_raw_batch(raw_dir, "a.jsonl", tail='{"name": ')
    with pytest.raises(StreamingQueryException, match="Malformed line in a.jsonl"):
        ingest_new_batches(str(raw_dir), warehouse)
    assert not warehouse.has_table()

    write_raw_batch(raw_dir, "a.jsonl")
    ingest_new_batches(str(raw_dir), warehouse)
    assert get_card_ids(warehouse.read_table()) == SURVIVORS_OF_A
