"""Tests for the load, merge and backfill jobs, using synthetic cards and malformed lines."""

import json
from datetime import date, datetime
from functools import partial

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from shelfscope.operators.cleaning import clean_listings
from shelfscope.plans import backfill, merge
from shelfscope.plans.load import LoadResult, load_new_batches
from shelfscope.plans.run_log import read_run_log
from shelfscope.plans.warehouse import Warehouse
from shelfscope.schemas import CLEAN_LISTING_SCHEMA
from shelfscope.sources import manifest, snapshots
from shelfscope.sources.tables import read_table
from shelfscope.streaming.ingest import ingest_new_batches
from tests.awkward_tables import write_tables
from tests.example_crawls import (
    ACCESSORY_CARD_ID,
    CARDS,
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
    session_settings,
    stop,
)


def get_recorded_files(warehouse):
    manifest_df = manifest.read_manifest(warehouse.spark, warehouse.manifest_folder)
    return sorted(row.source_file for row in manifest_df.collect())


def assert_outputs(warehouse, expected_ids):
    """Assert that the stored table, catalog table, export and a view match the expected cards."""
    spark = warehouse.spark
    assert get_card_ids(warehouse.read_table()) == expected_ids
    assert get_card_ids(spark.table(warehouse.table_name)) == expected_ids
    assert get_card_ids(warehouse.read_copy()) == expected_ids
    assert spark.table("vw_price_buckets").agg(F.sum("total_listings")).first()[
        0
    ] == len(expected_ids)


def test_load_publishes_table_views_and_sorted_export(spark, raw_dir, warehouse):
    write_raw_batch(raw_dir, "a.jsonl")
    write_raw_batch(raw_dir, "b.jsonl", tail="\n  \n")
    write_raw_batch(raw_dir, "c.jsonl.tmp", [1])

    result = load_new_batches(
        str(raw_dir), warehouse, run_time=datetime(2025, 6, 9, 1, 2, 3, 45)
    )

    counts = {"a.jsonl": (9, 8, 6, 5, 3), "b.jsonl": (4, 4, 4, 3, 3)}
    assert result == LoadResult(
        ["a.jsonl", "b.jsonl"], skipped=0, published=True, counts=counts
    )
    assert get_recorded_files(warehouse) == ["a.jsonl", "b.jsonl"]
    assert_outputs(warehouse, SURVIVORS)
    dell_summary_df = spark.sql("SELECT * FROM vw_brand_summary WHERE brand = 'Dell'")
    assert_rows_equal(dell_summary_df, [("Dell", 2, 3300, 4000, 5.85, 17.5)])
    assert_rows_equal(
        spark.table("vw_top_sellers"), [("Loja B", 1, 3, 6200), ("Loja A", 2, 2, 2500)]
    )

    export_dir = snapshots.get_current_version(spark, warehouse.folder("jsonl"))
    exported_records = [json.loads(line) for line in read_part_file_lines(export_dir)]
    assert [record["name"] for record in exported_records] == sorted(
        CARDS[card_id]["name"] for card_id in SURVIVORS
    )
    assert all(
        list(record) == CLEAN_LISTING_SCHEMA.names for record in exported_records
    )
    assert {record["_datetime"] for record in exported_records} == {
        "2025-06-09T01:02:03.000045"
    }


def test_load_overwrites_table_and_skips_processed_files(raw_dir, warehouse):
    write_raw_batch(raw_dir, "a.jsonl")
    load_new_batches(str(raw_dir), warehouse)
    write_raw_batch(raw_dir, "a.jsonl", [13])
    assert load_new_batches(str(raw_dir), warehouse) == LoadResult(
        [], skipped=1, published=False
    )
    assert_outputs(warehouse, SURVIVORS_OF_A)

    write_raw_batch(raw_dir, "b.jsonl")
    load_new_batches(str(raw_dir), warehouse)
    assert_outputs(warehouse, SURVIVORS_OF_B)


def test_files_without_valid_rows_are_recorded_but_not_published(raw_dir, warehouse):
    write_raw_batch(raw_dir, "a.jsonl")
    load_new_batches(str(raw_dir), warehouse)
    write_raw_batch(raw_dir, "empty.jsonl", [])
    write_raw_batch(raw_dir, "spares.jsonl", [ACCESSORY_CARD_ID])

    assert not load_new_batches(str(raw_dir), warehouse).published
    assert get_recorded_files(warehouse) == ["a.jsonl", "empty.jsonl", "spares.jsonl"]
    assert_outputs(warehouse, SURVIVORS_OF_A)
    assert_rows_equal(
        read_run_log(warehouse),
        [
            (1, "a.jsonl", 9, 9, 7, 6, 4, None, None, None),
            (1, None, 9, 9, 7, 6, 4, 1, 0, 4),
            (2, "empty.jsonl", 0, 0, 0, 0, 0, None, None, None),
            (2, "spares.jsonl", 1, 1, 0, 0, 0, None, None, None),
            (2, None, 1, 1, 0, 0, 0, 2, 1, 4),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [load_new_batches, partial(load_new_batches, skip_broken=True), ingest_new_batches],
)
def test_load_jobs_include_hidden_and_empty_batches_and_ignore_archive(
    raw_dir, warehouse, job
):
    (raw_dir / "archive").mkdir()
    batches = {".c.jsonl": [3], "_b.jsonl": [2], "a.jsonl": [1], "empty.jsonl": []}
    for file_name, card_ids in (batches | {"archive/old.jsonl": [5]}).items():
        write_raw_batch(raw_dir, file_name, card_ids)

    job(str(raw_dir), warehouse)
    loaded_df = warehouse.read_table().select("source_file", "_source")
    assert_rows_equal(
        loaded_df, [("a.jsonl", "1"), ("_b.jsonl", "2"), (".c.jsonl", "3")]
    )
    assert job is ingest_new_batches or get_recorded_files(warehouse) == list(batches)

    write_raw_batch(raw_dir, "_d.jsonl", [13])
    job(str(raw_dir), warehouse)
    assert get_card_ids(warehouse.read_table()) == [13]


def test_missing_batches_and_missing_table_raise_descriptive_errors(raw_dir, warehouse):
    write_raw_batch(raw_dir, "a.JSONL", [1])
    with pytest.raises(FileNotFoundError, match="holds no .jsonl batch"):
        load_new_batches(str(raw_dir), warehouse)
    with pytest.raises(FileNotFoundError, match="run a load first"):
        warehouse.read_table()


def test_malformed_line_fails_load_and_leaves_outputs_unchanged(raw_dir, warehouse):
    write_raw_batch(raw_dir, "a.jsonl")
    load_new_batches(str(raw_dir), warehouse)

    for malformed_line in ('{"name": "cut', "{}{}", "[{}]"):
        write_raw_batch(raw_dir, "b.jsonl", tail=malformed_line)
        with pytest.raises(PySparkException, match="Malformed line in b.jsonl"):
            load_new_batches(str(raw_dir), warehouse)

    assert get_recorded_files(warehouse) == ["a.jsonl"]
    assert_outputs(warehouse, SURVIVORS_OF_A)


def test_skip_broken_rejects_invalid_files_until_repaired(spark, raw_dir, warehouse):
    write_raw_batch(raw_dir, "a.jsonl")
    write_raw_batch(raw_dir, "b.jsonl", tail="\n{'name': 1}\n<html>")
    write_raw_batch(
        raw_dir, "c.jsonl", [], tail='{"title": "Dell", "new_money": "2.000"}'
    )

    load_new_batches(str(raw_dir), warehouse, skip_broken=True)

    assert_outputs(warehouse, SURVIVORS_OF_A)
    assert_rows_equal(
        snapshots.read_snapshot(spark, warehouse.folder("rejected_files")),
        [
            ("b.jsonl", "2 malformed lines from line 6"),
            ("c.jsonl", "missing keys old_money,reviews_rating_number"),
        ],
    )
    write_raw_batch(raw_dir, "b.jsonl")
    load_new_batches(str(raw_dir), warehouse, skip_broken=True)
    assert get_card_ids(warehouse.read_table()) == SURVIVORS_OF_B
    assert get_recorded_files(warehouse) == ["a.jsonl", "b.jsonl"]


@pytest.mark.parametrize(
    ("owner", "step"),
    [(Warehouse, "register"), (Warehouse, "export_copy"), (manifest, "record")],
)
def test_interrupted_load_recovers_on_next_run(
    raw_dir, warehouse, monkeypatch, owner, step
):
    write_raw_batch(raw_dir, "a.jsonl")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, stop)
        load_new_batches(str(raw_dir), warehouse)
    assert get_recorded_files(warehouse) == []

    write_raw_batch(raw_dir, "b.jsonl")
    load_new_batches(str(raw_dir), warehouse)

    assert_outputs(warehouse, SURVIVORS)
    assert_rows_equal(
        warehouse.rows_per_batch(), [("a.jsonl", 1, 3, 3), ("b.jsonl", 1, 3, 3)]
    )


def test_deduplication_keeps_last_line_across_input_splits(spark, raw_dir, warehouse):
    write_raw_batch(raw_dir, "50% + {more}.jsonl", [1] * 400 + [12])

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        load_new_batches(str(raw_dir), warehouse)

    listings_df = warehouse.read_table().select("_source", "source_file")
    assert_rows_equal(listings_df, [("12", "50% + {more}.jsonl")])


def test_upsert_preserves_existing_offers_and_can_be_rerun(spark, warehouse):
    existing_df, updates_df = (
        clean_listings(raw_listings(spark).filter(col("source_file") == file_name))
        for file_name in ("a.jsonl", "b.jsonl")
    )
    warehouse.publish(existing_df)
    unchanged_rows = [(card_id, "kept") for card_id in ("2", "3", "5")]

    for new_offer_action in ("inserted", "updated"):
        merge.upsert(updates_df, warehouse)
        assert_rows_equal(
            spark.table(warehouse.table_name).select("_source", "action"),
            [
                *unchanged_rows,
                ("12", "updated"),
                ("10", new_offer_action),
                ("13", new_offer_action),
            ],
        )


def test_upsert_write_failure_preserves_existing_table(spark, warehouse):
    listings_df = clean_listings(raw_listings(spark))
    warehouse.publish(listings_df)

    with pytest.raises((PySparkException, Py4JJavaError), match="executor lost"):
        failing_col = raise_error("executor lost").cast("string")
        merge.upsert(listings_df.withColumn("_source", failing_col), warehouse)

    assert_outputs(warehouse, SURVIVORS)


def test_backfill_rerun_overwrites_only_requested_day(spark, tmp_path):
    raw_df = raw_listings(spark)
    output_dir = str(tmp_path)
    landing_rows = [
        ("a.jsonl", datetime(2025, 3, 1, 23, 59)),
        ("b.jsonl", datetime(2025, 3, 3)),
    ]
    landing_df = create_df(
        spark, "source_file string, landed_at timestamp_ntz", landing_rows
    )
    backfill.backfill(raw_df, landing_df, output_dir)

    backfill.backfill(
        raw_df.filter("seller = 'Loja A'"),
        landing_df,
        output_dir,
        days=[date(2025, 3, 3)],
    )

    assert get_card_ids(backfill.read_snapshots(spark, output_dir)) == [
        *SURVIVORS_OF_A,
        12,
    ]
    assert_rows_equal(
        backfill.build_backfill_run_log(raw_df, landing_df, output_dir),
        [
            (date(2025, 3, 1), 1, 9, 4, 4),
            (date(2025, 3, 2), 0, 0, 0, 4),
            (date(2025, 3, 3), 1, 4, 1, 1),
        ],
    )

    backfill.backfill(
        raw_df.filter("seller = 'Loja C'"),
        landing_df,
        output_dir,
        days=[date(2025, 3, 3)],
    )

    assert get_card_ids(backfill.read_snapshots(spark, output_dir)) == SURVIVORS_OF_A
    assert max(
        backfill.build_backfill_run_log(raw_df, landing_df, output_dir).collect()
    ) == (date(2025, 3, 3), 1, 4, 0, 4)


def test_backfill_reads_only_files_for_requested_day(spark, tmp_path):
    raw_listings(spark).write.partitionBy("source_file").parquet(f"{tmp_path}/raw")
    raw_df = spark.read.parquet(f"{tmp_path}/raw")
    for part_file in tmp_path.glob("raw/*a.jsonl/part-*"):
        part_file.write_text("made unreadable for the test")
    landing_rows = [
        ("a.jsonl", datetime(2025, 3, 1)),
        ("b.jsonl", datetime(2025, 3, 3)),
    ]
    landing_df = read_table(
        spark, write_tables(tmp_path, {"landing_files": landing_rows}), "landing_files"
    )

    backfill.backfill(raw_df, landing_df, f"{tmp_path}/days", days=[date(2025, 3, 3)])

    assert (
        get_card_ids(backfill.read_snapshots(spark, f"{tmp_path}/days"))
        == SURVIVORS_OF_B
    )
