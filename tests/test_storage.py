"""Tests for versioned snapshots, the upsert table, scratch directories and word lists."""

import tempfile
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import LongType, StringType

from shelfscope.scaling import groups
from shelfscope.schemas import record
from shelfscope.sources import folders, scratch, snapshots, tables
from shelfscope.sources.upserts import UpsertTable
from tests.awkward_tables import write_tables
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    create_df,
    get_physical_plan,
)

COUNTS_SCHEMA = record(key=StringType(), amount=LongType())


def test_readers_see_only_complete_versions(spark, tmp_path):
    root = str(tmp_path)
    snapshots.replace_table(spark.range(2), root)
    original_df = snapshots.read_snapshot(spark, root)
    with pytest.raises(SimulatedCrash), snapshots.new_version(
        spark, root
    ) as version_dir:
        spark.range(9).write.parquet(version_dir)
        raise SimulatedCrash
    assert snapshots.read_snapshot(spark, root).count() == 2

    snapshots.replace_table(original_df.union(original_df), root)

    assert snapshots.read_snapshot(spark, root).count() == 4
    assert original_df.count() == 2


def _sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (None, [(None, 5), ("even", 4), ("odd", 5)]),
        (_sum_by_key, [(None, 15), ("even", 6), ("odd", 9)]),
    ],
)
def test_upserts_are_idempotent_across_replays_and_compaction(
    spark, tmp_path, merge, expected
):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], merge)
    assert table.read().collect() == []

    for batch_id in range(6):
        batch_df = create_df(
            spark,
            COUNTS_SCHEMA,
            [(None, batch_id), ("odd" if batch_id % 2 else "even", batch_id)],
        )
        table.upsert(batch_id, batch_df)
        table.upsert(batch_id, batch_df)

    assert_rows_equal(table.read(), expected)
    assert len(list(tmp_path.iterdir())) == 7


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], _sum_by_key)
    table.upsert(0, spark.range(50_000).selectExpr("string(id) AS key", "1 AS amount"))
    assert "Exchange" not in get_physical_plan(table.read())

    for batch_id in range(1, 41):
        table.upsert(
            batch_id, create_df(spark, COUNTS_SCHEMA, [(str(batch_id % 7), 1)])
        )

    batch_ranges = [
        tuple(map(int, folder.name.split("-"))) for folder in tmp_path.iterdir()
    ]
    assert [bounds for bounds in batch_ranges if bounds[0] == 0] == [(0, 0)]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 8
    for broadcast_limit in (groups.MAX_BROADCAST_BYTES, 0):
        monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", broadcast_limit)
        assert table.read().agg(count("*"), F.sum("amount")).first() == (50_000, 50_040)


def test_work_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(SimulatedCrash), scratch.work_tables(spark) as stage:
        staged_file = stage(spark.range(3)).inputFiles()[0]
        assert folders.exists(spark, staged_file)
        raise SimulatedCrash
    assert not folders.exists(spark, staged_file)


def _create_fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    context.setCheckpointDir = partial(
        setattr, context.getCheckpointDir, "return_value"
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_dir_uses_shared_checkpoint_dir_on_cluster():
    session = _create_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.new_scratch_dir(session, "load").startswith("hdfs:///shared/load-")


def test_scratch_dir_falls_back_to_temp_dir_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert scratch.new_scratch_dir(
        _create_fake_session("local[2]", {}), "load"
    ).startswith(str(tmp_path))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_dir(_create_fake_session("yarn", {}), "load")


def test_oversized_word_list_raises_instead_of_truncating(spark, tmp_path):
    terms = [(f"term{i}",) for i in range(tables.MAX_WORD_LIST_ROWS + 1)]
    with pytest.raises(ValueError, match="noise_terms has more than"):
        tables.read_noise_terms(spark, write_tables(tmp_path, {"noise_terms": terms}))
