"""Round-trip tests for the WARC archive. All pages, records and corrupted data are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from shelfscope.llm import warc
from shelfscope.scaling import groups
from shelfscope.session import build_session
from tests.support import assert_rows_equal, create_df, session_settings

PAGES = [
    (1, "http://a/1", "<p>same é</p>"),
    (7, "http://a/7\r\nWARC-Type: forged", "<p>same é</p>"),
    (None, None, "<p>same é</p>"),
    (2, "http://a/2", None),
    (3, "http://a/3", ""),
    (4, "http://a/4", "\r\n\r\nWARC/1.1\r\n" + "long " * 400_000),
    (5, "http://a/5", "stored twice"),
    (5, "http://a/5", "stored twice"),
]


def _round_trip_archive(spark, archive_dir, **options):
    pages_df = create_df(spark, "page_id long, url string, html string", PAGES)
    warc.archive_pages(
        pages_df, str(archive_dir), datetime(2025, 1, 2, tzinfo=UTC), **options
    )
    return warc.read_archive(spark, str(archive_dir))


def _fields(records_df, *field_names):
    return records_df.select(
        *(warc.header_field(col("header"), name) for name in field_names)
    )


@pytest.mark.parametrize("broadcast_bytes", [groups.MAX_BROADCAST_BYTES, -1])
def test_deduplicates_payloads_with_revisit_records(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    records_df = _round_trip_archive(spark, tmp_path, min_revisit_bytes=1)

    responses = [(str(page_id), "response", None) for page_id in (7, 2, 3, 4, 5, 5)]
    assert_rows_equal(
        _fields(records_df, "Page-ID", "WARC-Type", "Refers-To-Page-ID"),
        [("1", "revisit", "7"), (None, "revisit", "7"), *responses],
    )
    refers_to = dict(_fields(records_df, "WARC-Record-ID", "WARC-Refers-To").collect())
    assert [refers_to[target] for target in refers_to.values() if target] == [
        None,
        None,
    ]
    payload_rows = pq.read_table(next(tmp_path.glob("*/payloads"))).to_pylist()
    assert len(payload_rows) == 4
    assert all(
        hashlib.sha256(row["payload"]).digest() == row["address"]
        for row in payload_rows
    )


def test_warc_file_round_trip_preserves_record_bytes(spark, tmp_path):
    records_df = _round_trip_archive(spark, tmp_path / "first")
    warc.write_warc_files(records_df, f"{tmp_path}/files")
    warc.archive_warc_files(spark, f"{tmp_path}/files", f"{tmp_path}/second")

    written = records_df.collect()
    reread = warc.read_archive(spark, f"{tmp_path}/second").collect()

    assert sorted(row.record for row in reread) == sorted(row.record for row in written)
    assert sorted(row.payload for row in written) == sorted(
        (p[2] or "").encode() for p in PAGES
    )
    for row in written:
        assert (
            b"sha1:" + base64.b32encode(hashlib.sha1(row.payload).digest())
            in row.header
        )


def _build_external_record(payload: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type:  resource\r\nX-Odd: \xff\r\ncontent-length: %d\r\n\r\n"
    )
    return header % len(payload) + payload + b"\r\n\r\n"


def test_preserves_raw_headers_and_binary_payloads_of_external_records(spark, tmp_path):
    records = [
        _build_external_record(payload)
        for payload in (bytes(range(256)), b"", bytes(range(256)))
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records[:2])))
    (tmp_path / "b.warc").write_bytes(records[2])

    warc.archive_warc_files(spark, f"{tmp_path}/*.warc*", f"{tmp_path}/archive")
    archived_df = warc.read_archive(spark, f"{tmp_path}/archive")
    warc.write_warc_files(
        archived_df.coalesce(1).sortWithinPartitions("record"), f"{tmp_path}/out"
    )

    (exported_file,) = tmp_path.glob("out/part-*")
    assert gzip.decompress(exported_file.read_bytes()) == b"".join(sorted(records))


def test_streams_whole_files_regardless_of_split_and_batch_size(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(22)
    fragments = [b"\r", b"\n", b"\r\n", b"\xff\x00", _build_external_record(b"inner")]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)
    ]
    records = [_build_external_record(payload) for payload in (*payloads, b"last\r\n")]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "empty.warc").touch()
    monkeypatch.setattr(warc, "_BATCH_BYTES", 20_000)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        warc.archive_warc_files(spark, f"{tmp_path}/*.warc*", f"{tmp_path}/archive")
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "4096"

    archived_rows = warc.read_archive(spark, f"{tmp_path}/archive").collect()
    assert sorted(row.record for row in archived_rows) == sorted(records * 2)


def test_reads_files_when_cluster_config_is_set_on_existing_session(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(_build_external_record(b"payload"))
    reused_session = build_session(settings={"spark.task.maxFailures": "1"})
    warc.archive_warc_files(reused_session, f"{tmp_path}/a.warc", f"{tmp_path}/archive")
    assert warc.read_archive(spark, f"{tmp_path}/archive").first().payload == b"payload"


def test_truncated_file_raises_without_publishing(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(_build_external_record(b"payload")[:-6])
    with pytest.raises((PySparkException, Py4JJavaError), match="cut.warc is cut off"):
        warc.archive_warc_files(spark, f"{tmp_path}/cut.warc", f"{tmp_path}/archive")
    with pytest.raises(FileNotFoundError):
        warc.read_archive(spark, f"{tmp_path}/archive")


def test_corrupted_payload_raises_on_read(spark, tmp_path):
    _round_trip_archive(spark, tmp_path)
    for part in tmp_path.glob("*/payloads/part-*"):
        table = pq.read_table(part)
        pq.write_table(
            table.set_column(1, "payload", pa.repeat(b"damaged", len(table))), part
        )
        part.with_name(f".{part.name}.crc").unlink()
    with pytest.raises(PySparkException, match="missing or damaged"):
        warc.read_archive(spark, str(tmp_path)).collect()
