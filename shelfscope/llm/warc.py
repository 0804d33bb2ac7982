"""A content-addressed archive of WARC 1.1 records.

An archive consists of two Parquet tables. ``payloads`` stores deduplicated payloads, addressed by
SHA-256. ``headers`` stores the exact bytes preceding each record's payload, along with the
payload's address. Joining the two reconstructs the records byte for byte. Each write publishes a
new version of the archive, which becomes visible to readers only once it is complete.
"""

import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from string import ascii_uppercase, digits
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    unhex,
    when,
)

from shelfscope.scaling.groups import (
    fits_broadcast,
    find_hot_keys_from_counts,
    lookup,
    salted_lookup,
)
from shelfscope.sources import snapshots
from shelfscope.sources.folders import literal_path
from shelfscope.sources.scratch import work_tables

_HEADERS = "header binary, address binary, has_payload boolean"
_PAYLOADS = "address binary, payload binary"
_END_OF_RECORD = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 << 20
_MAX_FILE_BYTES = 1 << 40


def _content_address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 to uppercase base32, the format used for WARC digests."""
    # Every ten hex digits map to eight base32 digits.
    groups = (
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in range(1, 40, 10)
    )
    alphabets = (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
    return translate(concat(*groups), *alphabets)


def header_field(record: Column, name: str) -> Column:
    """Extract a WARC field's value from a record or its header; null if the field is missing."""
    fields = substring_index(record.cast("string"), "\r\n\r\n", 1)
    value = regexp_extract(fields, rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def _build_header_block(first: str, fields: dict[str, Column]) -> Column:
    """Build a header block with the start line ``first``, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first), *lines, lit("\r\n"))


def _record_id(digest: Column) -> Column:
    """Format a digest as a name-based UUID, so record IDs are stable across task retries."""
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_url(url: Column) -> Column:
    """Percent-encode CR and LF so a URL cannot terminate its header line."""
    for character in "\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return url


def _build_page_header(captured_at: datetime, is_revisit: Column) -> Column:
    http_header = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("identity")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(_escape_url(col("url")), lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("owner.identity"))),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("owner.page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    return concat(_build_header_block("WARC/1.1", fields), http_header).cast("binary")


def _deduplicate_payloads(
    payloads: DataFrame, duplicate_addresses: DataFrame
) -> DataFrame:
    """Deduplicate payloads, shuffling only the duplicates if their addresses can be broadcast."""
    if not fits_broadcast(duplicate_addresses):
        return payloads.dropDuplicates(["address"])
    duplicate_payloads = payloads.join(
        broadcast(duplicate_addresses), "address", "left_semi"
    )
    unique_payloads = payloads.join(
        broadcast(duplicate_addresses), "address", "left_anti"
    )
    return unique_payloads.unionByName(duplicate_payloads.dropDuplicates(["address"]))


def _publish_archive(
    headers: DataFrame,
    payloads: DataFrame,
    duplicate_addresses: DataFrame,
    archive: str,
) -> None:
    with snapshots.new_version(headers.sparkSession, archive) as version_dir:
        deduplicated = _deduplicate_payloads(
            payloads.select("address", "payload"), duplicate_addresses.select("address")
        )
        deduplicated.write.parquet(f"{version_dir}/payloads", compression="zstd")
        headers.select("header", "address", "has_payload").write.parquet(
            f"{version_dir}/headers", compression="zstd"
        )


def archive_pages(
    pages: DataFrame, archive: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Archive one record for each row of ``page_id``, ``url`` and ``html``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest
    ID becomes a response record and the rest become revisit records that refer to it. The
    extension fields ``Page-ID`` and ``Refers-To-Page-ID`` identify the pages.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. A null ID sorts
    lowest and its field is omitted. Duplicate rows produce identical records, empty input produces
    an empty archive, and other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        _content_address(payload).alias("address"),
    )
    with_metadata = payloads.withColumns(
        {"size": octet_length("payload"), "sha1": F.sha1("payload")}
    )
    with work_tables(pages.sparkSession) as stage:
        record_hash = md5(to_json(struct("page_id", "url", "address")))
        digests = stage(with_metadata.drop("payload")).withColumn(
            "identity", record_hash
        )
        groups = digests.groupBy("address").agg(
            F.max(struct("page_id", "identity")).alias("owner"),
            count("*").alias("copies"),
        )
        duplicate_addresses = stage(groups.filter(col("copies") > 1))
        hot_keys = find_hot_keys_from_counts(duplicate_addresses, ["address"], "copies")
        is_duplicate = coalesce(col("owner.identity") != col("identity"), lit(False))
        is_revisit = is_duplicate & (col("size") >= min_revisit_bytes)
        headers = lookup(
            digests, duplicate_addresses, ["address"], "left", hot_keys
        ).withColumns(
            {
                "header": _build_page_header(captured_at, is_revisit),
                "has_payload": ~is_revisit,
            }
        )
        _publish_archive(headers, payloads, duplicate_addresses, archive)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read each record's ``header``, its full ``payload`` and the exact bytes of the ``record``.

    For a page's revisit record, ``payload`` is that of the referenced response, although
    ``record`` omits it. Reading a payload that is missing or does not match its content address
    raises an error.
    """
    version_dir = snapshots.get_current_version(spark, archive)
    if version_dir is None:
        raise FileNotFoundError(f"No archive has been published in {archive}")
    headers = spark.read.schema(_HEADERS).parquet(
        literal_path(f"{version_dir}/headers")
    )
    payloads = spark.read.schema(_PAYLOADS).parquet(
        literal_path(f"{version_dir}/payloads")
    )
    valid_payloads = payloads.filter(_content_address(col("payload")) == col("address"))
    error_message = concat(
        lit("The archive's payload is missing or damaged: "), F.hex("address")
    )
    joined = salted_lookup(headers, valid_payloads, ["address"], "left")
    validated = joined.withColumn(
        "payload", coalesce("payload", raise_error(error_message))
    )
    body = when(col("has_payload"), col("payload")).otherwise(lit(b""))
    record = concat("header", body, lit(_END_OF_RECORD))
    return validated.select("header", "payload", record.alias("record"))


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write the ``record`` column to a new directory, as one gzipped WARC file per task."""
    unterminated = substring("record", 1, octet_length("record") - len(_END_OF_RECORD))
    lines = records.select(unterminated.cast("string"))
    lines.write.text(output_dir, compression="gzip", lineSep=_END_OF_RECORD.decode())


def _split_records(stream: BinaryIO, path: str) -> Iterator[dict[str, bytes]]:
    """Yield the records of one WARC file. HTTP headers go in ``header``, not ``payload``."""
    while version := stream.readline():
        if version == b"\r\n":
            continue
        lines = [version]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = re.search(rb"(?i)\nContent-Length:[ \t]*([0-9]+)", warc_header)
        if not version.startswith(b"WARC/") or not length_match:
            raise ValueError(f"{path} holds something other than a WARC record")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ValueError(f"A record of {path} is cut off or has the wrong length")
        http_header, separator, payload = b"", b"", block
        if re.search(rb"(?i)\nContent-Type:[ \t]*application/http", warc_header):
            http_header, separator, payload = block.partition(b"\r\n\r\n")
        yield {"header": warc_header + http_header + separator, "payload": payload}


class _ConcatenatedStream(io.RawIOBase):
    """A readable stream over non-empty byte chunks that buffers one chunk at a time."""

    def __init__(self, parts: Iterator[bytes]):
        self._parts, self._unread = parts, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        part = self._unread or memoryview(next(self._parts, b""))
        size = min(len(buffer), len(part))
        buffer[:size], self._unread = part[:size], part[size:]
        return size


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, file_rows in groupby(rows, lambda row: row["path"]):
        stream = io.BufferedReader(
            _ConcatenatedStream(row["part"] + _END_OF_RECORD for row in file_rows)
        )
        for record in _split_records(stream, path):
            records.append(record)
            buffered_bytes += sum(map(len, record.values()))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records)
                records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _read_file_parts(spark: SparkSession, files: str) -> DataFrame:
    """Read each file in order in one task, as ``path`` and ``part`` rows split on blank lines.

    A payload may look like a record, so a file can only be parsed from its start. File splitting
    is disabled in a copy of the session, leaving the caller's configuration unchanged.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", _MAX_FILE_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", _MAX_FILE_BYTES)
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    return session.read.text(files, lineSep=_END_OF_RECORD.decode()).select(
        col("_metadata.file_path").alias("path"),
        col("value").cast("binary").alias("part"),
    )


def archive_warc_files(spark: SparkSession, files: str, archive: str) -> None:
    """Archive the records of WARC files byte for byte.

    ``files`` is a directory or a glob; files ending in ``.gz`` are read as gzip. Each task streams
    one file of up to a terabyte, so its memory usage depends only on the largest record. Blank
    lines between records are skipped. A malformed file fails the job with an error naming the
    file, and nothing is published.
    """
    parsed = _read_file_parts(spark, files).mapInArrow(
        _parse_files, "header binary, payload binary"
    )
    with work_tables(spark) as stage:
        records = stage(parsed.withColumn("address", _content_address(col("payload"))))
        duplicate_addresses = stage(
            records.groupBy("address").count().filter(col("count") > 1)
        )
        _publish_archive(
            records.withColumn("has_payload", lit(True)),
            records,
            duplicate_addresses,
            archive,
        )
