"""Parse and validate raw JSONL batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    assert_true,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from shelfscope.functions import json_lines
from shelfscope.operators.cleaning import REQUIRED_FIELDS
from shelfscope.scaling.groups import lookup
from shelfscope.scaling.rows import with_columns_once
from shelfscope.scaling.running import with_row_number
from shelfscope.schemas import CARD_FIELDS
from shelfscope.sources.raw_feed import BATCH_SUFFIX
from shelfscope.sources.scratch import materialize_to_scratch


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``json_text`` into ``is_valid`` and the eight card fields.

    A line is valid if it is exactly one strict JSON object. Missing keys become null and extra
    keys are ignored, so batches with different schemas can be unioned by column name.
    """
    text = col("json_text")
    non_blank = lines.filter(~json_lines.is_blank(text))
    parsed = with_columns_once(non_blank, {"_card": json_lines.parse_line(text)})
    is_valid = json_lines.is_valid(col("_card"))
    fields = json_lines.card_columns(when(is_valid, col("_card")))
    return parsed.withColumns({"is_valid": is_valid, **fields}).drop("_card")


def parse_or_fail(lines: DataFrame) -> DataFrame:
    """Parse lines, failing the job on the first malformed line and reporting its source file."""
    error_message = format_string(
        "Malformed line in %s: %s", "source_file", "json_text"
    )
    validated = parse_lines(lines).filter(
        assert_true("is_valid", error_message).isNull()
    )
    return validated.drop("is_valid", "json_text")


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file, ordered by ``line_id``."""
    return with_row_number(lines, ["source_file"], "line_id", "line_no")


def _aggregate_file_stats(lines: DataFrame, sort_key: Column) -> DataFrame:
    """Compute each file's line counts, first malformed line's ``sort_key`` and missing keys."""
    text, keys = col("json_text"), col("keys")
    parsed = with_columns_once(
        lines,
        {"blank": json_lines.is_blank(text), "keys": json_lines.object_keys(text)},
    )
    is_malformed = ~col("blank") & keys.isNull()
    missing_keys = []
    for field in REQUIRED_FIELDS:
        aliases = lit([field, "title"] if field == "name" else [field])
        missing_keys.append(when(count_if(arrays_overlap(keys, aliases)) == 0, field))
    return parsed.groupBy("source_file").agg(
        count("*").alias("total_lines"),
        count_if("blank").alias("blank_lines"),
        count_if(is_malformed).alias("bad_lines"),
        F.min(when(is_malformed, sort_key)).alias("first_bad"),
        concat_ws(",", *missing_keys).alias("missing_keys"),
    )


def validate_files(
    lines: DataFrame, order_by: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Validate each file, accepting it if no line is malformed and no required key is missing.

    A key counts as present if any valid line in the file contains it, even with a null value.
    """
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    file_stats = materialize_to_scratch(_aggregate_file_stats(lines, sort_key))
    # Count lines up to the first malformed one to get its line number without sorting the file.
    malformed_files = file_stats.filter(col("bad_lines") > 0).select(
        "source_file", "first_bad"
    )
    first_bad_lines = (
        lookup(lines.select("source_file", *order_by), malformed_files, ["source_file"])
        .groupBy("source_file")
        .agg(count_if(sort_key <= col("first_bad")).alias("first_bad_line"))
    )
    return file_stats.join(first_bad_lines, "source_file", "left").select(
        "source_file",
        "total_lines",
        "blank_lines",
        "bad_lines",
        "first_bad_line",
        "missing_keys",
        ((col("bad_lines") == 0) & (col("missing_keys") == "")).alias("accepted"),
    )


def reconcile_files(
    landed_files: DataFrame, manifest: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return the status and row count of every file in the landing folder, manifest or raw table.

    A file is "gone" if it is not in the folder, "ignored" if it is not a JSONL batch, "skipped"
    if it is already in the manifest, and "new" otherwise.
    """
    manifest_counts = manifest.groupBy("source_file").agg(
        count("*").alias("log_entries")
    )
    row_counts = raw.groupBy("source_file").agg(count("*").alias("row_count"))
    files = (
        landed_files.select("source_file", "landed_at")
        .join(manifest_counts, "source_file", "full")
        .join(row_counts, "source_file", "full")
        .fillna(0)
    )
    status = (
        when(col("landed_at").isNull(), "gone")
        .when(~col("source_file").endswith(BATCH_SUFFIX), "ignored")
        .when(col("log_entries") > 0, "skipped")
        .otherwise("new")
    )
    return files.select(
        "source_file", status.alias("status"), "landed_at", "log_entries", "row_count"
    )


def detect_missing_field_drift(
    raw: DataFrame, baseline_files: int = 7, threshold_points: int = 25
) -> DataFrame:
    """Compare each field's missing rate per file with a rolling baseline of preceding files.

    ``alarm`` is set when the rate is more than ``threshold_points`` percentage points above the
    pooled rate of the preceding ``baseline_files``, which suggests a selector stopped matching.
    """
    missing_counts = [
        struct(
            lit(field).alias("field"),
            (count("*") - count_if(btrim(field, lit(" \t\r\n")) != "")).alias(
                "missing"
            ),
        )
        for field in CARD_FIELDS
    ]
    counts = (
        raw.groupBy("source_file")
        .agg(count("*").alias("row_count"), array(*missing_counts).alias("fields"))
        .select("source_file", "row_count", inline("fields"))
    )
    window = (
        Window.partitionBy("field")
        .orderBy("source_file")
        .rowsBetween(-baseline_files, -1)
    )
    with_baseline = counts.withColumns(
        {
            "base_missing": F.sum("missing").over(window),
            "base": F.sum("row_count").over(window),
        }
    )
    # Cross-multiply integer counts so rounding cannot trigger the alarm exactly at the threshold.
    missing, rows, base_missing, base_rows = (
        col(name).cast("decimal(16, 0)")
        for name in ("missing", "row_count", "base_missing", "base")
    )
    alarm = (
        100 * (missing * base_rows - base_missing * rows)
        > threshold_points * rows * base_rows
    )
    return with_baseline.select(
        "source_file",
        "field",
        "row_count",
        (col("missing") / col("row_count")).alias("missing_rate"),
        (col("base_missing") / col("base")).alias("baseline_rate"),
        coalesce(alarm, lit(False)).alias("alarm"),
    )
