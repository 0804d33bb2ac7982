"""Quality rules: drop short and repetitive documents, and strip a host's boilerplate lines.

Menus, footers and cookie notices are detected by their high document frequency within a host. One
pass over the texts computes document metrics and line hashes; only those hashes are shuffled.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)

from shelfscope.llm.batches import to_utf8_bytes, slice_batches
from shelfscope.llm.documents import (
    wrap_documents,
    row_key,
    unwrap_documents,
    text_or_empty,
)
from shelfscope.scaling.groups import lookup, broadcast_or_salted_join
from shelfscope.scaling.rows import with_columns_once
from shelfscope.sources.scratch import Stage, materialize_to_scratch, work_tables

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_METRICS_TYPE = pa.struct(
    [(name, pa.int64()) for name in _METRIC_COLUMNS]
    + [("line_hashes", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int32()))]
)
_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    Attributes:
        min_words: minimum number of words in a document.
        max_repeat_percent: maximum percentage of a document's words in repeated trigrams.
        max_line_documents: a line in more of a host's documents than this is boilerplate.
        max_line_percent: a line in more than this percentage of a host's documents is also
            boilerplate, which covers small hosts.
        min_line_documents: a line in fewer documents than this is never boilerplate.
        max_removed_percent: a document that loses more than this percentage of its words is
            flagged as ``depleted``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    max_line_percent: int = 50
    min_line_documents: int = 3
    max_removed_percent: int = 50


DEFAULT_RULES = QualityRules()


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = zip(words, words[1:], words[2:], strict=False)
    starts = range(len(words) - 2)
    first_seen = {}
    first_starts = np.fromiter(
        map(first_seen.setdefault, trigrams, starts), np.int64, len(starts)
    )
    if len(first_seen) == len(starts):
        return 0
    is_repeated = np.bincount(first_starts)[first_starts] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [True] * 3)))


def _hash_lines(text: bytes) -> list[int]:
    """Hash each line, ignoring case, spacing, ASCII punctuation and numeric values."""
    lower = text.decode(errors="replace").lower().encode()
    normalized = re.sub(
        b"00+", b"0", lower.translate(_DIGITS_TO_ZERO, punctuation.encode())
    )
    return [
        xxhash.xxh3_64_intdigest(b" ".join(line.split())) >> 1
        for line in normalized.split(b"\n")
    ]


def _measure_text(text: bytes) -> tuple:
    lines = text.split(b"\n")
    words = []
    words_per_line = []
    for line in lines:
        line_words = line.split()
        words += line_words
        words_per_line.append(len(line_words))
    nonblank_lines = [
        line for line, count in zip(lines, words_per_line, strict=True) if count
    ]
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(nonblank_lines) - len(set(nonblank_lines)),
        _count_repeated_words(words),
        _hash_lines(text),
        words_per_line,
    )


def _measure_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 4 << 20):
        metrics = pa.array(
            [_measure_text(text) for text in to_utf8_bytes(batch["text"])],
            _METRICS_TYPE,
        )
        yield batch.drop_columns("text").append_column("measures", metrics)


def _measure_documents(documents: DataFrame, host: str) -> DataFrame:
    key_columns = ["doc_id", row_key(host), xxhash64(host).alias("host")]
    texts = documents.select(
        *key_columns, xxhash64("text").alias("content"), text_or_empty()
    )
    fields = [f"{name} long" for name in _METRIC_COLUMNS]
    metrics_ddl = (
        f"struct<{', '.join(fields)}, line_hashes array<long>, line_words array<int>>"
    )
    passthrough = texts.drop("text")
    metrics = texts.mapInArrow(
        _measure_batches, f"{passthrough.schema.toDDL()}, measures {metrics_ddl}"
    )
    return metrics.select(*passthrough.columns, "measures.*")


def _find_boilerplate(
    metrics: DataFrame, lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the ``host`` and ``line`` hashes of each boilerplate line."""
    n_texts = count_distinct("content")
    line_counts = lines.groupBy("host", "line").agg(n_texts.alias("documents"))
    candidates = line_counts.filter(col("documents") >= rules.min_line_documents)
    threshold = floor(n_texts * rules.max_line_percent / 100).alias("limit")
    host_stats = metrics.groupBy("host").agg(threshold, n_texts.alias("texts"))
    small_hosts = host_stats.filter(
        (col("limit") < rules.max_line_documents)
        & (col("texts") >= rules.min_line_documents)
    )
    with_thresholds = broadcast_or_salted_join(
        candidates, small_hosts.drop("texts"), ["host"], "left"
    )
    exceeds_threshold = col("documents") > coalesce(
        "limit", lit(rules.max_line_documents)
    )
    return with_thresholds.filter(exceeds_threshold).select("host", "line")


def _find_lines_to_remove(
    metrics: DataFrame, rules: QualityRules, stage: Stage
) -> DataFrame:
    """For each row with boilerplate, collect those lines' indices and word counts in ``removed``."""
    exploded = metrics.select(
        "*", posexplode(arrays_zip("line_hashes", "line_words")).alias("number", "each")
    )
    lines = exploded.select(
        *("row_key", "host", "content", "number"),
        col("each.line_hashes").alias("line"),
        col("each.line_words").alias("words"),
    ).filter(col("words") > 0)
    boilerplate = stage(_find_boilerplate(metrics, lines, rules))
    lines_to_remove = broadcast_or_salted_join(
        lines.drop("content"), boilerplate, ["host", "line"], "left_semi"
    )
    return lines_to_remove.groupBy("row_key").agg(
        sort_array(collect_set(struct("number", "words"))).alias("removed")
    )


def _apply_quality_rules(
    documents: DataFrame, host: str, rules: QualityRules
) -> DataFrame:
    n_words = col("n_words")
    removed = coalesce("removed", array())
    n_removed_words = aggregate(
        removed["words"], lit(0).cast("long"), lambda acc, n: acc + n
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_removal_limit = 100 * n_removed_words > rules.max_removed_percent * n_words
    with work_tables(documents.sparkSession) as stage:
        metrics = stage(_measure_documents(documents, host))
        results = lookup(
            metrics, _find_lines_to_remove(metrics, rules, stage), ["row_key"], "left"
        ).select(
            *("row_key", "doc_id", *_METRIC_COLUMNS),
            base_failed.alias("base_failed"),
            (~base_failed & ~exceeds_removal_limit).alias("kept"),
            exceeds_removal_limit.alias("depleted"),
            n_removed_words.alias("n_removed_words"),
            removed["number"].alias("removed_lines"),
        )
        return materialize_to_scratch(results)


def evaluate_quality(
    documents: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute quality metrics for each document and flag those that pass as ``kept``.

    Words are separated by ASCII whitespace and lines by line feeds. A null or empty text has
    neither and fails. Documents with a null ``host`` are grouped as one host. Identical texts,
    including duplicate rows, count once per host and are left for deduplication, which keeps one.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the count
        of ``#*$%&|<>``; ``n_dup_lines``, non-blank lines that duplicate an earlier line;
        ``n_repeat_words``, words in repeated trigrams; ``base_failed``, too short or too
        repetitive; ``kept``, neither ``base_failed`` nor ``depleted``; ``n_removed_words`` and
        ``removed_lines``, the boilerplate word count and zero-based line indices.
    """
    return _apply_quality_rules(documents, host, rules).drop("row_key")


def _remove_lines(lines: Column, indices: Column) -> Column:
    """Drop the lines at the sorted ``indices`` and join the rest with newlines."""
    lower_bounds = array_prepend(indices, -1)
    upper_bounds = array_append(indices, size(lines))
    slices = zip_with(
        lower_bounds,
        upper_bounds,
        lambda low, high: F.slice(lines, low + 2, high - low - 1),
    )
    return array_join(flatten(slices), "\n")


def filter_by_quality(
    documents: DataFrame, host: str = "source", rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return rows that pass ``evaluate_quality``, keeping all columns and removing boilerplate."""
    passed = (
        _apply_quality_rules(documents, host, rules)
        .filter("kept")
        .select("row_key", "removed_lines")
    )
    joined = lookup(wrap_documents(documents, host), passed.distinct(), ["row_key"])
    with_lines = with_columns_once(joined, {"lines": split("document.text", "\n")})
    return unwrap_documents(
        with_lines, _remove_lines(col("lines"), col("removed_lines"))
    )
