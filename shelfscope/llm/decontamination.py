"""Detect benchmark contamination in training documents using a positional inverted index.

The index stores the position of every word in the corpus. For each window of a benchmark item, the
postings of its rarest terms are shifted back by the terms' offsets in the window and intersected,
leaving a few candidate start positions. Only those candidates are verified word by word.
The index is independent of the benchmark, so it can be stored once and reused across benchmarks.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfscope.llm.documents import (
    ascii_lower,
    wrap_documents,
    row_key,
    unwrap_documents,
    text_or_empty,
)
from shelfscope.scaling.groups import fits_broadcast, lookup, broadcast_or_salted_join
from shelfscope.scaling.rows import with_columns_once
from shelfscope.sources.scratch import Stage, materialize_to_scratch, work_tables

# Matches everything except ASCII punctuation, whitespace and control characters.
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]++"


@dataclass(frozen=True)
class OverlapConfig:
    """Benchmark matching settings and the contamination threshold.

    Attributes:
        window_words: number of consecutive item words that must match. A shorter item is
            treated as a single window.
        slop: maximum total number of extra words inside a match; 0 requires an exact phrase.
        min_hit_percent: minimum percentage of a document's words that matches must cover.
        probes: number of rarest terms to intersect per window. Does not affect results.
    """

    window_words: int = 13
    slop: int = 0
    min_hit_percent: int = 5
    probes: int = 2

    def __post_init__(self):
        if self.window_words < 1 or self.probes < 1 or self.slop < 0:
            raise ValueError(
                "window_words and probes must be positive, and slop not negative"
            )


DEFAULT_OVERLAP_CONFIG = OverlapConfig()


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _term_id(word: Column) -> Column:
    """Hash a word to a compact ID. Collisions only add candidates that verification rejects."""
    return F.hash(lower(word)).alias("term")


def build_index(documents: DataFrame) -> DataFrame:
    """Build an index with one posting per word: ``term``, ``document`` hash and ``position``.

    Each partition is a segment sorted by term, which avoids a shuffle and spreads the posting
    list of a common word across all segments.
    """
    words = documents.select(
        xxhash64(row_key()).alias("document"),
        _extract_words(text_or_empty()).alias("words"),
    )
    evaluated = with_columns_once(words, {name: col(name) for name in words.columns})
    exploded = evaluated.select(
        "document", posexplode("words").alias("position", "word")
    )
    return exploded.select(
        _term_id(col("word")), "document", "position"
    ).sortWithinPartitions("term")


def _windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct benchmark ``phrase`` with the ``items`` that contain it."""
    items = benchmark.select(col("item_id").cast("string"), "text")
    tokenized = with_columns_once(
        items, {"words": _extract_words(ascii_lower(text_or_empty()))}
    )
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    phrases = transform(starts, lambda start: F.slice("words", start, width))
    exploded = tokenized.filter(size("words") > 0).select(
        "item_id", explode(phrases).alias("phrase")
    )
    windows = exploded.groupBy("phrase").agg(collect_set("item_id").alias("items"))
    return windows.withColumn("window", monotonically_increasing_id())


def _select_probe_terms(
    index: DataFrame, windows: DataFrame, num_probes: int, stage: Stage
) -> DataFrame:
    """Select and rank each window's rarest terms, repeating the last if there are too few."""
    words = windows.select("window", posexplode("phrase").alias("offset", "word"))
    terms = words.select("window", "offset", _term_id(col("word")))
    postings = broadcast_or_salted_join(
        index, stage(terms.select("term").distinct()), ["term"], "left_semi"
    )
    term_counts = broadcast_or_salted_join(
        terms, stage(postings.groupBy("term").count()), ["term"], "left"
    )
    # Terms missing from the corpus have a null count, so they sort first.
    by_rarity = sort_array(collect_list(struct("count", "term", "offset")))
    rarest = array(
        *(coalesce(get("terms", n), array_max("terms")) for n in range(num_probes))
    )
    ranked = term_counts.groupBy("window").agg(by_rarity.alias("terms"))
    probes = ranked.select("window", posexplode(rarest).alias("rank", "probe"))
    return probes.select("window", "rank", "probe.term", "probe.offset")


def _find_window_starts(
    index: DataFrame, probes: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each ``document``, ``window`` and ``start`` where all the window's probes match."""
    shift = explode(lit(list(range(config.slop + 1)))).alias("shift")
    rarest = broadcast_or_salted_join(
        index, probes.filter("rank = 0"), ["term"]
    ).select("*", shift)
    start = (col("position") - col("offset") - col("shift")).alias("start")
    starts = rarest.select("document", "window", start).filter("start >= 0")
    for rank in range(1, config.probes):
        probe = probes.filter(col("rank") == rank)
        postings = broadcast_or_salted_join(
            index, probe.select("term").distinct(), ["term"], "left_semi"
        )
        expanded = broadcast_or_salted_join(starts, probe, ["window"]).select(
            "*", shift
        )
        expected = expanded.withColumn(
            "position", col("start") + col("offset") + col("shift")
        )
        matched = expected.join(postings, ["document", "position", "term"], "left_semi")
        starts = matched.select("document", "window", "start")
    return starts.distinct()


def _find_candidates(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    index: DataFrame | None,
) -> DataFrame:
    """Collect ``candidates`` (``start``, ``phrase``, ``items``) for each document that has any."""
    with work_tables(documents.sparkSession) as stage:
        index = stage(build_index(documents)) if index is None else index
        windows = stage(_windows(benchmark, config.window_words))
        probes = stage(_select_probe_terms(index, windows, config.probes, stage))
        starts = broadcast_or_salted_join(
            stage(_find_window_starts(index, probes, config)), windows, ["window"]
        )
        candidates = collect_list(struct("start", "phrase", "items")).alias(
            "candidates"
        )
        return materialize_to_scratch(
            starts.groupBy(col("document").alias("key")).agg(candidates)
        )


def _join_candidates(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    """Left join the candidates. If their keys can be broadcast, unmatched rows are not shuffled."""
    keys = candidates.select("key")
    if not fits_broadcast(keys):
        return lookup(documents, candidates, ["key"], "left")
    matched, unmatched = (
        documents.join(broadcast(keys), "key", how) for how in ("semi", "anti")
    )
    return lookup(matched, candidates, ["key"]).unionByName(
        unmatched, allowMissingColumns=True
    )


def _verify_candidate(words: Column, candidate: Column, slop: int) -> Column:
    """Return a candidate's ``start``, ``end`` and ``items``; ``end`` is null for a non-match."""
    phrase = candidate["phrase"]
    start = candidate["start"]

    def consume_word(acc: Column, word: Column) -> Column:
        expected = get(phrase, acc["found"])
        is_expected = (word == expected) | (ascii_lower(word) == expected)
        can_match = (acc["found"] > 0) | (acc["read"] == 0)
        num_found = acc["found"] + when(can_match & is_expected, 1).otherwise(0)
        num_read = acc["read"] + expected.isNotNull().cast("int")
        return struct(num_found.alias("found"), num_read.alias("read"))

    end = aggregate(
        F.slice(words, start + 1, size(phrase) + slop),
        struct(lit(0).alias("found"), lit(0).alias("read")),
        consume_word,
        lambda acc: when(acc["found"] == size(phrase), start + acc["read"]),
    )
    return struct(
        start.alias("start"), end.alias("end"), candidate["items"].alias("items")
    )


def _count_covered_words(matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reached"], match["end"])
        newly_covered = max_end - greatest(acc["reached"], match["start"])
        return struct(
            (acc["words"] + newly_covered).alias("words"), max_end.alias("reached")
        )

    initial = struct(lit(0).alias("words"), lit(0).alias("reached"))
    return aggregate(matches, initial, merge_interval)["words"].cast("long")


def _flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    index: DataFrame | None,
) -> DataFrame:
    """Return the wrapped documents with ``matches``, ``n_hit`` and ``contaminated`` columns."""
    candidates = _find_candidates(documents, benchmark, config, index)
    keyed = wrap_documents(documents).select(
        xxhash64("row_key").alias("key"), "document"
    )
    words = when(isnotnull("candidates"), _extract_words(col("document.text")))
    tokenized = with_columns_once(_join_candidates(keyed, candidates), {"words": words})
    verified = transform(
        coalesce("candidates", array()),
        lambda candidate: _verify_candidate(col("words"), candidate, config.slop),
    )
    matches = sort_array(F.filter(verified, lambda match: match["end"].isNotNull()))
    with_matches = with_columns_once(
        tokenized, {"matches": matches, "n_words": array_size("words")}
    )
    with_coverage = with_matches.withColumn(
        "n_hit", _count_covered_words(col("matches"))
    )
    meets_threshold = 100 * col("n_hit") >= config.min_hit_percent * col(
        "n_words"
    ).cast("long")
    return with_coverage.withColumn(
        "contaminated", (col("n_hit") > 0) & meets_threshold
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
    index: DataFrame | None = None,
) -> DataFrame:
    """Find all matches of benchmark windows in the full text of each document.

    Words are runs of ASCII letters, digits and any non-ASCII characters; only A-Z are lowercased.
    Null text has no words. Items without words produce no windows, and duplicate items count once.
    Items with a null ID count toward ``n_hit`` but are omitted from ``items``.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        benchmark: DataFrame of any size with ``item_id`` and ``text`` columns.
        config: matching settings and the contamination threshold.
        index: precomputed ``build_index`` output for the same documents; built if omitted.

    Returns:
        A DataFrame with ``doc_id``; ``n_words``; ``n_hit``, the number of words covered by any
        match; ``items``, the sorted IDs of the matched items as strings; ``contaminated``; and
        ``matches``, each with ``start`` and ``end`` (exclusive) word offsets and its ``items``.
    """
    flagged = _flag_contamination(
        documents.select("doc_id", "text"), benchmark, config, index
    )
    n_words = coalesce(
        "n_words", array_size(_extract_words(col("document.text"))), lit(0)
    )
    return flagged.select(
        "document.doc_id",
        n_words.cast("long").alias("n_words"),
        "n_hit",
        sort_array(array_distinct(flatten("matches.items"))).alias("items"),
        "contaminated",
        "matches",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
    index: DataFrame | None = None,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns.

    Only the benchmark's ``text`` column is read, so an instruction shared by many items costs
    no more than one that appears in a single item.
    """
    without_ids = benchmark.select(lit(None).alias("item_id"), "text")
    return unwrap_documents(
        _flag_contamination(documents, without_ids, config, index).filter(
            ~col("contaminated")
        )
    )
