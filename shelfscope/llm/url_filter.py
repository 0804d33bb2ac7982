"""URL allowlist and blocklist filtering, implemented as a sort-merge range join.

Reversing a host's labels turns domain matching into prefix matching, the same as for paths. Keys
that share a prefix form an interval in sort order, and any two such intervals are either nested
or disjoint. A single sweep over the sorted keys, with a stack of open intervals, therefore finds
the matching rules for every URL. The first sweep matches hosts and the second matches paths
within each matched domain. Neither side is broadcast or collected.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    substring,
    when,
)

from shelfscope.llm.documents import ascii_lower
from shelfscope.scaling.groups import fits_broadcast, find_hot_keys_by_sampling, lookup
from shelfscope.scaling.running import (
    max_preceding,
    sum_preceding,
    with_running_aggregates,
)
from shelfscope.sources.scratch import Stage, materialize_to_scratch, work_tables

VERDICTS = ("allow", "block")

# The highest code point, a Unicode noncharacter. Used as the upper bound of a prefix interval.
_MAX_UNICODE_CHAR = "\U0010ffff"
_SAMPLES_PER_RANGE = 16
_RANGE_BOUND_LENGTH = 512


def host_and_path(url: Column) -> list[Column]:
    """Extract a URL's lowercased ``host`` and its ``path``; both are empty without a ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def bare_url(url: Column) -> Column:
    """Strip the user info, port and trailing host dots from a URL, and default its path to ``/``.

    These variations all refer to the same site, so they must not let a URL bypass a rule.
    """
    authority = r"(?:[^/?#]*@)?+(\[[^/?#\]]*+\]|(?:\.*+[^/?#:.]++)*+)[^/?#]*+/?"
    return regexp_replace(url, rf"(?s)\A(.*?://){authority}", "$1$2/")


def _host_key(host: Column) -> Column:
    """``com.example.www.`` for ``www.example.com``. The last dot keeps ``example2.com`` apart."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(domain: Column, path: Column) -> Column:
    return concat(domain, lit("#"), path)


def _range_partition_id(keys: DataFrame) -> Column:
    """Return the range partition ID of ``key``, sampling bounds for roughly even partitions."""
    num_partitions = 2 * int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = num_partitions * _SAMPLES_PER_RANGE
    sample = keys.sample(fraction=sample_size / max(keys.count(), sample_size), seed=0)
    sampled_rows = sample.select(substring("key", 1, _RANGE_BOUND_LENGTH)).take(
        2 * sample_size
    )
    bounds = sorted(row[0] for row in sampled_rows)[::_SAMPLES_PER_RANGE] or [""]
    bounds_col = from_json(lit(json.dumps(bounds)), "array<string>")

    def bisect(index: Column, step: Column) -> Column:
        return when(
            get(bounds_col, index + step) <= col("key"), index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return aggregate(lit(steps), lit(0), bisect)


def _with_depth(intervals: DataFrame, partition_id: Column) -> DataFrame:
    """Add each interval's nesting ``depth``: the number of intervals open at its start."""
    starts = intervals.select("key", "value", lit(1).alias("change"))
    ends = intervals.select(concat("key", lit(_MAX_UNICODE_CHAR)), "value", lit(-1))
    depth = sum_preceding(col("change"))
    events = with_running_aggregates(
        starts.union(ends), [], ["key", "change"], partition_id, depth=depth
    )
    return events.filter(col("change") == 1).drop("change")


def _sweep_join(points: DataFrame, intervals: DataFrame, stage: Stage) -> DataFrame:
    """Join each point to every interval that contains it, adding the interval's ``value``.

    An interval contains a point if its ``key``, which must be unique, is a prefix of the point's.
    Each stack level tracks the latest interval opened at that depth, and each point filters out
    those that have already ended. Tasks sweep key ranges, each starting from the stack state at
    the end of the preceding ranges.
    """
    points = stage(points)
    partition_id = _range_partition_id(
        points.select("key").union(intervals.select("key"))
    )
    nested_intervals = stage(_with_depth(intervals, partition_id))
    max_depth = nested_intervals.agg(F.max("depth")).first()[0] or 0
    levels = {
        f"level_{depth}": max_preceding(
            when(col("depth") == depth, struct("key", "value"))
        )
        for depth in range(max_depth + 1)
    }
    events = points.unionByName(nested_intervals, allowMissingColumns=True)
    events = events.withColumn("is_point", col("depth").isNull())
    point_events = with_running_aggregates(
        events, [], ["key", "is_point"], partition_id, **levels
    ).filter("is_point")
    stack = F.filter(
        array(*levels), lambda interval: col("key").startswith(interval["key"])
    )
    return point_events.select(
        *points.drop("key").columns, explode(stack["value"]).alias("value")
    )


def _salted_merge_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a salted sort-merge join.

    URLs compress so well that Spark would broadcast large tables without the merge hint.
    """
    return lookup(
        df, lookup_df.hint("merge"), keys, how, find_hot_keys_by_sampling(df, keys)
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep the highest-priority rule (the maximum ``value``) for each host and path."""
    complete_rules = rules.dropna(subset=["host", "verdict"])
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    verdict = when(col("verdict").isin(*VERDICTS), col("verdict")).otherwise(
        raise_error(concat(lit("A URL rule must allow or block, not "), "verdict"))
    )
    rule = concat(host, path)
    value = struct(
        length(rule).alias("length"), verdict.alias("verdict"), rule.alias("rule")
    )
    grouped = complete_rules.groupBy(
        _host_key(host).alias("domain"), path.alias("path")
    )
    return grouped.agg(F.max(value).alias("value"))


def _find_best_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority rule as ``winner`` for each matched ``host`` and ``path``."""
    with work_tables(parsed_urls.sparkSession) as stage:
        unique_rules = stage(_deduplicate_rules(rules))
        unique_urls = stage(parsed_urls.select("host", "path").distinct())
        hosts = (
            unique_urls.select("host")
            .distinct()
            .withColumn("key", _host_key(col("host")))
        )
        rule_domains = unique_rules.select(
            col("domain").alias("key"), col("domain").alias("value")
        )
        domains = _sweep_join(hosts, rule_domains.distinct(), stage).withColumnRenamed(
            "value", "domain"
        )

        key = _path_key(col("domain"), col("path")).alias("key")
        probes = _salted_merge_join(unique_urls, domains, ["host"], "inner").select(
            "host", "path", key
        )
        matches = _sweep_join(probes, unique_rules.select(key, "value"), stage)
        return materialize_to_scratch(
            matches.groupBy("host", "path").agg(F.max("value").alias("winner"))
        )


def _validate_default_verdict(default: str) -> None:
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest rule (host plus path) takes priority. Ties go to block rules, then to the last rule in
    alphabetical order. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Every row of ``pages`` produces one output row, including duplicates and rows with a null ID.
    A null or malformed URL has an empty host and path. Ports and user names are treated as part
    of the host unless the URLs have been normalised with ``bare_url``.

    Args:
        pages: ``page_id`` and ``url``; other columns are ignored.
        rules: any number of rows with ``host``, ``path`` and ``verdict``. A null path matches all
            paths. Rules with a null host or verdict are ignored; an unknown verdict is an error.
        default: the verdict to use when no rule matches.
    """
    _validate_default_verdict(default)
    parsed_urls = pages.select("page_id", *host_and_path(col("url")))
    return _salted_merge_join(
        parsed_urls, _find_best_rules(parsed_urls, rules), ["host", "path"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Keep the rows whose ``bare_url`` is allowed by ``evaluate_urls``, preserving all columns.

    Only ``url`` is required. Pages are not shuffled if the URLs whose verdict differs from
    ``default`` are few enough to broadcast.
    """
    _validate_default_verdict(default)
    parsed_urls = pages.select(
        struct("*").alias("page"), *host_and_path(bare_url(col("url")))
    )
    join_keys = ["host", "path"]
    how = "left_anti" if default == "allow" else "left_semi"
    overrides = (
        _find_best_rules(parsed_urls, rules)
        .filter(col("winner.verdict") != default)
        .select(*join_keys)
    )
    if fits_broadcast(overrides):
        return parsed_urls.join(broadcast(overrides), join_keys, how).select("page.*")
    return _salted_merge_join(parsed_urls, overrides, join_keys, how).select("page.*")
