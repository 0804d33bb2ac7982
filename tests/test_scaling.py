"""Tests for the skew-handling utilities against plain Python reference implementations."""

import random
import time
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, spark_partition_id

from shelfscope.scaling import quantiles, running
from shelfscope.scaling.components import connected_components
from shelfscope.scaling.groups import (
    find_hot_keys_by_sampling,
    join_in_chunks,
    keep_latest_per_key,
    find_hot_keys_from_counts,
    lookup,
    repeated_lookup,
    salted_lookup,
)
from tests.support import (
    NO_BROADCAST_NO_AQE_CONF,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    session_settings,
)


def test_keep_latest_per_key_treats_null_keys_as_equal_and_keeps_whole_rows(spark):
    df = create_df(
        spark,
        "key string, file int, line int, value string",
        [(None, 2, 1, None), (None, 1, 9, "x"), ("", 1, 2, "y")],
    )
    by_file_and_line_df = keep_latest_per_key(
        df, ["key"], ["file", "line"], copies=count("*")
    )
    assert_rows_equal(by_file_and_line_df, [(None, 2, 1, None, 2), ("", 1, 2, "y", 1)])
    by_file_df = keep_latest_per_key(
        df, ["key"], ["file"], without=["line"], top=F.max("line")
    )
    assert_rows_equal(by_file_df, [(None, 2, None, 9), ("", 1, "y", 2)])


def test_lookup_matches_null_keys(spark):
    df = create_df(spark, "key string", [(None,), ("a",), ("b",)])
    lookup_df = create_df(spark, "key string, value int", [(None, 1), ("a", 2)])
    assert_rows_equal(
        lookup(df, lookup_df, ["key"], "left"), [(None, 1), ("a", 2), ("b", None)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_lookup(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'unlisted' ELSE string(id % 100) END AS key"
    df = spark.range(60_000).selectExpr("id", key_expr)
    lookup_df = create_df(
        spark, "key string, value int", [(None, 1), (None, 2), ("5", 3), ("unused", 4)]
    )

    assert find_hot_keys_by_sampling(df, ["key"]).count() == 2
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        actual_df, expected_df = (
            join_fn(df, lookup_df, ["key"], how) for join_fn in (salted_lookup, lookup)
        )
    assert (
        actual_df.exceptAll(expected_df)
        .union(expected_df.exceptAll(actual_df))
        .isEmpty()
    )


def test_thousands_of_hot_keys_are_all_salted(spark):
    key_counts_df = spark.range(6000).selectExpr(
        "id AS key", "if(id % 2 = 0, 1e9, 5) AS size"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        hot_keys_df = find_hot_keys_from_counts(key_counts_df, ["key"], "size")
    assert hot_keys_df.filter("_salts >= 16").count() == 3000


def test_repeated_lookup_distributes_hot_key_and_shuffles_only_lookup_table(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(50_000).selectExpr("id AS key", "-id AS value")

    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF), repeated_lookup(
        df, ["key"]
    ) as join_fn:
        joined_df = join_fn(lookup_df).withColumn("task", spark_partition_id())
        actual_pdf = joined_df.toArrow().to_pandas()
        plan = get_physical_plan(joined_df)

    assert sorted(actual_pdf.id) == [
        row_id for row_id in range(60_000) if row_id % 3 == 0 or row_id < 50_000
    ]
    assert (actual_pdf.value == -actual_pdf.key).all()
    assert actual_pdf.task.value_counts().max() < 3_000
    assert plan.count("ENSURE_REQUIREMENTS") == 1


def test_join_in_chunks_yields_every_pair_once(spark):
    group_sizes = {"big": 23, "small": 2}
    rows = [
        (key, size, index) for key, size in group_sizes.items() for index in range(size)
    ]
    left_df, right_df = (
        create_df(spark, f"key string, size int, {side} int", rows) for side in "ab"
    )

    pairs_df = join_in_chunks(
        left_df, right_df, ["key"], "size", "b", chunk_rows=4
    ).select("key", "a", "b")

    assert_rows_equal(
        pairs_df, [(key, a, b) for key, size, a in rows for b in range(size)]
    )


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(2)
    extremes = [-1e300, -3.0, -1e-300, 0.0, 5e-324, 2000.0, 2000.01, 1e300]
    return {
        "hot": [round(rng.lognormvariate(8, 0.3), -1) for _ in range(3000)],
        "extreme": rng.choices(extremes, k=40),
        None: [1.0, 2.0],
        "single": [7.0],
    }


def _create_value_counts_df(spark, values_by_key):
    rows = [(key, value) for key, values in values_by_key.items() for value in values]
    return quantiles.count_values(
        create_df(spark, "key string, value double", rows), ["key"], "value"
    )


def test_quantiles_are_exact(spark, groups):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    ranked_df = quantiles.rank_values(
        _create_value_counts_df(spark, groups), ["key"], "value"
    )
    actual_df = ranked_df.groupBy("key").agg(
        *(quantiles.quantile("value", p) for p in probabilities)
    )
    assert_rows_equal(
        actual_df,
        [(key, *np.quantile(values, probabilities)) for key, values in groups.items()],
    )


def test_running_aggregates_carry_across_blocks(spark, groups):
    value_col = col("value")
    actual_df = running.with_running_aggregates(
        _create_value_counts_df(spark, groups),
        ["key"],
        ["value"],
        running.magnitude_block(value_col),
        earlier=running.sum_preceding(col("rows")),
        previous=running.max_preceding(value_col),
        following=running.min_following(value_col),
    )
    expected = []
    for key, values in groups.items():
        distinct_values = sorted(set(values))
        preceding_counts = accumulate(map(values.count, distinct_values), initial=0)
        rows = zip(
            distinct_values,
            preceding_counts,
            [None, *distinct_values],
            [*distinct_values[1:], None],
            strict=False,
        )
        expected += [(key, *row) for row in rows]
    assert_rows_equal(actual_df.drop("rows"), expected)


def test_row_numbers_for_hot_key_are_computed_in_small_blocks(spark):
    ids_df = spark.range(0, 20_000, 1, 8)
    df = ids_df.selectExpr("if(id % 2 = 0, 0, id % 50) AS key", "id * id AS line")

    numbered_rows = running.with_row_number(df, ["key"], "line", "place").collect()
    block_counts_df = (
        running.with_sampled_block(df, "line", "block").groupBy("block").count()
    )

    row_numbers_by_key = defaultdict(list)
    for row in sorted(numbered_rows):
        row_numbers_by_key[row.key].append(row.place)
    assert len(numbered_rows) == 20_000
    assert all(
        row_numbers == list(range(1, len(row_numbers) + 1))
        for row_numbers in row_numbers_by_key.values()
    )
    assert block_counts_df.agg(F.max("count")).first()[0] < 2_500


def test_row_number_planning_is_fast_with_many_shuffle_partitions(spark):
    start_time = time.monotonic()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        plan = get_physical_plan(
            running.with_row_number(spark.range(50_000), [], "id", "place")
        )
    assert len(plan) < 10_000
    assert time.monotonic() - start_time < 30


def _find_connected_components(edges) -> list[set]:
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            (component_by_node.setdefault(node, {node}) for node in (a, b)), key=len
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def test_connected_components_on_long_chain_star_and_random_graph(spark):
    rng = random.Random(4)
    chain_edges = [(node, node + 1) for node in range(3000)]
    star_edges = [(40_000, leaf) for leaf in range(30_000, 50_000)]
    random_edges = [tuple(rng.sample(range(20_000, 21_000), 2)) for _ in range(500)]
    edges = chain_edges + star_edges + random_edges + [(1, 0), (5, 5)]

    labels_df = connected_components(
        create_df(spark, "a int, b int", [*edges, (-1, -1)])
    )

    actual = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, _find_connected_components(edges))
    )
