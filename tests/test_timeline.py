"""Test the time-sliced, salted and iterative operators against pure Python references."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc_nulls_first,
    floor,
    lit,
    spark_partition_id,
    when,
)

from millrace.operators.graph import resolve_chains, connected_components
from millrace.operators.groups import with_group_aggregate
from millrace.operators.timeline import Timeline
from millrace.session import scoped_settings
from tests.support import make_df, collect_sorted

SCHEMA = "n bigint, key bigint, time bigint, value bigint"

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)
keys = st.sampled_from([1, 1, 1, 2, 3])
values = st.none() | st.integers(0, 9)
rows_without_ids = st.lists(
    st.tuples(keys, st.integers(-20, 20), values), min_size=30, max_size=90
)
tables = rows_without_ids.map(lambda rows: [(n, *row) for n, row in enumerate(rows)])


def make_timeline():
    return Timeline(["key"], ["time", "n"], floor(col("time") / 4))


def values_up_to(rows, key, time, n):
    sorted_rows = sorted((t, row_id, value) for row_id, k, t, value in rows if k == key)
    return [value for t, row_id, value in sorted_rows if (t, row_id) <= (time, n)]


@few_examples
@given(rows=tables)
def test_previous_value(spark, rows):
    result_df = make_timeline().with_previous(
        make_df(spark, rows, SCHEMA), "value", "previous"
    )
    expected_rows = [
        (n, [None, *values_up_to(rows, key, time, n)][-2]) for n, key, time, _ in rows
    ]
    assert collect_sorted(result_df, "n", "previous") == expected_rows


@few_examples
@given(rows=tables)
def test_running_total(spark, rows):
    value = coalesce("value", lit(0))
    result_df = make_timeline().with_running_total(
        make_df(spark, rows, SCHEMA), value, "total"
    )
    expected_rows = [
        (n, sum(filter(None, values_up_to(rows, key, time, n))))
        for n, key, time, _ in rows
    ]
    assert collect_sorted(result_df, "n", "total") == expected_rows


@few_examples
@given(rows=tables)
def test_max_over_preceding_rows(spark, rows):
    def get_preceding_values(key, time, n):
        return [
            value
            for value in values_up_to(rows, key, time, n)[:-1]
            if value is not None
        ]

    result_df = make_timeline().with_earlier_maximum(
        make_df(spark, rows, SCHEMA), col("value"), "top"
    )
    expected_rows = [
        (n, max(get_preceding_values(key, time, n), default=None))
        for n, key, time, _ in rows
    ]
    assert collect_sorted(result_df, "n", "top") == expected_rows


def make_partitioned_timeline(descending=False):
    slice_col = floor(col("time") / 8)
    subslice_col = floor(col("time") / 2)
    return Timeline(["key"], ["time", "n"], slice_col, descending, subslice_col)


@pytest.mark.parametrize("backwards", [False, True])
@few_examples
@given(rows=tables)
def test_partitioned_timeline_matches_native_window_functions(spark, backwards, rows):
    timeline = make_partitioned_timeline(backwards)
    value = coalesce("value", lit(0))
    df = make_df(spark, [*rows, (-1, 1, None, 5), (-2, 9, None, None)], SCHEMA)
    sort_order = desc_nulls_first if backwards else asc_nulls_first
    window = Window.partitionBy("key").orderBy(sort_order("time"), sort_order("n"))

    totals_df = df.withColumn("out", F.sum(value).over(window))
    assert collect_sorted(
        timeline.with_running_total(df, value, "out")
    ) == collect_sorted(totals_df)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    max_df = df.withColumn("out", F.max("value").over(preceding_window))
    assert collect_sorted(
        timeline.with_earlier_maximum(df, col("value"), "out")
    ) == collect_sorted(max_df)


def test_null_key_rows_are_summed_only_within_their_subslice(spark):
    df = make_df(
        spark, [(n, None, time, 1) for n, time in enumerate([0, 1, 2, 9])], SCHEMA
    )
    totals_df = make_partitioned_timeline().with_running_total(
        df, col("value"), "total"
    )
    assert collect_sorted(totals_df, "n", "total") == [(0, 1), (1, 2), (2, 1), (3, 1)]
    assert (
        make_partitioned_timeline()
        .with_running_total(df.limit(0), lit(1), "total")
        .isEmpty()
    )


def test_slices_and_subslices_share_one_aggregate(spark):
    df = spark.range(100).selectExpr("id n", "id % 3 key", "id time")
    totals_df = make_partitioned_timeline().with_running_total(df, lit(1), "total")
    plan = totals_df._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(node) for node in ("Range (", "Aggregate [", "Join ")] == [
        2,
        1,
        1,
    ]


@pytest.mark.parametrize("direction", [1, -1])
@few_examples
@given(rows=tables)
def test_as_of_join(spark, direction, rows):
    lookup = {
        (key, time): value for _, key, time, value in rows[::2] if value is not None
    }

    def get_value_as_of(key, time):
        candidates = (
            lookup.get((key, t)) for t in range(time, -21 * direction, -direction)
        )
        return next((value for value in candidates if value is not None), None)

    timeline = Timeline(
        ["key"], ["time"], floor(col("time") / 4), backwards=direction < 0
    )
    lookup_df = make_df(
        spark, [(None, *key_time, value) for key_time, value in lookup.items()], SCHEMA
    )
    result_df = timeline.as_of_join(
        make_df(spark, rows, SCHEMA).drop("value"), lookup_df, "value"
    )
    assert collect_sorted(result_df, "n", "value") == [
        (n, get_value_as_of(key, time)) for n, key, time, _ in rows
    ]


def test_as_of_join_splits_skewed_partitions(spark):
    skewed_time = when(col("id") < 100_000, 0).otherwise(col("id"))
    probe_df = spark.range(200_000).select(
        "id", lit(7).alias("key"), skewed_time.alias("time")
    )
    lookup_df = probe_df.select("key", "time", col("time").alias("value")).distinct()
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with scoped_settings(spark, skew_join_conf):
        timeline = Timeline(["key"], ["time"], floor(col("time") / 100))
        execution = timeline.as_of_join(
            probe_df, lookup_df, "value"
        )._jdf.queryExecution()
        assert execution.toRdd().count() == 200_000
    assert "skew=true" in execution.executedPlan().toString()


@pytest.mark.parametrize(
    "operate",
    [
        lambda timeline, df: timeline.with_previous(df, "n", "out"),
        lambda timeline, df: timeline.with_running_total(df, col("n"), "out"),
        lambda timeline, df: timeline.as_of_join(
            df, df.withColumn("out", col("n")), "out"
        ),
        lambda _, df: with_group_aggregate(df, "key", "n", F.min, col("n"), "out"),
    ],
    ids=["previous", "running total", "as-of join", "group aggregate"],
)
def test_hot_key_is_distributed_across_partitions(spark, unadapted, operate):
    df = spark.range(40_000).select(lit(7).alias("key"), col("id").alias("n"))
    result_df = operate(Timeline(["key"], ["n"], floor(col("n") / 100)), df)
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        count("out").alias("rows")
    )
    assert max(collect_sorted(partition_counts_df, "rows"))[0] < 10_000


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2100)),
        *((rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(60)),
        (5000, 5000),
    ]
    component_ids = {node: node for edge in edges for node in edge}
    for _ in edges:
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    result_df = connected_components(
        make_df(spark, edges * 2, "node bigint, other bigint")
    )
    assert collect_sorted(result_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_resolve_chains_returns_terminal_outcome_and_hop_count(spark):
    links = [(n, n + 1 if n < 69 else None, -n) for n in range(70)] + [
        (100, 60, 0),
        (101, None, 5),
    ]
    result_df = resolve_chains(
        make_df(spark, links, "link bigint, next bigint, outcome bigint")
    )
    expected_rows = [(n, -69, 70 - n) for n in range(70)] + [
        (100, -69, 11),
        (101, 5, 1),
    ]
    assert Counter(collect_sorted(result_df, "link", "outcome", "hops")) == Counter(
        expected_rows
    )
