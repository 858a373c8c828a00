"""The relational and warehouse targets. All credentials here are made up for the tests."""

import json
import logging
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import spark_partition_id
from millrace.operators.changelog import get_latest_effects, extract_keyed_effects
from millrace.operators.decode import decode_changes
from millrace.plans import scratch
from millrace.sinks.keyed import KeyedTable
from millrace.streaming.replicas import start_replica
from tests.support import (
    ParquetTestSource,
    change,
    make_df,
    make_message,
    make_messages_df,
    collect_sorted,
)

ROW_SCHEMA = "id bigint, name string"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, removed boolean"


def test_outlier_keys_do_not_skew_read_partitions(spark):
    table = scratch.scratch_database_table(spark, "lopsided", ROW_SCHEMA)
    rows = [(key, "a") for key in (-(2**63), *range(78), 2**63 - 1)]
    table.database.insert(table.name, make_df(spark, rows, ROW_SCHEMA))
    assert collect_sorted(table.read()) == rows
    assert (
        collect_sorted(table.read().groupBy(spark_partition_id()).count(), "count")
        == [(10,)] * 8
    )


def test_failed_transaction_rolls_back(spark):
    table = scratch.scratch_database_table(spark, "atomic", ROW_SCHEMA)
    with pytest.raises(Py4JJavaError):
        table.database.execute(
            f"""INSERT INTO "{table.name}" VALUES (1, 'a')""", "nonsense"
        )
    assert table.read().isEmpty()


row_images = st.tuples(
    st.none() | st.integers(1, 5), st.none() | st.text("ab", max_size=2)
)
envelopes = st.builds(
    change, st.sampled_from("cruudx"), row_images | st.none(), row_images
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    batches=st.lists(
        st.lists(envelopes, min_size=5, max_size=20), min_size=2, max_size=3
    )
)
def test_merging_random_cdc_batches_matches_dict_model(spark, batches):
    table = scratch.scratch_database_table(spark, "random", ROW_SCHEMA)
    expected_state = {}
    for batch in batches:
        changes_df = decode_changes(make_messages_df(spark, batch), ROW_SCHEMA)
        table.merge(get_latest_effects(extract_keyed_effects(changes_df)), "batch")
        for op, before, after in map(dict.values, batch):
            if op in "ud" and before:
                expected_state.pop(before["id"], None)
            if (op in "cr" or op == "u" and before) and after["id"] is not None:
                expected_state[after["id"]] = after["name"]
    assert collect_sorted(table.read()) == sorted(expected_state.items())


def test_replay_without_checkpoint_is_applied_idempotently(spark, run, tmp_path):
    source = ParquetTestSource(spark, tmp_path)
    targets = [
        KeyedTable(spark, run.path("out"), ROW_SCHEMA),
        scratch.scratch_database_table(spark, "replayed", ROW_SCHEMA),
        scratch.scratch_warehouse_table(spark, ROW_SCHEMA),
    ]
    source.deliver(
        [make_message(key, change("c", after=(key, "old"))) for key in (1, 2, 3)]
    )
    start_replica(source.topic(), targets, run, "group").awaitTermination()
    source.deliver(
        [
            make_message(4, change("d", (1,))),
            make_message(5, change("u", (2,), (2, "new"))),
        ]
    )
    fresh_run = replace(run, folder=run.path("fresh"))
    start_replica(source.topic(), targets, fresh_run, "group").awaitTermination()
    for target in targets:
        assert collect_sorted(target.read()) == [(2, "new"), (3, "old")]
