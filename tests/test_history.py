"""Tests for SCD Type 2 history on synthetic changes: output rows and shuffled columns."""

import re
from itertools import count

import pytest

from millrace.operators.history import compute_scd2_changes
from millrace.schemas import MESSAGE_POSITION_SCHEMA
from millrace.sinks.keyed import KeyedTable
from millrace.streaming.changes import HISTORY_COLUMNS, start_version_history
from tests.support import (
    ParquetTestSource,
    change,
    make_df,
    make_message,
    collect_sorted,
    timestamp_at,
)

ROW_SCHEMA = "id bigint, name string"
HISTORY_SCHEMA = f"{ROW_SCHEMA}, {HISTORY_COLUMNS}"


@pytest.fixture
def deliver(spark, run, tmp_path):
    """Return a function that runs the job on new messages and returns the full history.

    Message timestamps are one second apart.
    """
    source = ParquetTestSource(spark, tmp_path)
    offsets = count()
    history = KeyedTable(spark, run.path("out"), HISTORY_SCHEMA, ["id", "version_no"])

    def run_batch(*values):
        source.deliver([make_message(next(offsets), value) for value in values])
        start_version_history(source.topic(), history, run).awaitTermination()
        return collect_sorted(
            history.read(), "id", "version_no", "name", "valid_from", "valid_to"
        )

    return run_batch


def test_null_values_create_version_but_null_keys_and_duplicates_do_not(deliver):
    null_name = change("c", after=(1, None))
    null_key = change("c", after=(None, "a"))
    initial_history = deliver(
        null_name, null_name, null_key, None, {}, change("d", (2, "absent"))
    )
    assert initial_history == [(1, 1, None, timestamp_at(0), None)]
    assert deliver(
        null_name, change("d", (1,)), change("d", (1,)), change("c", after=(1, ""))
    ) == [
        (1, 1, None, timestamp_at(0), timestamp_at(7)),
        (1, 2, "", timestamp_at(9), None),
    ]


def test_version_numbering_does_not_shuffle_before_images(spark, capsys):
    schema = f"id bigint, {MESSAGE_POSITION_SCHEMA}, before struct<{ROW_SCHEMA}>, after struct<{ROW_SCHEMA}>"
    transitions = make_df(
        spark, [(1, 0, 0, timestamp_at(0), (1, "a"), (1, "b"))], schema
    )
    compute_scd2_changes(
        transitions, make_df(spark, [], HISTORY_SCHEMA), ["id"]
    ).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        "before#" in columns for columns in shuffle_inputs
    )


def test_counting_latest_versions_uses_only_key_columns(spark, deliver, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_count = dataframe_cls.count

    def capture_plan_and_count(df):
        plans.append(
            df.groupBy().count()._jdf.queryExecution().optimizedPlan().toString()
        )
        return original_count(df)

    monkeypatch.setattr(dataframe_cls, "count", capture_plan_and_count)
    assert deliver(change("c", after=(1, "a"))) == [(1, 1, "a", timestamp_at(0), None)]
    assert plans and not any("max(struct(version_no" in plan for plan in plans)
