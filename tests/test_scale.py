"""Tests for query plan and storage properties that only matter at cluster scale."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from millrace import workspace
from millrace.operators.groups import broadcast_if_small
from millrace.plans import behavior, changes, scratch, topics, traffic, users
from millrace.schemas import MESSAGE_SCHEMA
from millrace.session import scoped_settings


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (traffic.activity_json_decode, 0),
        (changes.cdc_changelog, 0),
        (changes.cdc_field_changes, 0),
        (changes.warehouse_width_check, 0),
        (users.latest_user_per_key, 1),
        (users.user_field_quality, 1),
        (changes.cdc_snapshot_as_of, 1),
        (changes.cdc_net_changes, 1),
        (changes.cdc_schema_drift, 1),
        (changes.cdc_lag_percentiles, 1),
        (traffic.minute_traffic, 2),
        (changes.cdc_chain_breaks, 3),
        (changes.cdc_key_collisions, 2),
        (traffic.traffic_rollup_levels, 3),
    ],
)
def test_plan_parses_json_once_with_expected_shuffles(
    spark, data_dir, unadapted, plan, shuffles
):
    physical_plan = get_physical_plan(plan(spark, data_dir))
    assert (physical_plan.count("from_json("), physical_plan.count("Exchange ")) == (
        1,
        shuffles,
    )


@pytest.mark.parametrize(
    "plan",
    [
        behavior.behavior_funnel,
        behavior.behavior_late_rows,
        behavior.watermark_delay_sweep,
        changes.behavior_with_member_as_of,
        changes.replica_reconcile_with_dump,
        topics.consumer_group_lag,
        topics.heavy_message_keys,
    ],
)
def test_plan_uses_only_equi_joins_and_no_python_udfs(spark, data_dir, unadapted, plan):
    assert not re.search(
        "Cartesian|NestedLoop|Python", get_physical_plan(plan(spark, data_dir))
    )


def test_time_filters_and_projections_are_pushed_down(spark, data_dir):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scan = get_physical_plan(changes.cdc_net_changes(spark, data_dir)).partition(
            "PushedFilters"
        )[2]
    assert "LessThanOrEqual(arrived_at" in scan
    assert "msg_value" in scan and "msg_key" not in scan


def test_only_small_inputs_are_broadcast(spark, unadapted):
    def is_broadcast(df):
        return "Broadcast" in get_physical_plan(
            spark.range(9).join(broadcast_if_small(df, 100), "id")
        )

    assert is_broadcast(spark.range(5))
    assert not is_broadcast(spark.range(50))
    assert not is_broadcast(spark.range(1).withColumn("text", lit("x" * 100)))


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.agg(F.sum("id")).first()[0] == 3


def test_cluster_requires_shared_dir_and_external_database(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.some.unset.folder")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.get_shared_dir(spark)
    with pytest.raises(RuntimeError, match="embedded database"):
        scratch.scratch_database(spark)


def test_job_does_not_leak_session_state(spark, data_dir):
    original_conf = spark.conf.getAll
    traffic.top_users_per_minute(spark, data_dir)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
