"""Tests for plans whose output includes wall-clock timestamps or approximate aggregates.

Deterministic columns must match exactly, and estimates must stay within their error bounds.
"""

from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, length

from millrace.functions.sketches import estimate_distinct_count, build_distinct_sketch
from millrace.functions.times import at
from millrace.plans import changes, traffic
from millrace.schemas import MESSAGE_SCHEMA
from tests.support import assert_same_rows


def recent_timestamp():
    return at(datetime.now(UTC).replace(tzinfo=None) - timedelta(seconds=1))


def assert_estimates_within_tolerance(actual_df, reference):
    """Assert that approximate distinct counts are within 5% or 2 of the reference values.

    Each row holds two key columns and a count, which must match exactly, then the distinct count.
    """
    actual_counts = {tuple(row[:3]): row[3] for row in actual_df.collect()}
    expected_counts = {tuple(row[:3]): row[3] for row in reference.fetchall()}
    assert actual_counts == pytest.approx(expected_counts, rel=0.05, abs=2)


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (traffic.minute_traffic_to_json, "traffic/minute_traffic"),
        (traffic.minute_traffic_json_redeploy, "traffic/minute_traffic_of_two_runs"),
    ],
)
def test_stored_traffic_matches_reference_and_has_audit_timestamp(
    spark, data_dir, expected, plan, statement
):
    start_time = recent_timestamp()
    audited_df = plan(spark, data_dir).filter(col("created_at") >= start_time)
    assert_same_rows(audited_df.drop("created_at"), expected(statement, data_dir))


def test_approximate_minute_traffic_is_within_tolerance(
    spark, larger_data_dir, expected
):
    reference = expected("traffic/minute_traffic", larger_data_dir)
    assert_estimates_within_tolerance(
        traffic.minute_traffic_approx(spark, larger_data_dir), reference
    )


def test_merged_user_sketches_are_within_tolerance(spark, larger_data_dir, expected):
    reference = expected("traffic/rollup_levels", larger_data_dir)
    assert_estimates_within_tolerance(
        traffic.unique_user_summaries(spark, larger_data_dir), reference
    )


@pytest.mark.parametrize(
    ("value", "distinct"), [("NULL", 0), ("''", 1), ("string(id % 500000)", 500_000)]
)
def test_sketch_has_bounded_size_and_counts_distinct_non_null_values(
    spark, value, distinct
):
    df = spark.range(1_000_000).select(expr(value).cast("string").alias("value"))
    sketch = build_distinct_sketch("value")
    estimate, size_bytes = df.agg(
        estimate_distinct_count(sketch), length(sketch)
    ).first()
    assert estimate == pytest.approx(distinct, rel=0.03)
    assert size_bytes < 17_000


def test_lag_percentiles_are_within_rank_error_bound(
    spark, larger_data_dir, odd_dir, expected
):
    for input_dir in (larger_data_dir, odd_dir):
        lags_by_group = {
            row[:2]: row[2]
            for row in expected("changes/commit_lags", input_dir).fetchall()
        }
        for row in changes.cdc_lag_percentiles(spark, input_dir).collect():
            lags = lags_by_group.pop((row.source_db, row.hour_start))
            assert (row.changes, row.max_lag_ms) == (len(lags), lags[-1])
            for quantile, estimate in (
                (0.5, row.p50_ms),
                (0.95, row.p95_ms),
                (0.99, row.p99_ms),
            ):
                ranks = [rank for rank, lag in enumerate(lags, 1) if lag == estimate]
                assert (
                    min(abs(rank - quantile * len(lags)) for rank in ranks)
                    <= 0.005 * len(lags) + 1
                )
        assert not lags_by_group
