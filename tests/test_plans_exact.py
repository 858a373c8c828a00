"""Tests that each deterministic plan returns exactly the rows of its reference SQL query."""

import pyarrow.parquet as pq
import pytest

from millrace.plans import behavior, changes, topics
from millrace.schemas import MESSAGE_SCHEMA
from tests.odd_tables import generate_edge_case_tables
from tests.support import make_arrow_table, assert_same_rows


def parametrize_plans(plans):
    names = [plan.__name__ for plan, _ in plans]
    return pytest.mark.parametrize(("plan", "statement"), plans, ids=names)


def test_envelope_round_trip_preserves_all_row_images(
    spark, odd_dir, expected, tmp_path
):
    rows = generate_edge_case_tables()["cdc_topic"]
    wrapped_rows = [
        (*row[:4], row[4] and b'{"schema":{},"payload":%s}' % row[4]) for row in rows
    ]
    plain_rows = [(-offset, *rest) for offset, *rest in rows]
    pq.write_table(
        make_arrow_table(wrapped_rows + plain_rows, MESSAGE_SCHEMA),
        tmp_path / "cdc_topic.parquet",
    )
    unwrapped_df = changes.cdc_unwrapped_changes(spark, str(tmp_path))
    assert_same_rows(unwrapped_df, expected("changes/changelog", odd_dir))
