"""Test the wide table's output on synthetic CDC events, and that batches are not reprocessed."""

from itertools import count

import pytest

from millrace.sinks.keyed import KeyedTable
from millrace.streaming.wide_table import WIDE_KEY, WIDE_LINES_SCHEMA, start_wide_lines
from tests.support import ParquetTestSource, change, make_message, collect_sorted


def write(table, op="c", **row):
    return change(op, row, row, source={"table": table})


@pytest.fixture
def wide(spark, run):
    return KeyedTable(spark, run.path("out"), WIDE_LINES_SCHEMA, WIDE_KEY)


@pytest.fixture
def deliver(spark, run, wide, tmp_path_factory):
    """Return a helper that appends to both topics, runs the job and returns the finished query."""
    sources = [
        ParquetTestSource(spark, tmp_path_factory.mktemp(name))
        for name in ("sales", "accounts")
    ]
    offsets = count()

    def run_batch(sales, accounts):
        for source, payloads in zip(sources, (sales, accounts)):
            source.deliver(
                [make_message(next(offsets), payload) for payload in payloads]
            )
        query = start_wide_lines(*(source.topic() for source in sources), wide, run)
        query.awaitTermination()
        return query

    return run_batch


def test_state_store_is_updated_once_per_batch(deliver, wide):
    for name in ("a", "b"):
        sales = [
            write("orders", id=1, member_id=1),
            write("order_lines", id=1, order_id=1),
        ]
        query = deliver(sales, [write("members", id=1, name=name)])
        assert collect_sorted(wide.read(), "line_id", "member_name") == [(1, name)]
        assert (
            sum(
                progress.stateOperators[0].numRowsUpdated
                for progress in query.recentProgress
            )
            == 3
        )


def test_null_join_keys_never_match_and_duplicates_are_ignored(deliver, wide):
    def collect_lines():
        return collect_sorted(
            wide.read(), "line_id", "order_id", "member_id", "member_found"
        )

    orders = [
        write("orders", id=n, member_id=member_id)
        for n, member_id in [(1, 1), (2, None), (None, 1)]
    ]
    line_order_ids = [(1, 1), (2, 2), (3, None), (4, 3), (None, 1)]
    sales = [
        *orders,
        *(
            write("order_lines", id=n, order_id=order_id)
            for n, order_id in line_order_ids
        ),
        None,
        {},
    ]
    deliver(
        sales * 2,
        [write("members", id=1), write("members", id=None), write(None, id=2)] * 2,
    )
    assert collect_lines() == [(1, 1, 1, True), (2, 2, None, False)]

    deliver([], [None])
    assert collect_lines() == [(1, 1, 1, True), (2, 2, None, False)]

    sales = [write("orders", id=3, member_id=2), write("orders", "d", id=2)]
    deliver(sales, [write("members", "d", id=1)])
    assert collect_lines() == [(1, 1, 1, False), (4, 3, 2, False)]


def test_affected_line_lookup_does_not_reread_current_batch(deliver, monkeypatch):
    original_look_up = KeyedTable.look_up
    ids_by_table = {}

    def spy_look_up(table, rows):
        stored_df = original_look_up(table, rows)
        ids_by_table[table.path.rpartition("/")[2]] = collect_sorted(stored_df, "id")
        return stored_df

    monkeypatch.setattr(KeyedTable, "look_up", spy_look_up)
    for n, previous_ids in [(1, []), (2, [(1,)])]:
        sales = [
            write("orders", id=n, member_id=1),
            write("order_lines", id=n, order_id=n),
        ]
        deliver(sales, [write("members", id=1)])
        assert (
            ids_by_table["orders_by_member"]
            == ids_by_table["lines_by_order"]
            == previous_ids
        )


def test_foreign_key_change_applies_when_old_parent_changes_in_same_batch(
    deliver, wide
):
    orders = [write("orders", id=n, member_id=1) for n in (1, 2)]
    lines = [
        write("order_lines", id=n, order_id=order_id)
        for n, order_id in [(1, 1), (2, 1), (3, 1), (4, 2)]
    ]
    deliver([*orders, *lines], [write("members", id=n, name="old") for n in (1, 2)])

    foreign_key_updates = [
        write("orders", id=2, member_id=2),
        write("order_lines", id=2, order_id=2),
    ]
    deliver(
        [*foreign_key_updates, write("order_lines", "d", id=3)],
        [write("members", id=1, name="new")],
    )
    expected_rows = [(1, 1, 1, "new"), (2, 2, 2, "old"), (4, 2, 2, "old")]
    assert (
        collect_sorted(wide.read(), "line_id", "order_id", "member_id", "member_name")
        == expected_rows
    )
