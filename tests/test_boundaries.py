"""Boundary-condition tests for plans, using small synthetic inputs and hand-written results."""

import pyarrow.parquet as pq
import pytest

from millrace.plans import behavior, changes, replicas, sales, topics, traffic
from millrace.schemas import MESSAGE_SCHEMA
from millrace.sources.dataset import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    change,
    make_message,
    collect_sorted,
    timestamp_at,
)

HALF_HOUR, HOUR, TICK = 1800, 3600, 0.001
MEMBERS_SOURCE = {"db": "shop", "table": "members"}


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that writes the given tables to Parquet and runs a plan on them."""

    def run_plan(plan, **tables):
        for name, rows in tables.items():
            table = make_arrow_table(rows, TABLE_SCHEMAS.get(name, MESSAGE_SCHEMA))
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return plan(spark, str(tmp_path))

    return run_plan


def make_behavior_log(*events):
    """Build a behavior log from tuples of user, behavior, time and optionally item."""
    return [
        (user, item[0] if item else 1, 1, action, timestamp_at(at), timestamp_at(0))
        for user, action, at, *item in events
    ]


def topic(*timed_values):
    return [
        make_message(offset, value, at)
        for offset, (at, value) in enumerate(timed_values)
    ]


def test_funnel_allows_equal_timestamps_but_not_out_of_order_steps(result):
    events = make_behavior_log(
        *[(1, "view", 5), (1, "cart", 5), (1, "buy", 5)],
        *[(2, "view", 5), (2, "cart", 5 - TICK), (2, "buy", 9)],
        *[(3, "view", 5), (3, "cart", 2 * HOUR), (3, "buy", 2 * HOUR - TICK)],
        *[(4, "cart", 5), (4, "buy", 6)],
    )
    assert collect_sorted(result(behavior.behavior_funnel, behavior_log=events)) == [
        (1, 3, 2, 1)
    ]


def test_cart_is_abandoned_without_purchase_within_30_minutes(result):
    events = make_behavior_log(
        *[(1, "cart", 7), (1, "buy", 7 + HALF_HOUR)],
        *[(2, "cart", 7), (2, "buy", 7 + HALF_HOUR + TICK)],
        *[(3, "cart", 7), (3, "buy", 7), (4, "cart", 7), (4, "buy", 7 - TICK)],
        *[(5, "cart", HALF_HOUR), (6, "cart", HALF_HOUR - TICK), (9, "view", HOUR)],
    )
    alerts = result(behavior.abandoned_carts, behavior_log=events)
    expired_at = timestamp_at(7 + HALF_HOUR)
    expected_rows = [(2, expired_at), (4, expired_at), (6, timestamp_at(HOUR - TICK))]
    assert collect_sorted(alerts, "user_id", "expired_at") == expected_rows


def test_attribution_counts_views_within_30_minutes_before_purchase(result):
    buy_time = HOUR + 7
    view_times = [
        buy_time - HALF_HOUR - TICK,
        buy_time - HALF_HOUR,
        buy_time,
        buy_time,
        buy_time + TICK,
    ]
    events = make_behavior_log(
        *((1, "view", at) for at in view_times),
        (1, "buy", buy_time),
        (2, "buy", buy_time),
    )
    assert collect_sorted(
        result(behavior.buy_view_attribution, behavior_log=events)
    ) == [
        (1, 1, timestamp_at(buy_time), 2, timestamp_at(buy_time)),
        (2, 1, timestamp_at(buy_time), 0, None),
    ]


def test_trending_window_includes_start_and_excludes_end(result):
    events = make_behavior_log(
        *[(1, "view", 0, 9), (1, "view", HOUR - TICK, 9), (None, "view", 9, 9)],
        *[(2, "view", HOUR, 9), *((1, "view", 1, item) for item in range(1, 7))],
    )
    ranks = result(behavior.trending_items, behavior_log=events)
    first_hour = [
        row[2:]
        for row in collect_sorted(ranks)
        if row[:2] == (timestamp_at(0), timestamp_at(HOUR))
    ]
    assert first_hour == [
        (1, 9, 3, 1),
        (2, 1, 1, 1),
        (3, 2, 1, 1),
        (4, 3, 1, 1),
        (5, 4, 1, 1),
    ]
    assert ranks.count() == 6 * 5 + 6


def test_spike_must_exceed_three_times_trailing_30_minute_average(result):
    counts_by_minute = {0: 5, 29: 5, 30: 1, 61: 10, 91: 2, 121: 8, 122: 1}
    records = topic(
        *((60 * minute, {}) for minute, n in counts_by_minute.items() for _ in range(n))
    )
    alerts = result(traffic.traffic_spikes, activity_topic=records)
    expected_rows = [
        (timestamp_at(60 * m), n / 30)
        for m, n in [(61, 0), (91, 10), (121, 2), (122, 8)]
    ]
    assert collect_sorted(alerts, "window_start", "baseline") == expected_rows


def test_spike_detection_starts_after_30_minute_warmup(result):
    records = topic((59, {}), (HALF_HOUR, {}))
    alerts = result(traffic.traffic_spikes, activity_topic=records)
    assert collect_sorted(alerts, "window_start") == [(timestamp_at(HALF_HOUR),)]


def test_dedup_drops_retries_within_one_hour_of_previous_occurrence(result):
    times = [7, 7 + HOUR, 7 + 2 * HOUR, 7 + 3 * HOUR + TICK]
    records = topic(*((at, {"id": 1}) for at in times), (4 * HOUR, {}), (4 * HOUR, {}))
    deduplicated = result(traffic.activity_dedup_stream, activity_topic=records)
    assert collect_sorted(deduplicated, "msg_offset") == [(0,), (3,), (4,), (5,)]


def test_history_keeps_zero_duration_versions_and_ignores_noop_updates(result):
    events = topic(
        (1, change("c", after=(1, "a"))),
        (1, change("u", (1, "a"), (1, "b"))),
        (2, change("u", (1, "b"), (1, "b"))),
        (3, change("d", (1, "b"))),
        (3, change("c", after=(1, "b"))),
    )
    history = result(changes.cdc_version_history, cdc_topic=events)
    assert collect_sorted(history, "version_no", "name", "valid_from", "valid_to") == [
        (1, "a", timestamp_at(1), timestamp_at(1)),
        (2, "b", timestamp_at(1), timestamp_at(3)),
        (3, "b", timestamp_at(3), None),
    ]


def test_detects_each_chain_break_type(result):
    events = topic(
        (0, change("c", after=(1, "a"))),
        (0, change("c", after=(1, "a"), source=MEMBERS_SOURCE)),
        (0, change("c", after=(1, None))),
        (20, change("u", (1, None), (1, "b"))),
        (20, change("d", (1, "B"))),
        (50, change("u", (1, "b"), (1, "c"))),
    )
    breaks = result(changes.cdc_chain_breaks, cdc_topic=events)
    assert collect_sorted(breaks, "msg_offset", "row_kind", "finding") == [
        (2, "+I", "already_present"),
        (4, "-D", "before_mismatch"),
        (5, "-U", "not_present"),
    ]


def test_merge_outcomes_count_each_id_once_per_hour(result):
    events = topic(
        *((HOUR - TICK, change("c", after=(key, "a"))) for key in (1, 2, 3)),
        *[(HOUR, change("u", (1,), (1, "b"))), (HOUR, change("u", (2,), (5, "a")))],
        *[(HOUR, change("d", (3,))), (HOUR, change("c", after=(3, "a")))],
        *[(HOUR, change("c", after=(4, "a"))), (2 * HOUR - TICK, change("d", (4,)))],
    )
    assert collect_sorted(result(changes.cdc_merge_outcomes, cdc_topic=events)) == [
        (timestamp_at(0), 3, 0, 0, 0, 0, 3),
        (timestamp_at(HOUR), 1, 1, 1, 1, 1, 3),
    ]


def test_consumer_lag_counts_messages_at_or_after_latest_committed_offset(result):
    messages = [make_message(offset, None) for offset in (3, 5, 70_000)]
    messages += [make_message(1, None, partition=1), make_message(1, None, partition=2)]
    committed_offsets = [(0, 70_001, 1), (0, 3, 2), (0, 5, 2), (1, 2, 2)]
    commits = [
        ("g", "cdc_topic", partition, offset, timestamp_at(at))
        for partition, offset, at in committed_offsets
    ]
    tables = {
        "cdc_topic": messages,
        "activity_topic": [],
        "user_topic": [],
        "group_offsets": commits,
    }
    assert [
        row[2:] for row in collect_sorted(result(topics.consumer_group_lag, **tables))
    ] == [
        (0, 5, 2, timestamp_at(5)),
        (1, 2, 0, None),
        (2, None, 1, timestamp_at(1)),
    ]


def test_stale_rollback_requires_older_commit_from_same_source(result):
    events = topic(
        *(
            (0, change("c", after=(key, "new"), ts_ms=9, source=MEMBERS_SOURCE))
            for key in (1, 2, 3)
        ),
        (1, change("c", after=(1, "old"), ts_ms=4, source=MEMBERS_SOURCE)),
        (
            1,
            change(
                "c",
                after=(2, "old"),
                ts_ms=4,
                source={"db": "office", "table": "staff"},
            ),
        ),
        (1, change("c", after=(3, "tie"), ts_ms=9, source=MEMBERS_SOURCE)),
    )
    assert collect_sorted(result(changes.cdc_stale_rollbacks, cdc_topic=events)) == [
        (1, "overwritten", 5)
    ]


def test_late_arriving_change_is_neither_applied_nor_reported(result):
    events = [
        make_message(5, change("d", (1,)), at=9),
        make_message(1, "junk", at=1, partition=1),
        make_message(7, change("c", after=(1, "overtaken")), at=2, partition=1),
        make_message(8, change("c", after=(2, "a")), at=3, partition=1),
        make_message(9, change("c", after=(2, "a")), at=3, partition=1),
    ]
    journal = result(replicas.cdc_backlog_catch_up, cdc_topic=events)
    expected_rows = [(1, 1, False, None), (3, 2, True, "a"), (4, 2, True, "a")]
    assert collect_sorted(journal, "batch_no", "id", "is_live", "name") == expected_rows


def sale(table, position, row, txn_id=None, total_order=None, op="c"):
    source = {"table": table, "pos": position}
    transaction = {"id": txn_id, "total_order": total_order}
    return change(op, row, row, source=source, transaction=transaction)


def end(txn_id, count):
    return {"status": "END", "id": txn_id, "event_count": count}


SALES_MESSAGES = topic(
    (0, end("late", 2)),
    (1, sale("orders", 10, {"id": 1, "status": "open"}, "late", 1)),
    (2, sale("orders", 20, {"id": 1}, op="d")),
    (
        3,
        sale(
            "order_lines",
            11,
            {"id": 1, "order_id": 2, "status": "undeclared"},
            "late",
            2,
        ),
    ),
    (4, sale("order_lines", 12, {"id": 2, "order_id": 1}, "late", 3)),
    *[(5, {"status": "BEGIN", "id": "gap"}), (5, end("gap", 3)), (6, end("gap", 1))],
    *(
        (7, sale("orders", 30, {"id": 2, "member_id": 8}, "gap", total_order))
        for total_order in (1, 3, 3)
    ),
    *[(8, end("empty", 0)), (9, end("open", -1)), (9, sale("orders", None, {"id": 3}))],
)


def test_transaction_audit_reports_each_outcome(result):
    assert collect_sorted(
        result(sales.cdc_transaction_audit, txn_topic=SALES_MESSAGES)
    ) == [
        ("empty", "complete", False, 0, 0, None, timestamp_at(8), timestamp_at(8)),
        ("gap", "missing_changes", True, 3, 2, 2, timestamp_at(5), None),
        ("late", "complete", False, 2, 2, None, timestamp_at(0), timestamp_at(3)),
        ("open", "no_end", False, None, 0, None, timestamp_at(9), None),
    ]


def test_late_transaction_preserves_newer_changes_and_incomplete_one_is_skipped(result):
    replica = result(sales.cdc_transactional_replica, txn_topic=SALES_MESSAGES)
    assert collect_sorted(
        replica, "source_table", "id", "status", "txn_id", "completed_at"
    ) == [
        ("order_lines", 1, None, "late", timestamp_at(3)),
        ("orders", 3, None, None, timestamp_at(9)),
    ]


def test_wide_table_inner_joins_live_orders_and_left_joins_members(result):
    staff_events = topic(
        (0, change("c", after=(8, "no member"), source={"table": "staff"}))
    )
    wide_df = result(
        sales.cdc_joined_wide_table, txn_topic=SALES_MESSAGES, cdc_topic=staff_events
    )
    assert collect_sorted(wide_df) == [
        (1, 2, None, None, None, 8, None, False, None, None)
    ]
