"""Test sliding-window item rankings on synthetic views against a pure Python reference."""

import random
from collections import defaultdict

import pytest

from millrace.functions.times import HOUR, MINUTE, SECOND
from millrace.operators.behavior import most_viewed_items
from millrace.schemas import BEHAVIOR_SCHEMA
from millrace.sinks.logs import BatchLog
from millrace.streaming.behavior import TRENDING_ITEMS_SCHEMA, start_trending_items
from millrace.streaming.run import Run
from tests.support import ParquetTestSource, make_df, collect_sorted, timestamp_at

VIEWS_SCHEMA = "user_id bigint, item_id bigint, ts timestamp_ntz"
SLIDE_SECONDS = 10


def compute_expected_rankings(views, num_panes, count):
    windows = defaultdict(lambda: defaultdict(list))
    for user, item, seconds in views:
        for pane_offset in range(num_panes):
            windows[(seconds // SLIDE_SECONDS - pane_offset) * SLIDE_SECONDS][
                item
            ].append(user)
    for start, users_by_item in sorted(windows.items()):
        bounds = timestamp_at(start), timestamp_at(start + num_panes * SLIDE_SECONDS)
        top_items = sorted(
            (-len(users), item) for item, users in users_by_item.items()
        )[:count]
        for rank, (_, item) in enumerate(top_items, 1):
            yield *bounds, rank, item, len(users_by_item[item]), len(
                set(users_by_item[item]) - {None}
            )


@pytest.mark.parametrize("panes", [1, 2, 6])
def test_ranking_handles_returning_users_null_users_and_duplicate_views(spark, panes):
    rng = random.Random(panes)
    views = [
        (rng.choice([None, 1, 2, 3]), rng.randrange(5), rng.randrange(-400, 400))
        for _ in range(300)
    ]
    views += [*views[:30], (1, 1, 5000), (None, 2, 9000)]
    views_df = make_df(
        spark,
        [(user, item, timestamp_at(seconds)) for user, item, seconds in views],
        VIEWS_SCHEMA,
    )
    ranked_df = most_viewed_items(
        views_df, panes * SLIDE_SECONDS * SECOND, SLIDE_SECONDS * SECOND, 3
    )
    assert collect_sorted(ranked_df) == list(compute_expected_rankings(views, panes, 3))


@pytest.mark.parametrize("views", [0, 2])
def test_counts_only_views_with_item_id_and_timestamp(spark, tmp_path, views):
    source = ParquetTestSource(spark, tmp_path, BEHAVIOR_SCHEMA)
    run = Run.scratch(spark, "test")
    ts = timestamp_at(0)
    invalid_rows = [
        (1, None, 1, "view", ts),
        (1, 7, 1, "view", None),
        (1, 7, 1, None, ts),
        (None,) * 5,
    ]
    source.deliver(
        [*invalid_rows, (1, 7, 1, "View", ts), *[(None, 7, None, "view", ts)] * views]
    )
    sink = BatchLog(spark, run.path("out"), TRENDING_ITEMS_SCHEMA)
    start_trending_items(source.stream(), sink, run).awaitTermination()
    expected_rows = [(7, views, 0)] * 6 if views else []
    assert collect_sorted(sink.read(), "item_id", "views", "viewers") == expected_rows


def test_panes_are_not_reaggregated_per_window(spark):
    ranked_df = most_viewed_items(
        make_df(spark, [(1, 1, timestamp_at(0))], VIEWS_SCHEMA), HOUR, 10 * MINUTE, 5
    )
    plan = ranked_df._jdf.queryExecution().optimizedPlan().toString()
    post_explode_plan, _ = plan.split("Generate explode")
    assert (
        "Aggregate" not in post_explode_plan and "WindowGroupLimit" in post_explode_plan
    )
