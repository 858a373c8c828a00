"""Tests that models beat their baselines on a time-based holdout without data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql.functions import col, when

from millrace.functions.times import at
from millrace.models.forecast import forecast_minutes
from millrace.models.propensity import purchase_scores
from millrace.models.recommend import recommend_items
from millrace.plans.behavior import (
    HISTORY_END,
    item_recommendations,
    purchase_propensity,
)
from millrace.plans.traffic import (
    FORECAST_CUTOFF,
    minute_traffic,
    minute_traffic_forecast,
)
from millrace.schemas import BEHAVIOR_SCHEMA
from millrace.sources.dataset import Dataset
from tests.support import make_df, collect_sorted, timestamp_at


def load_behavior_history(spark, data_dir):
    return (
        Dataset(spark, data_dir)
        .table("behavior_log")
        .where(col("ts") < at(HISTORY_END))
    )


def test_forecast_beats_training_mean_baseline(spark, larger_data_dir, expected):
    traffic_pdf = (
        expected("traffic/minute_traffic", larger_data_dir)
        .df()
        .set_index("window_start")
    )
    counts = traffic_pdf.record_count.sort_index().asfreq("min", fill_value=0)
    training = counts[counts.index < FORECAST_CUTOFF]
    holdout = counts[FORECAST_CUTOFF:]
    forecast = (
        minute_traffic_forecast(spark, larger_data_dir)
        .orderBy("window_start")
        .toPandas()
    )
    assert list(forecast.window_start) == list(holdout.index)
    assert list(forecast.record_count) == list(holdout)
    mae = (forecast.predicted_count - forecast.record_count).abs().mean()
    assert mae <= 0.5 * (holdout - training.mean()).abs().mean()


def test_forecast_does_not_leak_current_or_future_minutes(spark, data_dir):
    spike_start = at(FORECAST_CUTOFF + timedelta(hours=1))
    counts = minute_traffic(spark, data_dir)
    spiked_count = when(col("window_start") >= spike_start, 500).otherwise(
        col("record_count")
    )
    original, perturbed = (
        forecast_minutes(df, FORECAST_CUTOFF).where(col("window_start") <= spike_start)
        for df in (counts, counts.withColumn("record_count", spiked_count))
    )
    assert collect_sorted(original.drop("record_count")) == collect_sorted(
        perturbed.drop("record_count")
    )


def test_forecast_falls_back_to_previous_minute_without_training_data(spark):
    rows = [(timestamp_at(0), 4), (timestamp_at(120), 9)]
    counts = make_df(spark, rows, "window_start timestamp_ntz, record_count bigint")
    expected_rows = [
        (timestamp_at(0), 4, 0.0),
        (timestamp_at(60), 0, 4.0),
        (timestamp_at(120), 9, 0.0),
    ]
    assert collect_sorted(forecast_minutes(counts, timestamp_at(0))) == expected_rows


def test_forecast_fits_short_training_history(spark):
    rows = [
        (timestamp_at(60 * minute), count)
        for minute, count in enumerate([9, 9, 9, 100, 9])
    ]
    counts = make_df(spark, rows, "window_start timestamp_ntz, record_count bigint")
    assert collect_sorted(
        forecast_minutes(counts, timestamp_at(180)), "predicted_count"
    ) == [(9.0,), (9.0,)]


def test_purchase_scores_meet_auc_threshold_without_leakage(spark, larger_data_dir):
    result = purchase_propensity(spark, larger_data_dir)
    users = result.toPandas()
    n_positive = users.bought.sum()
    n_negative = (~users.bought).sum()
    auc = (
        users.score.rank()[users.bought].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert auc >= 0.8
    assert users.score.between(0, 1).all()

    history = load_behavior_history(spark, larger_data_dir)
    counts = history.dropna(subset="user_id").groupBy("user_id").count()
    assert collect_sorted(result, "user_id", "history_rows") == collect_sorted(counts)
    history_only_scores = purchase_scores(history.repartition(3), HISTORY_END)
    assert collect_sorted(history_only_scores) == collect_sorted(result.drop("bought"))


def test_scores_users_when_history_has_no_purchases(spark):
    events = make_df(
        spark,
        [(1, 1, 1, "view", timestamp_at(0)), (2, 1, 1, "cart", timestamp_at(0))],
        BEHAVIOR_SCHEMA,
    )
    (_, view_score), (_, cart_score) = collect_sorted(
        purchase_scores(events, timestamp_at(1)), "user_id", "score"
    )
    assert 0 < view_score < cart_score < 1


def test_recommendations_exclude_seen_items_and_beat_popularity_without_leakage(
    spark, larger_data_dir
):
    seen = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    events = Dataset(spark, larger_data_dir).table("behavior_log")
    for user, item, event_time in (
        events.select("user_id", "item_id", "ts").dropna().collect()
    ):
        (seen if event_time < HISTORY_END else holdout)[user].add(item)
    result = collect_sorted(item_recommendations(spark, larger_data_dir))
    for user, rank, item in result:
        recommended[user].append(item)
        assert rank == len(recommended[user])

    users_per_item = Counter(item for items in seen.values() for item in items)
    popular_items = sorted(
        users_per_item, key=lambda item: (-users_per_item[item], item)
    )
    hits = baseline_hits = 0
    assert recommended.keys() == seen.keys()
    for user, items in recommended.items():
        assert (
            len(set(items) & (users_per_item.keys() - seen[user])) == len(items) == 10
        )
        baseline = [item for item in popular_items if item not in seen[user]][:10]
        hits += not holdout[user].isdisjoint(items)
        baseline_hits += not holdout[user].isdisjoint(baseline)
    assert hits >= 1.5 * baseline_hits

    history = load_behavior_history(spark, larger_data_dir).repartition(3)
    assert collect_sorted(recommend_items(history, HISTORY_END)) == result


def test_recommends_all_unseen_items_when_few_remain(spark):
    interactions = [(1, item) for item in range(5000)] + [(2, 0), (2, 5000), (3, 5001)]
    events = make_df(
        spark,
        [(*pair, 1, "view", timestamp_at(0)) for pair in interactions],
        BEHAVIOR_SCHEMA,
    )
    recommendations = collect_sorted(
        recommend_items(events, timestamp_at(1)), "user_id", "item_id"
    )
    assert recommendations[:2] == [(1, 5000), (1, 5001)]
    assert Counter(user for user, _ in recommendations) == {1: 2, 2: 10, 3: 10}


def test_recommender_does_not_broadcast_user_or_item_tables(spark, written_plans):
    events = make_df(
        spark,
        [(user, user, 1, "view", timestamp_at(0)) for user in (1, 2)],
        BEHAVIOR_SCHEMA,
    )
    assert collect_sorted(recommend_items(events, timestamp_at(1))) == [
        (1, 1, 2),
        (2, 1, 1),
    ]
    assert written_plans
    assert sum("Broadcast" in plan for plan in written_plans) == 0
