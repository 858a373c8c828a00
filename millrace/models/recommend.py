"""Item recommendations based on popularity among similar users.

Users are clustered into communities by label propagation on the user-item graph. No step computes
user-user pairs, item-item pairs or a user-item cross join, so the cost scales only with the number
of distinct (user, item) interactions. Join inputs are materialized, which lets adaptive query
execution split partitions skewed by a very popular item or a very active user.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    ceil,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
)

from millrace.functions.times import at
from millrace.operators.groups import (
    latest_per_key,
    top_per_group,
    with_group_aggregate,
)
from millrace.operators.timeline import Timeline
from millrace.session import NO_BROADCAST_SETTINGS, scoped_settings
from millrace.workspace import materialize

_INTERACTION_KEYS = ["user_id", "item_id"]
_RANKING_KEYS = ["is_fallback", "community"]
_VOTE_SCALE = 1_000_000
_RANKS_PER_BLOCK = 4096


def recommend_items(
    events: DataFrame, cutoff: datetime, count: int = 10, iterations: int = 2
) -> DataFrame:
    """Recommend ``count`` unseen items to each user, based on the events before ``cutoff``.

    Items come from the popularity ranking of the user's community, with the global ranking as a
    fallback.
    """
    history = events.filter(col("ts") < at(cutoff)).dropna(subset=_INTERACTION_KEYS)
    interactions = history.groupBy(*_INTERACTION_KEYS).agg(F.count("*").alias("events"))
    interactions = with_group_aggregate(
        interactions, "item_id", "user_id", F.sum, lit(1), "audience"
    )
    with scoped_settings(events.sparkSession, NO_BROADCAST_SETTINGS):
        interactions = materialize(interactions, "contacts")
        members = _seed_communities(interactions)
        total = interactions.count()
        for _ in range(iterations):
            members = _reassign_user_communities(
                interactions, _assign_item_communities(interactions, members, total)
            )
        return _top_unseen_items(
            interactions,
            members,
            _rank_items_by_popularity(interactions, members),
            count,
        )


def _seed_communities(interactions: DataFrame) -> DataFrame:
    """Initialize each user's community to their top item by popularity-normalized event count."""
    votes = col("events") / sqrt("audience")
    candidates = interactions.select("user_id", "item_id", votes, lit(1))
    return _select_top_community(
        candidates.toDF("user_id", "community", "votes", "items")
    )


def _assign_item_communities(
    interactions: DataFrame, members: DataFrame, total_interactions: int
) -> DataFrame:
    """Assign each item to the community where its user count most exceeds the expected count.

    ``vote`` is the fraction of its users in that community, scaled to an integer so sums are exact.
    """
    counts = (
        interactions.join(members, "user_id")
        .groupBy("community", "item_id", "audience")
        .count()
    )
    counts = materialize(counts, "shares")
    counts = with_group_aggregate(
        counts, "community", "item_id", F.sum, col("count"), "volume"
    )
    metrics = {
        "excess": col("count") - col("audience") * (col("volume") / total_interactions),
        "vote": ceil(col("count") / col("audience") * _VOTE_SCALE),
    }
    item_communities = latest_per_key(
        counts.withColumns(metrics), ["item_id"], ["excess", "community"]
    )
    return materialize(item_communities.select("item_id", "community", "vote"), "homes")


def _reassign_user_communities(
    interactions: DataFrame, item_communities: DataFrame
) -> DataFrame:
    """Reassign each user to the community with the highest total vote across their items."""
    grouped = interactions.join(item_communities, "item_id").groupBy(
        "user_id", "community"
    )
    return _select_top_community(
        grouped.agg(F.sum("vote").alias("votes"), F.count("*").alias("items"))
    )


def _select_top_community(candidates: DataFrame) -> DataFrame:
    members = latest_per_key(
        candidates, ["user_id"], ["votes", "community"], known=F.sum("items")
    )
    return materialize(members.select("user_id", "community", "known"), "members")


def _expand_ranking_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its community ranking and once for the global fallback."""
    df = df.withColumn("is_fallback", explode(array(lit(False), lit(True))))
    return df.withColumn(
        "community", when(col("is_fallback"), 0).otherwise(df.community)
    )


def _rank_items_by_popularity(interactions: DataFrame, members: DataFrame) -> DataFrame:
    """Rank items by user count, per community and globally, into the ``place`` column."""
    popularity = (
        _expand_ranking_scopes(interactions.join(members, "user_id"))
        .groupBy(*_RANKING_KEYS, "item_id")
        .agg((-F.count("*")).alias("rarity"))
        .withColumn("lot", F.hash("item_id"))
    )
    # Many long-tail items have the same user count, so break ties by hash and bucket them by the
    # hash's leading bits.
    bucket = struct("rarity", shiftright("lot", 24).alias("lots"))
    ordering = Timeline(_RANKING_KEYS, ["rarity", "lot", "item_id"], bucket)
    ranked = ordering.with_running_total(
        materialize(popularity, "entries"), lit(1), "place"
    )
    return materialize(ranked.select(*_RANKING_KEYS, "place", "item_id"), "charts")


def _top_unseen_items(
    interactions: DataFrame, members: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return each user's top ``count`` unseen items.

    For a user who has seen n items, only the first n + count ranks need to be checked.
    """
    max_rank = col("known") + count
    block_end = least(col("block") + (_RANKS_PER_BLOCK - 1), max_rank)
    candidates = (
        _expand_ranking_scopes(members)
        .withColumn("block", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK))))
        .repartition("user_id", "block")
        .withColumn("place", explode(sequence("block", block_end)))
        .join(rankings, [*_RANKING_KEYS, "place"])
        .groupBy(*_INTERACTION_KEYS)
        .agg(
            F.min(when(~col("is_fallback"), col("place"))).alias("community_place"),
            F.min("place").alias("any_place"),
        )
        .join(interactions, _INTERACTION_KEYS, "left_anti")
    )
    order = [asc_nulls_last("community_place"), asc("any_place")]
    top_items = top_per_group(candidates, ["user_id"], order, count)
    return materialize(top_items.select("user_id", "rank_no", "item_id"), "suggestions")
