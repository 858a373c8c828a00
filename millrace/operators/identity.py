"""Identity resolution: find distinct ids that refer to the same entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from millrace.functions.emails import normalize_personal_email
from millrace.operators.graph import resolve_chains, connected_components
from millrace.operators.groups import with_group_aggregate
from millrace.operators.timeline import Timeline
from millrace.schemas import ARRIVAL_ORDER, MESSAGE_ID_COLUMNS
from millrace.workspace import materialize


def identity_clusters(users: DataFrame) -> DataFrame:
    """Cluster the ids that ever shared an email address, directly or transitively.

    Each id is linked only to the smallest id with the same address, so the edge count grows
    linearly with the number of ids sharing it.
    """
    user_emails = users.dropna(subset="id").select(
        "id", normalize_personal_email(col("email"))
    )
    user_emails = materialize(user_emails.toDF("id", "address").distinct(), "addresses")
    non_null_emails = user_emails.dropna(subset="address")
    edges = with_group_aggregate(
        non_null_emails, "address", "id", F.min, col("id"), "other"
    )
    components = connected_components(edges.select(col("id").alias("node"), "other"))
    members = (
        user_emails.select("id")
        .distinct()
        .join(components, col("id") == col("node"), "left")
        .select("id", coalesce("other", "id").alias("cluster_id"))
    )
    return with_group_aggregate(
        members, "cluster_id", "id", F.sum, lit(1), "cluster_size"
    )


def key_change_lineage(changes: DataFrame, key: str = "id") -> DataFrame:
    """Return each update that changed a row's key, along with the row's final key."""
    id_cols = col("before")[key].alias("old_id"), col("after")[key].alias("new_id")
    key_changes = changes.select(
        *ARRIVAL_ORDER, *id_cols, struct(*MESSAGE_ID_COLUMNS).alias("link")
    )
    key_changes = materialize(
        key_changes.filter(col("old_id") != col("new_id")), "moves"
    )
    successor_lookup = key_changes.select(
        *ARRIVAL_ORDER, col("old_id").alias("new_id"), col("link").alias("next")
    )
    reverse_timeline = Timeline.by_arrival(["new_id"], backwards=True)
    links = reverse_timeline.as_of_join(key_changes, successor_lookup, "next")
    return resolve_chains(links.withColumn("outcome", col("new_id"))).select(
        *MESSAGE_ID_COLUMNS,
        "old_id",
        "new_id",
        col("outcome").alias("final_id"),
        "hops",
    )
