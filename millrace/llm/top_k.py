"""Exact top-k maximum inner product search, using one KD-tree per vector shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and a task
searches one shard for one block. Shards are processed in waves that grow eightfold. Each wave uses
every query's kth best score so far as a lower bound, which prunes the trees from the root and
limits the shuffled hits to a small multiple of k per query and wave.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from millrace.llm import kd_tree
from millrace.llm.arrays import parent_indices, ranges
from millrace.llm.tasks import configure_python_tasks, staged, materialize
from millrace.operators.groups import top_per_group

SHARD_ROWS = 8192
BLOCK_ROWS = 8192
WAVE_GROWTH = 8

_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_valid = (
        forall(components, lambda x: F.abs(x) < math.inf) & col("vec_id").isNotNull()
    )
    vector = transform(components, lambda x: floor(x * scale)).alias("vector")
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long").alias("vec_id"), vector
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have the schema returned by ``quantize``. A query never matches its own id,
    and ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned.
    Shorter vectors are zero-padded. Duplicate candidate rows are ranked separately. Queries are
    deduplicated by id, keeping the first vector in sort order.
    """
    spark = vectors.sparkSession
    configure_python_tasks(spark)
    unique_queries = (
        queries.groupBy("vec_id").agg(F.min("vector")).toDF("query_id", "query")
    )
    num_shards = math.ceil(vectors.count() / shard_rows)
    vectors = vectors.select(
        "vec_id", "vector", _hash_bucket(num_shards, "vec_id", "vector").alias("shard")
    )
    top_hits = spark.createDataFrame([], f"{_HITS_SCHEMA}, rank_no int").limit(0)
    with staged(unique_queries, "queries") as queries:
        num_blocks = math.ceil(queries.count() / block_rows)
        wave = range(min(1, num_shards, num_blocks))
        while wave:
            lower_bounds = top_hits.filter(col("rank_no") == k).drop("rank_no")
            hits = _search_shards(
                queries.join(lower_bounds, "query_id", "left"),
                num_blocks,
                vectors,
                wave,
                k,
            )
            order = [desc("score"), asc("vec_id")]
            merged = top_per_group(
                top_hits.drop("rank_no").union(hits), ["query_id"], order, k
            )
            top_hits = materialize(merged, "best-hits")
            wave = range(wave.stop, min(num_shards, wave.stop * WAVE_GROWTH))
    return top_hits.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def _hash_bucket(count: int, *columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(max(count, 1))).cast("int")


def _search_shards(
    queries: DataFrame, num_blocks: int, vectors: DataFrame, shards: range, k: int
) -> DataFrame:
    """Search ``shards`` for hits that outrank each query's current ``score`` and ``vec_id``."""

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]), lit(values[-1])))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = block["query_id"].to_numpy()
        bound_scores = block["score"].fill_null(~kd_tree.INT64_MAX).to_numpy()[:, None]
        bound_ids = block["vec_id"].fill_null(kd_tree.INT64_MAX).to_numpy()[:, None]
        scores = bound_scores.repeat(k, axis=1)
        ids = bound_ids.repeat(k, axis=1)
        if len(block) and len(shard):
            query_matrix, vector_matrix = _to_matrices(block["query"], shard["vector"])
            tree = kd_tree.build_tree(shard["vec_id"].to_numpy(), vector_matrix)
            kd_tree.search_tree(tree, query_ids, query_matrix, scores, ids)
        is_new = kd_tree.outranks(scores, ids, bound_scores, bound_ids)
        hit_query_ids = query_ids.repeat(is_new.sum(axis=1))
        return pa.table(
            {"query_id": hit_query_ids, "vec_id": ids[is_new], "score": scores[is_new]}
        )

    replicated_queries = queries.withColumns(
        {"block": _hash_bucket(num_blocks, "query_id"), "shard": explode_range(shards)}
    )
    in_wave = col("shard").between(shards[0], shards[-1])
    replicated_vectors = vectors.filter(in_wave).withColumn(
        "block", explode_range(range(num_blocks))
    )
    # Shard-block pairs are small but CPU-heavy, so don't let shuffle size set the partition count.
    num_partitions = min(
        4 * num_blocks * len(shards),
        16 * queries.sparkSession.sparkContext.defaultParallelism,
    )
    left, right = (
        df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
        for df in (replicated_queries, replicated_vectors)
    )
    return left.cogroup(right).applyInArrow(search_shard, _HITS_SCHEMA)


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(row_lengths.max() for row_lengths in lengths))
    matrices = [
        np.zeros((len(row_lengths), width), np.int64) for row_lengths in lengths
    ]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[parent_indices(row_lengths), ranges(0, row_lengths)] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices
