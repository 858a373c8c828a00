"""Queries that run the operators with production settings on a directory of tables.

Each query takes a Spark session and a data directory containing ``documents``, ``labels``,
``conversations`` and ``embeddings`` as ``<name>.parquet``. Vocabulary files are loaded from the
directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from millrace.llm import (
    chat_format,
    licenses,
    packing,
    passages,
    quality,
    reply_trees,
    sentence_pieces,
    simhash,
    token_files,
    top_k,
    toxicity,
)
from millrace.llm.tokenizer import Tokenizer
from millrace.workspace import new_scratch_path

# DuckDB equivalent of ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), products AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM products
QUALIFY rank <= 20
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_packing_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"), end_id=1)


def is_held_out() -> Column:
    """Return true for the 20% of ids whose labels are held out of training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.ToxicityModel.fit(docs, labels.filter(~is_held_out()))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame
) -> quality.LikelihoodRatioModel:
    return quality.LikelihoodRatioModel.fit(
        quality.select_trusted_documents(docs, labels), docs
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs = table(spark, data_dir, "documents")
    model_path = get_vocabulary_path("piece_bpe_32k.model")
    return sentence_pieces.encode(docs, model_path, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, read them back, and return their offsets and checksums."""
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"), end_id=0)
    output_dir = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        table(spark, data_dir, "documents"), tokenizer, output_dir
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and return the position of each piece."""
    pieces = packing.pack_documents(
        table(spark, data_dir, "documents"), load_packing_tokenizer()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def quality_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document, scored against those labeled as high quality."""
    docs = table(spark, data_dir, "documents")
    return quality.assess_quality(
        docs, fit_quality_model(docs, table(spark, data_dir, "labels"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those whose labels were held out of training."""
    docs = table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(
        docs, fit_toxicity_model(docs, table(spark, data_dir, "labels"))
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text, removed character count and removed passages."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    docs_with_length = docs.withColumn("before", length("text"))
    removed_chars = (
        zeroifnull(col("before") - length("text")).cast("long").alias("removed_chars")
    )
    deduplicated = passages.remove_repeated_passages(
        docs_with_length, report_in="passages"
    )
    return deduplicated.select("doc_id", "text", removed_chars, "passages")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(table(spark, data_dir, "documents"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses whose standard notices each document contains."""
    docs = table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.create_templates_df(spark))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, excluding itself."""
    vectors = top_k.quantize(table(spark, data_dir, "embeddings"), scale=64)
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, and return digests of its turns and loss text."""
    formatted = chat_format.format_conversations(
        reply_trees.conversations_to_trees(turns)
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return chat_format.parse_conversations(formatted).select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
