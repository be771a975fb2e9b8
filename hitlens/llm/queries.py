"""Jobs over a folder of tables: each applies one operator to a whole table.

They take ``(spark, tables_dir)`` and return a DataFrame.  Tokenizer files come from the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, compression_quality, disclosure, language_crf, sequence_packing, toxicity
from .binary_codes import near_vectors
from .centroid_clusters import centroid_clusters
from .covering_simhash import near_duplicates
from .exact_dedup import exact_duplicates
from .uniform_shards import uniform_shards


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, for held-out scoring."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links and component of every vector."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; one fifth is held out from learning."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(_fold(5) != 0)
    model = compression_quality.fit_quality(docs, labels)
    return compression_quality.scored(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.encoded(_documents(spark, tables_dir).select("doc_id", "text"), ranks)
    digests = tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                            F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return byte_bpe.decoded(digests, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """A uniform shuffle of the documents into shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _documents(spark, tables_dir).select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                                                F.crc32(text.cast("binary")).alias("text_crc32"))
    return uniform_shards(rows, shards).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                               F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with nearly the same three-word shingles."""
    return near_duplicates(_documents(spark, tables_dir), shingle=3, radius=2)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and places."""
    found = disclosure.disclosures(_documents(spark, tables_dir))
    term = disclosure.KINDS.index("term")
    kinds = F.col("spans")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(disclosure.KINDS[:term])]
    base = F.filter("spans", lambda s: s["kind"] != term)
    return found.select("doc_id", *counts, F.sha2(disclosure.written_out(base), 256).alias("base_sha256"),
                        disclosure.written_out(F.col("spans")).alias("spans"))


def exact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one to keep."""
    return exact_duplicates(_documents(spark, tables_dir))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; one quarter is held out from learning."""
    docs = _documents(spark, tables_dir)
    model = language_crf.fit_languages(docs.where(_fold(4) != 2))
    return language_crf.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def packed_documents(spark: SparkSession, tables_dir: str, capacity: int = 1024) -> DataFrame:
    """Every document's tokens, packed into few sequences."""
    pieces = sequence_packing.token_pieces(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.tiktoken"), capacity,
                                           with_ids=False)
    return sequence_packing.packed(pieces, capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the embeddings, after five rounds."""
    return centroid_clusters(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), clusters=40, rounds=5, seed=2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one fifth is held out from learning."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(_fold(5) != 0)
    model = toxicity.fit_toxicity(docs, labels)
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
