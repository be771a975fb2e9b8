"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps of ``docs``, with the
same columns; the last returns packed pieces.  ``run`` writes every stage's result under the
shared folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import compression_quality, disclosure, sequence_packing
from hitlens.llm.covering_simhash import near_duplicates
from hitlens.llm.exact_dedup import without_duplicates
from hitlens.session import Workspace


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = compression_quality.fit_quality(docs, labels)
    return compression_quality.scored(docs, model, score_col="_score").where("_score >= 0.3").drop("_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    return without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same shingles, and all without an id."""
    known = docs.where("doc_id is not null")
    kept = near_duplicates(known, shingle=3, radius=2).where("doc_id = component_id").select("doc_id").distinct()
    return known.join(kept, "doc_id", "left_semi").select(*docs.columns).unionByName(docs.where("doc_id is null"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and the terms that give it away; n_chars follows the text."""
    return disclosure.sanitised(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return sequence_packing.packed(sequence_packing.token_pieces(docs, ranks))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("personal data", hide_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    work.drop(last=1)
    return docs
