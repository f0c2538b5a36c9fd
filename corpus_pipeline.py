"""From raw documents to packed training sequences, in four stages.

Each stage takes what its predecessor kept. All but the last return the columns of
``documents``; between stages the rows are written as Parquet and read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.llm import language_id, minhash, packing, quality_rules
from pathlens.llm.byte_bpe import ByteBpe
from pathlens.llm.jobs import read, tokenizer_file
from pathlens.session import checkpoint_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those far from every language that the corpus labels."""
    model = language_id.fit(docs)
    found = docs.withColumn("_language", language_id.language(model, "text"))
    return found.where(~F.col("_language.rejected")).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base test or that the learned rules reject."""
    rules = quality_rules.fit_rules(docs, read(spark, sf_dir, "labels"))
    judged = docs.withColumn("_stats", quality_rules.text_statistics("text"))
    return judged.where(~quality_rules.base_failed("_stats") & quality_rules.verdict(rules, "_stats")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    The ids to drop are written first: Spark then knows their size, and shuffles the
    texts for the join only if the ids are too many to broadcast.
    """
    table = f"{checkpoint_dir(spark)}/duplicates-{uuid.uuid4()}"
    minhash.near_duplicates(docs).where("NOT kept").select("doc_id").write.parquet(table)
    dropped = spark.read.parquet(table)
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens; one row per piece."""
    return packing.pack(docs, ByteBpe.read(tokenizer_file("byte_bpe_50k.json")).encode)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
