"""One job per corpus operator: reads its table from a folder and returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.llm import byte_pairs, embedding_graph, html_extraction, importance, language_id, maxent_lm, merkle, minhash, packing, quality_rules, sentence_pieces
from pathlens.llm.byte_bpe import ByteBpe


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, to turn a crawl into documents."""
    return html_extraction.extract_main_text(read(spark, data_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of vectors with a cosine of 0.98 or more within a label."""
    return embedding_graph.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, for training and token budgets."""
    pieces = sentence_pieces.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    return sentence_pieces.encode_documents(read(spark, data_dir, "documents"), pieces)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of the corpus."""
    return maxent_lm.score_texts(read(spark, data_dir, "documents"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, to route or reject it."""
    return language_id.predict_languages(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether learned rules keep it."""
    return quality_rules.judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document and the one that represents it."""
    return minhash.near_duplicates(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    encoder = ByteBpe.read(tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(read(spark, data_dir, "documents"), encoder.encode)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle root and membership proof of every document, by language.

    Every seventh document is verified with its length changed by one, to show that changes are found.
    """
    def leaf(n_chars: str | Column) -> Column:
        return F.sha2(merkle.encoded_fields(["doc_id", "source", "lang", n_chars, "text"]).cast("binary"), 256)

    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    tampered = F.col("n_chars") + F.when(changed, 1).otherwise(0)
    return merkle.manifest(read(spark, data_dir, "documents"), "doc_id", "lang", leaf("n_chars"), leaf(tampered))


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to, to compare tokenizer versions."""
    pairs = byte_pairs.BytePairs.read(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.encoding_digests(byte_pairs.encode_documents(read(spark, data_dir, "documents"), pairs))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's texts."""
    return importance.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
