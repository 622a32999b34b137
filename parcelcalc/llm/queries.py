"""The operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcalc.llm import (
    byte_bpe,
    compression_rules,
    language_id,
    license_rules,
    lsh_forest,
    piece_bpe,
    quality_attention,
    repeated_spans,
    secret_scan,
    source_mixing,
    vector_dedup,
)
from parcelcalc.llm.texts import bounded_sample, fold
from parcelcalc.session import shared_dir

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
#: Documents whose strings train the models of random strings and identifiers.
SECRET_SAMPLE = 5000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    shared_dir(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out from training."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels")
    model = quality_attention.train(docs, labels.filter(fold("doc_id", 4) != 2))
    return quality_attention.score(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_passages"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names or contains, with the licence sentences found."""
    return license_rules.scan(table(spark, tables_dir, "documents"))


def compression_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, and whether its compression is normal."""
    return compression_rules.judge(table(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return repeated_spans.remove_repeats(table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded bytes."""
    return byte_bpe.encoding_digests(table(spark, tables_dir, "documents"), rank_path())


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same for SentencePiece tokens, with the number of source bytes that their spans cover."""
    return piece_bpe.encoding_digests(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from training."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.train(docs.filter(fold("doc_id", 5) != 0))
    return language_id.identify(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "accepted")


def vector_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of every embedding to nearly equal ones of its label, and the class that they form."""
    return vector_dedup.near_duplicates(table(spark, tables_dir, "embeddings"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, by its pairs of neighbouring words."""
    return lsh_forest.near_duplicates(table(spark, tables_dir, "documents"), width=2)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = secret_scan.log_ratios(secret_scan.labelled_strings(bounded_sample(docs, "doc_id", SECRET_SAMPLE)))
    found = secret_scan.find_secrets(docs, ratios)
    by_pattern = F.filter("secret_spans", lambda s: s["kind"] < 3)
    counts = {name: F.size(F.filter("secret_spans", _kind(k))).cast("long") for k, name in enumerate(("n_assign", "n_access", "n_hex"))}
    return found.select(
        "doc_id",
        *[count.alias(name) for name, count in counts.items()],
        F.sha2(secret_scan.listed(by_pattern), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secret_spans")).alias("spans"),
    )


def _kind(k: int):
    return lambda span: span["kind"] == k


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training order of all documents with the sources mixed to their target weights."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return source_mixing.mix(docs).select(
        "doc_id", "source", source_mixing.word_count(F.col("text")).alias("n_words"), "mix_weight", "mix_pass", "mix_order"
    )
