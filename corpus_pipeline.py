"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes the documents that the one before kept and returns documents again;
the last returns token ids.  ``run`` writes each result as Parquet and reads it back, so
no stage repeats the work of those before it, also when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelcalc.llm import byte_bpe, language_id, lsh_forest, secret_scan, source_mixing
from parcelcalc.llm.queries import SECRET_SAMPLE, rank_path, table
from parcelcalc.llm.texts import bounded_sample
from parcelcalc.session import scratch_path, shared_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters go."""
    return docs.filter(language_id.acceptable(F.col("text"), language_id.train(docs)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    shared_dir(spark)
    others = lsh_forest.near_duplicates(docs, width=5, similarity=0.8).filter("doc_id is not null and not kept")
    return docs.join(others.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mask."""
    ratios = secret_scan.log_ratios(secret_scan.labelled_strings(bounded_sample(docs, "doc_id", SECRET_SAMPLE)))
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    found = secret_scan.find_secrets(docs.select(others, "text"), ratios)
    found = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("secret_spans")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to the repetition limit."""
    shared_dir(spark)
    return source_mixing.mix(docs).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode_documents(docs, rank_path(), keep=("doc_id", "source"))
    return encoded.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language ID", known_languages),
    ("near-duplicates", one_of_each_group),
    ("secrets", masked_secrets),
    ("source mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last result."""
    docs = table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
