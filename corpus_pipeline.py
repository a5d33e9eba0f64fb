"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept and, but for the last, returns
documents with the same columns. Each result is written as Parquet before the next begins,
so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrcraft.llm import jaccard_join, language_id, mixing, packing, secret_scan
from ctrcraft.sources.workspace import stored


# Rows handed to Python at once: texts can be long, and every task holds several such batches.
ARROW_ROWS = 1_000


def _bound_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any language, and labels the others with the one found.

    Texts that are null or have no letter have none. Documents without labels to learn from go too.
    """
    _bound_batches(spark)
    # Whole rows are set aside, so that no column of theirs is taken for a prediction.
    rows = docs.select("text", F.struct("*").alias("_row"))
    found = language_id.languages(rows, language_id.fitted_on(docs)).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.select(*[(F.col("lang_pred") if c == "lang" else F.col("_row")[c]).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, that with the smallest doc_id.

    Documents without words, and null texts, are no copies of each other.
    """
    _bound_batches(spark)
    return jaccard_join.one_per_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks secrets in the texts; all documents stay, and null texts stay null."""
    masked = secret_scan.redacted(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out or repeats documents so that each source gets its share of the words.

    Documents without a source are one source. Rows with the same doc_id are taken equally often.
    """
    _bound_batches(spark)
    return mixing.emitted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096; a null text has its end token only."""
    _bound_batches(spark)
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language ID", identify_languages),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", redact_secrets),
    ("mixing sources", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
