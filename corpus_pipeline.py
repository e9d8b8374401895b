"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import compression_quality, packing, secret_scan, simhash, source_mix
from tablekit.llm.queries import tokenizer_file
from tablekit.session import shared_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the quality classifier, fitted on ``labels``, rejects."""
    model = compression_quality.fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(compression_quality.quality_score(F.col("text"), model) >= 0.7)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace every secret in the texts by a mark; all documents stay."""
    found = secret_scan.scan_versions(docs, shared_dir(spark, "secret-ledger"), keep_text=True)
    masked = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and thin documents until each source has its target share of words."""
    return source_mix.emit_copies(source_mix.mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens, placed in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; their outputs stay in a new shared folder."""
    folder = shared_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
