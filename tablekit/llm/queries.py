"""The text, page and vector operators over a folder of tables (``<folder>/<table>.parquet``).

Each function takes a session and the folder and returns one full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import (
    byte_pairs,
    compression_quality,
    html_text,
    language,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    source_mix,
    suffix_model,
    vector_search,
)
from tablekit.llm.common import in_fold
from tablekit.session import shared_dir

# Texts of fewer words, or with more than half of their words in repeated windows, fail
# whatever the learned rules say.
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, with its number of code points."""
    found = _table(spark, tables, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix by source weights takes of every document, in words."""
    mixed = source_mix.mix_sources(_table(spark, tables, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def rule_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether base limits and learned rules keep
    it; ``rule`` is the number of the rule that rejects it."""
    docs = _table(spark, tables, "documents")
    rules = quality_rules.fit_rules(docs, _table(spark, tables, "labels"), f"not ({BASE_FAILED})")
    stats = docs.select("doc_id", quality_rules.text_stats(F.col("text")).alias("s")).select("doc_id", "s.*")
    judged = stats.withColumns({"base_failed": F.expr(BASE_FAILED), "rule": quality_rules.rule_verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector."""
    return vector_search.top_products(_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens."""
    docs = _table(spark, tables, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), keep_ids=False)


def found_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets in every document: counts, a digest of the spans of the first three
    kinds, and all spans. Starts a ledger of its own in the shared folder."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = secret_scan.scan_versions(docs, shared_dir(spark, "secret-ledger"))
    counts = {f"n_{kind}": secret_scan.count_kind(F.col("spans"), kind) for kind in secret_scan.KINDS[:3]}
    base = secret_scan.joined_spans(F.filter("spans", lambda s: s["rank"] < 3))
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secret_scan.joined_spans(F.col("spans")).alias("spans")
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs, held_out = _table(spark, tables, "documents"), in_fold(F.col("doc_id"), 4, 2)
    model = language.fit_languages(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    return docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.*"
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Unigram and suffix-tree log10 probabilities of every document, learned from six
    sevenths of them."""
    scored = suffix_model.score_texts(_table(spark, tables, "documents"), ~in_fold(F.col("doc_id"), 7, 2))
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, learned from labels of three quarters of them."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    model = compression_quality.fit_quality(docs, labels.where(~in_fold(F.col("doc_id"), 4, 2)))
    scored = docs.select(
        "doc_id", in_fold(F.col("doc_id"), 4, 2).alias("held_out"), compression_quality.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def byte_pair_digests(spark: SparkSession, tables: str) -> DataFrame:
    """The number of tokens of every document, and digests of its token ids and of the
    bytes that they decode to."""
    ranks = byte_pairs.read_ranks(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return byte_pairs.encode_texts(docs, ranks, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
