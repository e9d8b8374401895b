"""Helpers shared by the text operators: folds, words, bounded samples, lineage cuts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import checkpoint_root

# A word is a run of characters other than the six ASCII white-space characters, which
# are also the ones bytes.split() splits at.
WORD = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, in order; none for NULL."""
    return text.encode("utf-8", "replace").split() if text else []


def n_words(text: Column) -> Column:
    """The number of words of a text column as bigint; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def in_fold(row_id: Column, parts: int, fold: int) -> Column:
    """True where the CRC-32 of the id's text leaves ``fold`` modulo ``parts``; a NULL id
    is in no fold."""
    return F.coalesce(F.crc32(row_id.cast("string").cast("binary")) % parts == fold, F.lit(False))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within the block, the files that a query has shuffled are removed when it ends, not
    when the driver collects its garbage. For DataFrames that are made and computed in the
    block, once each."""
    previous = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous)


def join_small(left: DataFrame, right: DataFrame, on: list[str], most_rows: int = 100_000) -> DataFrame:
    """Left join with NULL equal to NULL; ``right`` is broadcast only when counting finds
    at most ``most_rows`` rows, and joined by a shuffle otherwise."""
    renamed = right.select(
        *[F.col(c).alias(f"__right_{c}") if c in on else F.col(c) for c in right.columns]
    )
    if renamed.limit(most_rows + 1).count() <= most_rows:
        renamed = F.broadcast(renamed)
    same = F.lit(True)
    for c in on:
        same = same & left[c].eqNullSafe(renamed[f"__right_{c}"])
    return left.join(renamed, same, "left").drop(*[f"__right_{c}" for c in on])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` labelled documents of each class as (doc_id, text, label).

    The ids are chosen by hash, so reruns agree. An id labelled both ways counts as 0;
    one that several documents share brings all of them.
    """
    one_each = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    order = F.xxhash64(F.col("doc_id"), F.lit(17))
    bad, good = (one_each.where(F.col("label") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1))
    return docs.select("doc_id", "text").join(F.broadcast(bad.union(good)), "doc_id")
