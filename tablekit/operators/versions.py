"""Operators over repeated deliveries of the same record: latest version, duplicates.

A record id may arrive several times: exact re-deliveries and corrections. The latest
version is picked by one aggregate per id over an ordered struct, which runs as a
partial aggregate in every task, so a record delivered many times is reduced before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.packed import items_of
from tablekit.sources.tables import quote

# Which version of a record wins: latest arrival, then the greatest line (NULL lowest,
# binary UTF-8 order), then the greatest source file, account id and basket time.
BASKET_VERSION_ORDER = ("received_at", "line", "source_file", "account_id", "event_time")


def latest_versions(df: DataFrame, key: str = "record_id",
                    order: Sequence[str] = BASKET_VERSION_ORDER) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (struct order; NULL lowest).

    Columns not in ``order`` are carried along and taken from the winning row. The
    choice depends only on the set of rows, so merging in any order or in batches, or
    merging the same rows twice, gives the same result.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    fields = list(dict.fromkeys(order)) + rest
    best = F.max(F.struct(*[F.col(quote(c)).alias(c) for c in fields])).alias("__best")
    return df.groupBy(F.col(quote(key)).alias(key)).agg(best).select(
        key, *[F.col("__best").getField(c).alias(c) for c in fields]
    ).select(*[quote(c) for c in df.columns])


def duplicate_record_report(df: DataFrame, key: str = "record_id", content: str = "line",
                            arrived: str = "received_at") -> DataFrame:
    """Ids delivered two or more times: rows, distinct contents (NULL counts as one
    value), first and last arrival."""
    c = F.col(content)
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))).cast("long").alias("n_lines"),
            F.min(arrived).alias("first_received"),
            F.max(arrived).alias("last_received"),
        )
        .where(F.col("n_rows") >= 2)
    )


def record_corrections(df: DataFrame, key: str = "record_id",
                       order: Sequence[str] = BASKET_VERSION_ORDER) -> DataFrame:
    """For each record delivered with two or more distinct lines (NULL counting as one
    line), compare its first and latest version item by item (by position in the
    line): items ``added`` (only in the latest), ``dropped`` (only in the first),
    ``replaced`` (both, different text) and ``kept``, plus ``n_versions``, the number of
    distinct lines. First and latest follow the version order (arrival time first).

    Both versions come from one aggregate per record, so their items are compared inside
    one row.
    """
    version = F.struct(*[F.col(quote(c)).alias(c) for c in order])
    per_record = df.groupBy(key).agg(
        F.min(version).alias("__first"),
        F.max(version).alias("__last"),
        (F.count_distinct("line") + F.max(F.col("line").isNull().cast("int"))).cast("long").alias("n_versions"),
    )
    first, last = items_of(F.col("__first.line")), items_of(F.col("__last.line"))
    both = F.least(F.size("__a"), F.size("__b"))
    kept = F.size(F.filter(F.zip_with("__a", "__b", lambda a, b: F.coalesce(a == b, F.lit(False))), lambda same: same))
    counts = {
        "added": F.size("__b") - both,
        "dropped": F.size("__a") - both,
        "replaced": both - kept,
        "kept": kept,
    }
    compared = per_record.where("n_versions >= 2").select(key, "n_versions", first.alias("__a"), last.alias("__b"))
    return compared.select(key, "n_versions", *[n.cast("long").alias(name) for name, n in counts.items()])
