"""Running totals for accounts of any size, and how monthly sales changed afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.packed import count_present, items_of, sum_present, valid_amounts
from tablekit.operators.versions import BASKET_VERSION_ORDER, latest_versions
from tablekit.session import checkpoint_root

_RANGE, _BEFORE = "__range", "__before"


def finite_amounts(line: Column) -> Column:
    """The finite amounts of a packed record's items."""
    return F.filter(valid_amounts(items_of(line)), lambda a: a.isNotNull() & (F.abs(a) < float("inf")))


def running_totals(rows: DataFrame, key: str, order: list[str], amount: str, total: str = "running_total") -> DataFrame:
    """``rows`` with ``total``, the sum of ``amount`` over the rows of the same ``key`` up to
    and including this one in ``order``, which must tell the rows of a key apart.

    Rows are cut into sorted ranges of about equal size, so a key with very many rows is
    summed in several tasks. Only the first key of a range can have begun in an earlier
    one; what it had by then is one number a range, which is broadcast and added.
    """
    checkpoint_root(rows.sparkSession)
    cut = rows.repartitionByRange(key, *order).withColumn(_RANGE, F.spark_partition_id()).checkpoint()
    within = Window.partitionBy(_RANGE, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    parts = cut.groupBy(key, _RANGE).agg(F.sum(amount).alias("__sum"))
    earlier = Window.partitionBy(key).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    begun = parts.select(F.col(key).alias("__key"), F.col(_RANGE).alias("__in"), F.sum("__sum").over(earlier).alias(_BEFORE))
    begun = F.broadcast(begun.where(F.col(_BEFORE).isNotNull()))
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.col(_RANGE) == F.col("__in"))
    summed = cut.withColumn(total, F.sum(amount).over(within)).join(begun, same, "left")
    return summed.withColumn(total, F.col(total) + F.coalesce(_BEFORE, F.lit(0.0))).drop(_RANGE, "__key", "__in", _BEFORE)


def account_statements(records: DataFrame) -> DataFrame:
    """Every record's latest version as a line of its account's statement: account_id,
    event_time, record_id, ``amount`` (of its items with a finite amount) and
    ``running_total`` by time, then record. Rows without an account or a time are left out."""
    latest = latest_versions(records.select("record_id", *BASKET_VERSION_ORDER)).where("account_id is not null and event_time is not null")
    lines = latest.select("account_id", "event_time", "record_id", sum_present(finite_amounts(F.col("line"))).alias("amount"))
    return running_totals(lines, "account_id", ["event_time", "record_id"], "amount")


def sales_revisions(records: DataFrame) -> DataFrame:
    """Sales by calendar month as known at the end of every month in which rows came in:
    known_month, sales_month (NULL for records without a time), n_records, n_items and total.

    A record's version counts from the month in which it came until a later month brings
    another. Versions are summed by these two months first, so that only a few rows are
    repeated for every month in between.
    """
    known = F.trunc("received_at", "month").alias("known")
    version = F.max(F.struct(*BASKET_VERSION_ORDER)).alias("v")
    by_month = records.groupBy("record_id", known).agg(version)
    until = F.lead("known").over(Window.partitionBy("record_id").orderBy("known"))
    amounts = finite_amounts(F.col("v.line"))
    spans = (
        by_month.select("known", until.alias("until"), F.trunc("v.event_time", "month").alias("sales_month"), amounts.alias("amounts"))
        .groupBy("known", "until", "sales_month")
        .agg(F.count("*").alias("records"), F.sum(count_present(F.col("amounts"))).alias("items"), F.sum(sum_present(F.col("amounts"))).alias("sum"))
    )
    # One row a calendar month, whatever the number of records.
    months = F.broadcast(records.select(F.trunc("received_at", "month").alias("known_month")).distinct())
    counts = (F.col("known") <= F.col("known_month")) & (F.col("until").isNull() | (F.col("known_month") < F.col("until")))
    return spans.join(months, counts).groupBy("known_month", "sales_month").agg(
        F.sum("records").alias("n_records"), F.sum("items").cast("long").alias("n_items"), F.sum("sum").alias("total")
    )
