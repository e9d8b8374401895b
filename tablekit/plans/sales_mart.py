"""A sales table by day, region and product, kept current run by run.

Every run adds its delivered rows to a history table and then works out anew the days that
they touch: those of the new rows and of every earlier version of the same records. So a
correction takes a record's old items out, wherever they were. Nothing in the history is
replaced but what the same run wrote before, so a run that was stopped can be repeated.

The history is stored in buckets of the record id. All that is looked up in it goes by that id,
so its rows are read where they lie and not shuffled again in every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.packed import valid_items
from tablekit.operators.versions import latest_versions
from tablekit.session import checkpoint_root
from tablekit.sources.sinks import jvm_trimmed, overwrite_partitions, replace_partitions

RUN = "_run"
# A bucket of the history is read by one task.
BUCKETS = 64


def _remember(rows: DataFrame, history: str) -> None:
    """Replace the runs of ``history`` that ``rows`` holds, making the table if need be."""
    rows = rows.repartition(BUCKETS, "record_id")
    if rows.sparkSession.catalog.tableExists(history):
        overwrite_partitions(rows, history)
    else:
        rows.write.partitionBy(RUN).bucketBy(BUCKETS, "record_id").saveAsTable(history)


def refresh_sales(spark: SparkSession, delivered: DataFrame, run: str, accounts: DataFrame, history: str, mart: str) -> None:
    """Take the rows ``delivered`` in ``run`` into ``history`` and bring ``mart`` up to date.

    Runs may come in any order and cut the deliveries anywhere; repeating one changes
    nothing. ``accounts`` gives each account's region, trimmed and in lower case.
    """
    _remember(latest_versions(delivered).withColumn(RUN, F.lit(run)), history)
    checkpoint_root(spark)
    versions = spark.table(history)
    day = F.to_date("event_time")
    new = versions.where(F.col(RUN) == run).select("record_id")
    touched = versions.join(new, "record_id", "left_semi").select(day.alias("day")).distinct().checkpoint()
    touched = F.broadcast(touched)
    # Records with any version in those days; the latest one may lie in another day.
    same_day = day.eqNullSafe(F.col("day"))
    candidates = versions.join(touched, same_day, "left_semi").select("record_id").distinct()
    latest = latest_versions(versions.drop(RUN).join(candidates, "record_id", "left_semi"))
    current = latest.join(touched, same_day, "left_semi").withColumn("day", day)
    sold = (
        valid_items(current, ["day", "account_id"])
        .groupBy("day", "account_id", "product")
        .agg(F.count("*").alias("n_items"), F.sum("amount").alias("total"))
    )
    regions = accounts.select("account_id", F.lower(jvm_trimmed(F.col("region_code"))).alias("region"))
    sales = (
        sold.join(regions, "account_id", "left")
        .groupBy("region", "product", "day")
        .agg(F.sum("n_items").alias("n_items"), F.sum("total").alias("total"))
    )
    # A row without items for each day replaces days that have no sales left.
    marks = touched.selectExpr("cast(null as string) region", "cast(null as string) product", "day", "0L n_items", "0D total")
    replace_partitions(sales.unionByName(marks), mart, "day")


def sales(spark: SparkSession, mart: str) -> DataFrame:
    """The sales of ``mart``: day, region, product, n_items and total."""
    return spark.table(mart).where("n_items > 0").select("day", "region", "product", "n_items", "total")
