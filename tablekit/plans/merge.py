"""Merge record versions into a table that keeps the latest version of each id.

Without a transactional table format there is no MERGE statement, so the target is
laid out in hash buckets of the key and, within them, by the merge that wrote the rows
(``_bucket`` and ``_merge`` partition columns). A merge reads only the buckets the
incoming rows touch (partition pruning), picks the latest version per key over old and new
rows, adds them as new partitions and drops the old ones once the new are complete. A merge
that is stopped in between loses nothing: until it is repeated, some keys have both rows.
Untouched buckets are never rewritten. The latest version per key is picked with map-side
partial aggregation (a key delivered very many times is reduced inside every task before
any shuffle); the surviving rows, one per key, are then shuffled by bucket, small buckets
whole and large ones split over tasks. Picking the latest version depends only on the set
of rows, so replaying a batch, or merging batches in any order, leaves the same table.

``buckets`` sets the unit of rewrite: size it so one bucket is a comfortable file
(about a gigabyte) for the table's expected size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.versions import BASKET_VERSION_ORDER, latest_versions
from tablekit.sources.tables import quote, table_scan

BUCKET = "_bucket"
MERGE = "_merge"
BUCKETS_PROPERTY = "tablekit.merge.buckets"


def bucket_of(key: str, buckets: int):
    """The bucket column for ``key``: a stable hash modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _latest_by_bucket(rows: DataFrame, key: str, order) -> DataFrame:
    """Latest version per key (pre-aggregated map-side), then one row per key
    clustered by bucket for the write."""
    latest = latest_versions(rows, key, [BUCKET, *order]).select(*rows.columns)
    return latest.hint("rebalance", F.col(BUCKET))


def stored_buckets(spark: SparkSession, table: str, default: int) -> int:
    """The bucket count that ``table`` was made with."""
    found = spark.sql(f"SHOW TBLPROPERTIES {table}").where(F.col("key") == BUCKETS_PROPERTY).first()
    return int(found["value"]) if found else default


def merge_latest(spark: SparkSession, updates: DataFrame, table: str, key: str = "record_id",
                 order=BASKET_VERSION_ORDER, buckets: int = 64) -> None:
    """Merge ``updates`` into ``table`` keeping the latest version per ``key``.

    ``buckets`` counts when the table is made; later merges use the count stored with it.
    """
    exists = spark.catalog.tableExists(table)
    if exists:
        buckets = stored_buckets(spark, table, buckets)
    incoming = updates.withColumn(BUCKET, bucket_of(key, buckets))
    this_merge = F.lit(uuid.uuid4().hex)
    if not exists:
        merged = _latest_by_bucket(incoming, key, order).withColumn(MERGE, this_merge)
        merged.write.mode("overwrite").partitionBy(BUCKET, MERGE).saveAsTable(table)
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")
        return
    # The touched bucket numbers: at most ``buckets`` small ints.
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]
    if not touched:
        return
    current = spark.table(table).where(F.col(BUCKET).isin(touched))
    # Each bucket has one older partition, and one more for every merge that was stopped.
    replaced = current.select(BUCKET, MERGE).distinct().collect()
    combined = current.drop(MERGE).unionByName(incoming)
    merged = _latest_by_bucket(combined, key, order).withColumn(MERGE, this_merge)
    merged.select(*[quote(c) for c in spark.table(table).columns]).write.insertInto(table)
    if replaced:
        old = ", ".join(f"PARTITION ({BUCKET} = {bucket}, {MERGE} = '{merge}')" for bucket, merge in replaced)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {old}")


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a merged table, without its bookkeeping columns."""
    return table_scan(spark, table).drop(BUCKET, MERGE)
