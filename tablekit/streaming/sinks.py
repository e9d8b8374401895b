"""Exactly-once table writers for ``foreachBatch``.

A micro-batch may run again after a restart (its output was written but its commit was
not recorded). Every writer here is therefore idempotent per batch id:

* :func:`append_batch` overwrites the table partition ``_batch=<id>`` (dynamic partition
  overwrite), so a replayed batch replaces its own earlier output instead of adding a
  second copy;
* :func:`merge_batch` merges rows by key into a table that keeps, per key, the row of
  the latest batch; merging the same batch twice leaves the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.plans.merge import BUCKET, MERGE, merge_latest
from tablekit.sources.sinks import overwrite_partitions

BATCH = "_batch"
DAY = "_day"


def append_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Append ``batch`` to ``table`` as partition ``_batch=batch_id``, replacing that
    partition if the batch is being replayed."""
    spark = batch.sparkSession
    rows = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
    if spark.catalog.tableExists(table):
        overwrite_partitions(rows, table)
    else:
        rows.write.mode("overwrite").partitionBy(BATCH).saveAsTable(table)


def stored_before(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """The rows that :func:`append_batch` stored in ``table`` for other batches, with the
    columns of ``batch``; none if there is no table yet."""
    spark = batch.sparkSession
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], batch.schema)
    return spark.table(table).where(F.col(BATCH) != batch_id).select(*batch.columns)


def append_new_rows(batch: DataFrame, batch_id: int, table: str, time: str) -> None:
    """Append the distinct rows of ``batch`` that ``table`` lacks. Rows are stored by the
    day of ``time``, and only the days that the batch holds are read. What an earlier try
    of the same batch wrote is left out of the comparison and replaced."""
    spark = batch.sparkSession
    day = F.to_date(time)
    new = batch.distinct()
    if spark.catalog.tableExists(table):
        days = [r[0] for r in batch.select(day).distinct().collect()]
        same_days = F.col(DAY).isin([d for d in days if d]) | (F.col(DAY).isNull() & F.lit(None in days))
        stored = spark.table(table).where(same_days & (F.col(BATCH) != batch_id))
        new = batch.subtract(stored.select(*batch.columns))
    rows = new.withColumns({DAY: day, BATCH: F.lit(batch_id).cast("long")})
    if spark.catalog.tableExists(table):
        overwrite_partitions(rows, table)
    else:
        rows.write.mode("overwrite").partitionBy(DAY, BATCH).saveAsTable(table)


def merge_batch(batch: DataFrame, batch_id: int, table: str, key: str | Sequence[str], buckets: int = 8) -> None:
    """Merge ``batch`` into ``table`` by ``key``: per key, the row from the latest batch
    id wins (ties, which only a replay produces, hold equal rows). Aggregate tables
    (one row per product or hour) are small, so few buckets suffice."""
    if not isinstance(key, str):
        raise ValueError("merge_batch takes a single key column")
    # The merge reads the batch twice; computing it again would repeat the aggregation.
    rows = batch.withColumn(BATCH, F.lit(batch_id).cast("long")).persist()
    ordered_rest = [c for c in rows.columns if c not in (key, BATCH)]
    try:
        merge_latest(batch.sparkSession, rows, table, key=key, order=[BATCH, *ordered_rest], buckets=buckets)
    finally:
        rows.unpersist()


def read_appended(table_df: DataFrame) -> DataFrame:
    """A table written by this module, without its bookkeeping columns."""
    return table_df.drop(BATCH, DAY, BUCKET, MERGE)
