"""Merge the small files of a partitioned table into few large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.session import checkpoint_root
from tablekit.sources.sinks import overwrite_partitions
from tablekit.sources.tables import quote


def data_files(spark: SparkSession, table: str, partition: str) -> DataFrame:
    """(partition, path, bytes, n_rows) of every data file of ``table``."""
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes")]
    return spark.table(table).select(quote(partition), *place).groupBy(partition, "path", "bytes").agg(F.count("*").alias("n_rows"))


def compact_partitions(spark: SparkSession, table: str, partition: str, file_bytes: int = 128 << 20) -> DataFrame:
    """Merge the files of each partition value of ``table`` into at most its size divided
    by ``file_bytes``, rounded up; return ``partition``, n_rows, files_before and
    files_after.

    Whole files are joined: each goes to the new file that its start, counted in bytes
    within the partition, falls into. Partitions that have few enough files are neither
    read nor written. Spark writes the new files aside and removes the old ones only when
    all are complete. Rows stay the same, repeated ones included.
    """
    checkpoint_root(spark)
    files = data_files(spark, table, partition).checkpoint()
    own = Window.partitionBy(partition)
    start = F.coalesce(F.sum("bytes").over(own.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select(
        quote(partition),
        "path",
        F.floor(start / file_bytes).alias("__file"),
        (F.count("*").over(own) > F.ceil(F.sum("bytes").over(own) / file_bytes)).alias("__many"),
    )
    merged = placed.where("__many").checkpoint()
    if n_new := merged.select(quote(partition), "__file").distinct().count():
        plan = merged.select(F.col("path").alias("__path"), "__file")
        # Named partition values keep the others out of the scan.
        values = [r[0] for r in merged.select(quote(partition)).distinct().collect()]
        own_days = F.col(quote(partition)).isin([v for v in values if v is not None])
        if None in values:
            own_days = own_days | F.col(quote(partition)).isNull()
        rows = spark.table(table).where(own_days).withColumn("__path", F.col("_metadata.file_path")).join(plan, "__path")
        # One task writes each new file, as all of its rows share a partition value and number.
        overwrite_partitions(rows.repartition(n_new, F.col(quote(partition)), F.col("__file")), table)
        spark.catalog.refreshTable(table)
    counted = [
        found.groupBy(partition).agg(F.sum("n_rows").alias("n_rows"), F.count("*").cast("int").alias(name))
        for found, name in ((files, "files_before"), (data_files(spark, table, partition), "files_after"))
    ]
    after = counted[1].select(F.col(quote(partition)).alias("__value"), "files_after")
    same = F.col(quote(partition)).eqNullSafe(F.col("__value"))
    return counted[0].join(after, same).select(quote(partition), "n_rows", "files_before", "files_after")
