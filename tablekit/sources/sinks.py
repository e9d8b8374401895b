"""Saving DataFrames as catalog tables: whole-table overwrite and partitioned layouts.

All writes replace the whole table (old partitions included). Partitioned writes first
ask adaptive execution to rebalance rows by the partition columns, so each partition
value lands in a few large files instead of one small file per task and value; skewed
values are split across tasks rather than piled into one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablekit.sources.tables import quote

# Characters the JVM's String.trim removes from both ends: every code point up to space.
_JVM_TRIM = "".join(chr(i) for i in range(33))

ALL_COLUMNS = "*"
ROW_COLUMN = "_row"


def jvm_trim(text: str) -> str:
    """Trim like ``String.trim``: remove code points up to U+0020 from both ends."""
    return text.strip(_JVM_TRIM)


def jvm_trimmed(text: Column) -> Column:
    """As :func:`jvm_trim`, for a column."""
    return F.regexp_replace(text, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def parse_partition_spec(spec: str | None) -> list[str] | str:
    """Turn a partition spec into column names.

    ``""`` (or None) means unpartitioned and gives ``[]``; ``"*"`` gives ``"*"`` (every
    column); otherwise the spec is split at every comma and each name trimmed. An empty
    name is an error.
    """
    if spec is None or spec == "":
        return []
    if spec == ALL_COLUMNS:
        return ALL_COLUMNS
    names = [jvm_trim(part) for part in spec.split(",")]
    if any(name == "" for name in names):
        raise ValueError(f"partition spec {spec!r} holds an empty column name")
    return names


OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession) -> Iterator[None]:
    """Within the block, an overwriting insert into a partitioned table replaces only
    the partitions it writes (the writer option is not passed on by ``insertInto``)."""
    previous = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, previous)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Insert ``df`` into partitioned ``table``, replacing only the partitions that
    ``df`` holds rows for; columns are matched by name."""
    spark = df.sparkSession
    columns = spark.table(table).columns
    with dynamic_partition_overwrite(spark):
        df.select(*[F.col(quote(c)) for c in columns]).write.mode("overwrite").insertInto(table)


def replace_partitions(rows: DataFrame, table: str, partition: str) -> None:
    """Replace the partitions of ``table`` that ``rows`` holds, making the table if need be."""
    rows = rows.hint("rebalance", F.col(quote(partition)))
    if rows.sparkSession.catalog.tableExists(table):
        overwrite_partitions(rows, table)
    else:
        rows.write.partitionBy(partition).saveAsTable(table)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Create ``table`` from ``df`` or wholly replace it (unpartitioned)."""
    df.write.mode("overwrite").saveAsTable(table)


def check_partition_values(df: DataFrame, names: list[str]) -> None:
    """Refuse (ValueError) partition columns that hold the empty string: a partition's
    folder name cannot tell it from NULL."""
    texts = [n for n in names if n in df.columns and isinstance(df.schema[n].dataType, StringType)]
    if texts:
        found = df.agg(*[F.bool_or(F.col(quote(n)) == "").alias(f"c{i}") for i, n in enumerate(texts)]).first()
        if empty := [n for n, held in zip(texts, found) if held]:
            raise ValueError(f"partition column(s) {empty} hold the empty string, which would read back as NULL")


def write_partitioned(df: DataFrame, table: str, columns: list[str] | str, checked: bool = False) -> None:
    """Replace ``table`` with ``df`` partitioned by ``columns`` (a list, or a spec string).

    Partition columns move to the end of the schema in the given order. A name that is
    not a column of ``df`` fails before anything is written, and so does an empty string
    among the partition values (``checked=True`` when the caller has looked already).
    """
    names = parse_partition_spec(columns) if isinstance(columns, str) else list(columns)
    if names == ALL_COLUMNS:
        raise ValueError("use write_partitioned_all for the '*' spec")
    if not names:
        overwrite_table(df, table)
        return
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"unknown partition column(s) {unknown}; columns are {df.columns}")
    if len(set(names)) != len(names):
        raise ValueError(f"partition column repeated in {names}")
    if not checked:
        check_partition_values(df, names)
    (
        df.hint("rebalance", *[F.col(quote(n)) for n in names])
        .write.mode("overwrite")
        .partitionBy(*names)
        .saveAsTable(table)
    )


def check_partition_count(df: DataFrame, max_partitions: int) -> int:
    """Number of distinct rows of ``df``, refusing (ValueError) more than ``max_partitions``.

    Stops counting at ``max_partitions + 1``.
    """
    names = [F.col(quote(n)) for n in df.columns]
    n_distinct = df.select(names).distinct().limit(max_partitions + 1).count()
    if n_distinct > max_partitions:
        raise ValueError(
            f"more than max_partitions={max_partitions} distinct rows: partitioning by every column "
            f"would make a directory for each"
        )
    return n_distinct


def write_partitioned_all(df: DataFrame, table: str, max_partitions: int = 1000, checked: bool = False) -> None:
    """Replace ``table`` with ``df`` partitioned by every one of its columns.

    A table must keep at least one data column, so a constant ``_row`` int column (always
    1) is added; each input row then becomes one ``_row`` value inside the directory of its
    values, duplicates included. Every distinct row is a directory, so the write is
    refused, before anything is written, when there are more than ``max_partitions``
    distinct rows (``checked=True`` when the caller has already counted them).
    """
    if ROW_COLUMN in df.columns:
        raise ValueError(f"input already has a column named {ROW_COLUMN}")
    names = list(df.columns)
    if not checked:
        check_partition_count(df, max_partitions)
    with_row = df.select(F.lit(1).cast("int").alias(ROW_COLUMN), *[F.col(quote(n)) for n in names])
    write_partitioned(with_row, table, names, checked)
