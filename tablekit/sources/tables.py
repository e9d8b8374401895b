"""Reading stored tables: Parquet files by path and catalog tables by name.

Zone-less timestamps are taken as session-local wall-clock times, so every timestamp a
job returns is a plain ``timestamp`` whatever the file's annotation; the displayed value
does not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def session_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``timestamp_ntz`` column to ``timestamp`` (same wall-clock value)."""
    if not any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        [
            F.col(quote(f.name)).cast("timestamp").alias(f.name)
            if isinstance(f.dataType, TimestampNTZType)
            else F.col(quote(f.name))
            for f in df.schema.fields
        ]
    )


def quote(name: str) -> str:
    """Back-quote a column name so dots and odd characters are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def table_file(tables_dir: str, name: str) -> str:
    """Path of the Parquet file or folder holding table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet at ``path`` with session-local timestamps."""
    return session_timestamps(spark.read.parquet(path))


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return read_parquet(spark, table_file(tables_dir, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by name (``db.name`` or ``name``)."""
    return session_timestamps(spark.read.table(name))


def same_table(spark: SparkSession, a: str, b: str) -> bool:
    """Whether two names mean one existing table, as the session resolves them."""
    if a == b:
        return True
    if not (spark.catalog.tableExists(a) and spark.catalog.tableExists(b)):
        return False
    found = [spark.catalog.getTable(name) for name in (a, b)]
    full = [".".join([t.catalog or "", *(t.namespace or []), t.name]) for t in found]
    if spark.conf.get("spark.sql.caseSensitive") != "true":
        full = [name.lower() for name in full]
    return full[0] == full[1]
