"""CSV load jobs without inferred types: cells as text, and a bad-row quarantine."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.sources.csv import classify_rows, csv_by_header, csv_cells
from tablekit.sources.sinks import overwrite_table


def load_text_cells(spark: SparkSession, path: str, table: str, line_breaks: bool = False) -> None:
    """Save a header CSV as ``table``, replacing it, every cell as the text in the file.
    ``line_breaks`` allows line breaks inside quoted cells."""
    overwrite_table(csv_cells(spark, path, line_breaks), table)


def load_changed_columns(spark: SparkSession, folder: str, table: str) -> None:
    """Save a folder of header CSV files as ``table``, replacing it, each cell under the
    column that its own file's header names; see :func:`tablekit.sources.csv.csv_by_header`."""
    overwrite_table(csv_by_header(spark, folder), table)


def load_changed_columns(spark: SparkSession, folder: str, table: str) -> None:
    """Save a folder of header CSV files as ``table``, replacing it, each cell under the
    column that its own file's header names; see :func:`tablekit.sources.csv.csv_by_header`."""
    overwrite_table(csv_by_header(spark, folder), table)


def load_changed_columns(spark: SparkSession, folder: str, table: str) -> None:
    """Save a folder of header CSV files as ``table``, replacing it, each cell under the
    column that its own file's header names; see :func:`tablekit.sources.csv.csv_by_header`."""
    overwrite_table(csv_by_header(spark, folder), table)


def load_changed_columns(spark: SparkSession, folder: str, table: str) -> None:
    """Save a folder of header CSV files as ``table``, replacing it, each cell under the
    column that its own file's header names; see :func:`tablekit.sources.csv.csv_by_header`."""
    overwrite_table(csv_by_header(spark, folder), table)


def load_changed_columns(spark: SparkSession, folder: str, table: str) -> None:
    """Save a folder of header CSV files as ``table``, replacing it, each cell under the
    column that its own file's header names; see :func:`tablekit.sources.csv.csv_by_header`."""
    overwrite_table(csv_by_header(spark, folder), table)


def load_changed_columns(spark: SparkSession, folder: str, table: str) -> None:
    """Save a folder of header CSV files as ``table``, replacing it, each cell under the
    column that its own file's header names; see :func:`tablekit.sources.csv.csv_by_header`."""
    overwrite_table(csv_by_header(spark, folder), table)


def quarantine_csv(spark: SparkSession, path: str, schema: StructType, clean_table: str,
                   quarantine_table: str, id_column: str | None = None) -> None:
    """Load a header CSV by ``schema``: rows whose cells all fit go, typed, to
    ``clean_table``; every other row goes to ``quarantine_table`` as its id cell's text
    (``id_column``, by default the first column) and the names of the non-fitting
    columns in schema order. Each data line lands in exactly one of the two.

    The file is read once for each of the two writes, so nothing is kept in between.
    """
    cells = csv_cells(spark, path)
    id_cell = id_column or cells.columns[0]
    id_name = schema.fields[cells.columns.index(id_cell)].name
    classified = classify_rows(cells, schema)
    good = F.size("bad_columns") == 0
    overwrite_table(classified.where(good).select(*[f.name for f in schema.fields]), clean_table)
    bad = classified.where(~good).select(F.col("__cells").getField(id_cell).alias(id_name), "bad_columns")
    overwrite_table(bad, quarantine_table)
