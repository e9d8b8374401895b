"""Header CSV files: read with inferred types, read with a declared schema, write.

Files follow RFC 4180 quoting: a field holding the separator or a quote is quoted, and
a quote inside it is doubled. Cells keep their exact text (no trimming); an empty field
is NULL and a quoted empty field is the empty string.

Declared-schema reads do their own typing instead of the reader's per-type parsers, so
the rule for "this cell fits its type" is explicit, independent of session settings,
and shared by the typed load and the bad-row quarantine:

* int, bigint (and the other integer types): an optional sign then digits, no spaces,
  within the type's range;
* double, float, decimal: a decimal number (optional exponent) without thousands
  separators or spaces, or ``NaN`` (not for decimal);
* date: ``yyyy-MM-dd``; timestamp: ``yyyy-MM-dd HH:mm:ss`` in session local time;
* boolean: ``true`` or ``false`` in any letter case;
* text: every value fits.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from functools import reduce
from urllib.parse import unquote

from functools import reduce
from urllib.parse import unquote

from functools import reduce
from urllib.parse import unquote

from functools import reduce
from urllib.parse import unquote

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tablekit.sources.tables import quote

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # No cell can hold this character, so only an empty field without quotes is NULL.
    "nullValue": "\u0000",
}

_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
_DECIMAL_TEXT = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
_DOUBLE_TEXT = r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _reader(spark: SparkSession, line_breaks: bool):
    return spark.read.options(**CSV_OPTIONS, multiLine=str(line_breaks).lower(), mode="FAILFAST")


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             sampling_ratio: float = 1.0, line_breaks: bool = False) -> DataFrame:
    """Read a header CSV; names from the header, types inferred from the values unless
    ``schema`` is given. Inference reads the data once more (a ``sampling_ratio`` below
    1 reads a sample instead).

    Quotes make no difference to types: an empty cell, quoted or not, is NULL in every
    column but text ones, where a quoted empty cell is the empty string. So exports that
    quote every cell load like files without quotes.

    ``line_breaks`` allows line breaks inside quoted cells; each file is then read by one
    task. Without it such a cell breaks its row, and a row with another number of cells
    than the header is an error.
    """
    types = schema or _inferred(spark, path, sampling_ratio, line_breaks)
    cells = csv_cells(spark, path, line_breaks, types.names)
    return cells.select(*[_filled(f.name, f.dataType) for f in types.fields])


def _inferred(spark: SparkSession, path: str | list[str], sampling_ratio: float = 1.0, line_breaks: bool = False) -> StructType:
    reader = _reader(spark, line_breaks).option("inferSchema", "true").option("samplingRatio", str(sampling_ratio))
    return reader.csv(path).schema


def _filled(name: str, dtype: DataType) -> Column:
    """A text cell as ``dtype``; empty cells of other types than text are NULL."""
    cell = F.col(quote(name))
    return (cell if isinstance(dtype, StringType) else F.nullif(cell, F.lit("")).cast(dtype)).alias(name)


def csv_by_header(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of header CSV files whose columns differ, in order or in number.

    Every cell comes under the name in its own file's header; columns that a file lacks
    are NULL in its rows. Columns stand in the order in which the files with the most
    columns have them, then the others' additional ones. A column has one type, inferred
    from its cells in all files, with empty cells as in :func:`csv_scan`.

    One more pass over the lines finds the header of each file. Files with equal headers
    are then read together, so the number of reads is that of different headers.
    """
    first = F.col("_metadata.file_block_start") == 0
    lines = spark.read.text(path).where(first).select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row")
    )
    headers = lines.groupBy("file").agg(F.min_by("value", "row").alias("header"))
    alike = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    groups = []
    for files in sorted([unquote(f) for f in r["files"]] for r in alike):
        types = _inferred(spark, files)
        groups.append((csv_cells(spark, files, names=types.names), types))
    groups.sort(key=lambda g: -len(g[1].fields))
    names = list(dict.fromkeys(name for _, types in groups for name in types.names))
    one_type = {name: _common_type([(cells, types[name].dataType) for cells, types in groups if name in types.names], name)
                for name in names}
    rows = [cells.select(*[_filled(n, one_type[n]) if n in types.names else F.lit(None).cast(one_type[n]).alias(n) for n in names])
            for cells, types in groups]
    return reduce(DataFrame.unionAll, rows)


def _common_type(found: list[tuple[DataFrame, DataType]], name: str) -> DataType:
    """The type that holds a column's cells in all files: a wider number, or a timestamp
    for dates and timestamps, else text. Files without any value do not count."""
    kinds = {dtype for _, dtype in found}
    if len(kinds) > 1 and StringType() in kinds:
        # A column without values is inferred as text.
        cell = F.col(quote(name))
        kinds = {t for cells, t in found if t != StringType() or cells.where(cell != "").limit(1).count()}
    for wider in ([IntegerType(), LongType(), DoubleType()], [DateType(), TimestampType()]):
        if kinds <= set(wider):
            return max(kinds, key=wider.index)
    return kinds.pop() if len(kinds) == 1 else StringType()


def _single_column_csv(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """The text cells of a one-column header CSV, read line by line, an empty line being a
    NULL cell (the CSV reader skips such lines).

    The header is the first line of each file: among the lines of a file's first block,
    the one with the least row id. Those ids (one per file) are broadcast and removed.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
    )
    headers = lines.where(F.col("__block") == 0).groupBy("__file").agg(F.min("__row").alias("__row"))
    data = lines.join(F.broadcast(headers.select("__row")), "__row", "left_anti")
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    parsed = F.from_csv(F.col("value"), f"{quote(name)} string", options)
    return data.select(parsed.alias("__cells")).select("__cells.*")


def csv_cells(spark: SparkSession, path: str | list[str], line_breaks: bool = False, names: list[str] | None = None) -> DataFrame:
    """Read a header CSV with every cell as text (no inference pass); ``line_breaks`` as
    in :func:`csv_scan`. ``names`` replaces the header's, which is then not looked up."""
    reader = _reader(spark, line_breaks)
    names = names or reader.csv(path).columns
    if len(names) == 1 and not line_breaks:
        return _single_column_csv(spark, path, names[0])
    return reader.schema(StructType([StructField(n, StringType()) for n in names])).csv(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as header CSV under ``path``, replacing it; NULL is an empty field."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").csv(path)


def typed_cell(cell: Column, dtype: DataType) -> tuple[Column, Column]:
    """(typed value, fits) for one text cell under the module's fit rules.

    ``fits`` is true for NULL cells; the value is NULL whenever the cell does not fit.
    """
    if isinstance(dtype, StringType):
        return cell, F.lit(True)
    if isinstance(dtype, (IntegerType, LongType, ShortType, ByteType)):
        value = F.when(cell.rlike(_INTEGER_TEXT), cell.try_cast(dtype))
    elif isinstance(dtype, (DoubleType, FloatType)):
        value = F.when(cell.rlike(_DOUBLE_TEXT), cell.try_cast(dtype))
    elif isinstance(dtype, DecimalType):
        value = F.when(cell.rlike(_DECIMAL_TEXT), cell.try_cast(dtype))
    elif isinstance(dtype, BooleanType):
        lowered = F.lower(cell)
        value = F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    elif isinstance(dtype, DateType):
        value = F.when(cell.rlike(_DATE_TEXT), F.try_to_date(cell, "yyyy-MM-dd"))
    elif isinstance(dtype, TimestampType):
        value = F.when(cell.rlike(_TIMESTAMP_TEXT), F.try_to_timestamp(cell, F.lit("yyyy-MM-dd HH:mm:ss")))
    else:
        value = cell.try_cast(dtype)
    return value.cast(dtype), cell.isNull() | value.isNotNull()


def _typed_columns(cells: DataFrame, schema: StructType) -> list[tuple[str, Column, Column]]:
    if len(cells.columns) != len(schema.fields):
        raise ValueError(f"the file has {len(cells.columns)} columns, the schema {len(schema.fields)}")
    out = []
    for cell_name, field in zip(cells.columns, schema.fields):
        value, fits = typed_cell(F.col(quote(cell_name)), field.dataType)
        out.append((field.name, value, fits))
    return out


def typed_load(cells: DataFrame, schema: StructType) -> DataFrame:
    """Type every cell by ``schema`` (matched by position); a cell that does not fit
    becomes NULL and the rest of its row is kept."""
    return cells.select([value.alias(name) for name, value, _ in _typed_columns(cells, schema)])


def csv_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a header CSV with a declared schema; cells that do not fit become NULL."""
    return typed_load(csv_cells(spark, path), schema)


def classify_rows(cells: DataFrame, schema: StructType, bad_col: str = "bad_columns") -> DataFrame:
    """Typed columns plus ``bad_col``: names of the non-fitting cells, in schema order
    (empty for a good row), and ``__cells``, the row's original text cells."""
    typed = _typed_columns(cells, schema)
    bad = F.array_compact(F.array(*[F.when(~fits, F.lit(name)) for name, _, fits in typed]))
    raw = F.struct(*[F.col(quote(c)).alias(c) for c in cells.columns])
    return cells.select(*[value.alias(name) for name, value, _ in typed], bad.alias(bad_col), raw.alias("__cells"))
