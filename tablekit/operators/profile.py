"""Table profiles: count, mean, standard deviation, minimum and maximum of every column.

All statistics are aggregates with partial aggregation in every task, so one small row of
each is merged at the end. Deviations are taken around the mean in a second pass over the
numeric columns, which keeps them exact for large values with a small spread.

Rules per column type:

* numbers: non-null count, mean, sample standard deviation (NULL below two values),
  minimum, maximum; NaN sorts above every number and makes mean and deviation NaN;
* text: count; mean and deviation over the values that read as numbers (see
  :mod:`tablekit.functions.numbers`); minimum and maximum in binary UTF-8 order;
* booleans, dates and timestamps: count, minimum and maximum; timestamps print as
  ``yyyy-MM-dd HH:mm:ss`` with fraction digits only when non-zero;
* anything else (arrays, maps, structs, binary): count only.

Every cell is text. Columns are renamed to positions while aggregating, so names such
as ``summary`` or ``a.b`` cannot clash or be misread, and the real names are restored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablekit.functions.numbers import number_or_null
from tablekit.sources.tables import quote

STATISTICS = ("count", "mean", "stddev", "min", "max")
ROWS = "__rows"
_ORDERED = (BooleanType, DateType, TimestampType, TimestampNTZType)


def _positional(df: DataFrame, columns: Sequence[str] | None, label_col: str) -> tuple[DataFrame, list[str]]:
    names = list(columns) if columns is not None else list(df.columns)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}")
    if label_col in names:
        raise ValueError(f"column {label_col!r} clashes with the label column; pass another label_col")
    return df.select([F.col(quote(n)).alias(f"c{i}") for i, n in enumerate(names)]), names


# Columns per generated aggregate; at most four statistics each.
COLUMN_BATCH = 20


def _column_stats(field: StructField, value: Column | None) -> tuple[dict[str, Column], dict[str, Column]]:
    """Per-column statistics but the deviation, as (fixed-width aggregates, text min/max).

    Fixed-width aggregates fit a compiled hash aggregate; text minimum and maximum need
    a buffer of variable size, which only the slower sort-based aggregate offers, so
    they are computed apart and only for text columns.
    """
    c = F.col(field.name)
    dt = field.dataType
    none = F.lit(None).cast("string")
    fixed = {"count": F.count(c)}
    text = {}
    fixed["mean"] = F.avg(value) if value is not None else none
    if isinstance(dt, (NumericType, *_ORDERED)):
        fixed["min"], fixed["max"] = F.min(c), F.max(c)
    elif isinstance(dt, StringType):
        text["min"], text["max"] = F.min(c), F.max(c)
    else:
        fixed["min"], fixed["max"] = none, none
    return fixed, text


def _collect_cells(aggregates: list[DataFrame]) -> dict[str, str | None]:
    """The cells of one-row results by column name, as text, fetched in one job as narrow
    (name, value) pairs."""
    pairs = None
    for one_row in aggregates:
        narrow = one_row.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v"))
                               for c in one_row.columns]))
        )
        pairs = narrow if pairs is None else pairs.unionAll(narrow)
    return {row["k"]: row["v"] for row in pairs.collect()} if aggregates else {}


def _cells(positional: DataFrame, batch: int | None = None, numbers: bool = False) -> dict[str, str | None]:
    """Every profile cell, keyed ``<stat>_<i>``, plus the row count under ``__rows``. With
    ``numbers`` also how many values of each column have been averaged, and the ``offset``
    of their mean from its rounded value.

    Text that reads as a number is converted once per value in a projection. Wide tables
    are aggregated in batches of ``batch`` columns so each generated aggregate stays
    small; on columnar storage each batch reads only its own columns. The first job
    finds all but the deviations; the second takes those of the numeric columns, as
    doubles minus the column's mean.
    """
    batch = batch or COLUMN_BATCH
    fields = positional.schema.fields
    values = {}
    for i, f in enumerate(fields):
        if isinstance(f.dataType, StringType):
            values[i] = f"v{i}"
        elif isinstance(f.dataType, NumericType):
            values[i] = f.name
    prepared = positional.select(
        *[F.col(f.name) for f in fields],
        *[number_or_null(F.col(fields[i].name)).alias(v) for i, v in values.items() if v != fields[i].name],
    )
    aggregates = [prepared.agg(F.count(F.lit(1)).alias(ROWS))]
    for start in range(0, len(fields), batch):
        fixed_exprs, text_exprs = [], []
        for i in range(start, min(start + batch, len(fields))):
            fixed, text = _column_stats(fields[i], F.col(values[i]) if i in values else None)
            if numbers:
                fixed["numbers"] = F.count(values[i]) if i in values else F.lit(0)
            fixed_exprs += [expr.alias(f"{stat}_{i}") for stat, expr in fixed.items()]
            text_exprs += [expr.alias(f"{stat}_{i}") for stat, expr in text.items()]
        aggregates.append(prepared.agg(*fixed_exprs))
        if text_exprs:
            aggregates.append(positional.agg(*text_exprs))
    cells = _collect_cells(aggregates)
    means = {i: float(cells[f"mean_{i}"]) for i in values if cells[f"mean_{i}"] is not None}
    from_mean = {i: F.col(values[i]).cast("double") - F.lit(mean if math.isfinite(mean) else 0.0) for i, mean in means.items()}
    deviations = [F.stddev_samp(c).alias(f"stddev_{i}") for i, c in from_mean.items()]
    if numbers:
        deviations += [F.avg(c).alias(f"offset_{i}") for i, c in from_mean.items() if math.isfinite(means[i])]
    second = [prepared.agg(*deviations[at : at + batch]) for at in range(0, len(deviations), batch)]
    return dict.fromkeys((f"stddev_{i}" for i in range(len(fields)))) | cells | _collect_cells(second)


def profile_with_row_count(df: DataFrame, columns: Sequence[str] | None = None,
                           label_col: str = "summary") -> tuple[int, list[Row], StructType]:
    """Profile ``df`` and return (row count, the five rows, their schema).

    The statistics are a fixed number of cells per column, so bringing them to the
    driver costs the same whatever the table's size (Spark's own ``describe`` does the
    same); the row count comes with them.
    """
    positional, names = _positional(df, columns, label_col)
    cells = _cells(positional)
    rows = [Row(*([stat] + [cells[f"{stat}_{i}"] for i in range(len(names))])) for stat in STATISTICS]
    schema = StructType([StructField(label_col, StringType())] + [StructField(n, StringType()) for n in names])
    return int(cells[ROWS]), rows, schema


def mergeable_profile(df: DataFrame) -> DataFrame:
    """One row a column, from which :func:`merged_profile` makes profiles of several tables
    together: position, name, type, ``n`` values, ``numbers`` averaged, their ``mean``, its
    ``offset`` (what rounding took from it) and ``stddev``, and the texts of the least and
    the greatest value."""
    positional, names = _positional(df, None, "")
    cells = _cells(positional, numbers=True)
    rows = []
    for i, (name, kind) in enumerate(df.dtypes):
        moments = [float(v) if (v := cells.get(f"{stat}_{i}")) is not None else None for stat in ("mean", "offset", "stddev")]
        rows.append((i, name, kind, int(cells[f"count_{i}"]), int(cells[f"numbers_{i}"]), *moments, cells[f"min_{i}"], cells[f"max_{i}"]))
    schema = "position int, name string, type string, n long, numbers long, mean double, offset double, stddev double, low string, high string"
    return df.sparkSession.createDataFrame(rows, schema)


def merged_profile(parts: DataFrame, label_col: str = "summary") -> DataFrame:
    """The profile of all rows behind ``parts``, the rows of any number of
    :func:`mergeable_profile` results, as if profiled at once.

    Squared distances from the common mean add up from each part's own deviation and the
    distance of its mean, so nothing is subtracted from a large sum.
    """
    column = Window.partitionBy("name")
    # Means are taken from one of them, as large means with a small spread differ in few digits.
    origin = F.min("mean").over(column)
    parts = parts.withColumn("origin", origin).withColumn("mean", F.col("mean") - F.col("origin") + F.coalesce("offset", F.lit(0.0)))
    centre = F.sum(F.col("mean") * F.col("numbers")).over(column) / F.nullif(F.sum("numbers").over(column), F.lit(0))
    centred = parts.withColumn("centre", centre)
    squares = F.coalesce(F.pow("stddev", F.lit(2)) * (F.col("numbers") - 1), F.lit(0.0)) + F.col("numbers") * F.pow(F.col("mean") - F.col("centre"), F.lit(2))
    merged = None
    for kind in sorted(r[0] for r in parts.select("type").distinct().collect()):
        # Only values of the column's own type compare rightly.
        low, high = (F.col(c) if kind == "string" else F.col(c).cast(kind) for c in ("low", "high")) if _has_order(kind) else (F.lit(None),) * 2
        one = centred.where(F.col("type") == kind).groupBy("name").agg(
            F.min("position").alias("position"),
            F.sum("n").cast("string").alias("count"),
            F.max(F.col("origin") + F.col("centre")).cast("string").alias("mean"),
            F.when(F.sum("numbers") > 1, F.sqrt(F.sum(squares) / (F.sum("numbers") - 1))).cast("string").alias("stddev"),
            F.min(low).cast("string").alias("min"),
            F.max(high).cast("string").alias("max"),
        )
        merged = one if merged is None else merged.unionAll(one)
    columns = merged.orderBy("position", "name").collect()
    rows = [(stat, *[c[stat] for c in columns]) for stat in STATISTICS]
    schema = StructType([StructField(c, StringType()) for c in (label_col, *[c["name"] for c in columns])])
    return parts.sparkSession.createDataFrame(rows, schema)


def _has_order(kind: str) -> bool:
    return not kind.startswith(("array", "map", "struct", "binary"))


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None, label_col: str = "summary") -> DataFrame:
    """The five-row profile of ``df``: ``label_col`` then one text column per column.

    Computed when called (as Spark's ``describe`` is); the result is a small local
    table of five rows.
    """
    _, rows, schema = profile_with_row_count(df, columns, label_col)
    return df.sparkSession.createDataFrame(rows, schema)


def approx_percentiles(df: DataFrame, quantiles: Sequence[float] = (0.25, 0.5, 0.75),
                       columns: Sequence[str] | None = None, accuracy: int = 10000,
                       label_col: str = "summary") -> DataFrame:
    """Approximate quantiles of the numeric columns, one row per quantile (``25%`` ...).

    Each estimate is a value of the column whose rank is within ``1/accuracy`` of the
    requested one (a mergeable sketch, combined across tasks); an all-null column gives
    NULL. Cells are text, to extend a profile.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)] if columns is None \
        else list(columns)
    qs = [float(q) for q in quantiles]
    agg = df.agg(
        *[F.percentile_approx(F.col(quote(n)), qs, accuracy).alias(f"q{i}") for i, n in enumerate(names)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f"{q * 100:g}%").alias(label_col),
                *[F.get(F.col(f"q{i}"), j).cast("string").alias(f"c{i}") for i in range(len(names))],
            )
            for j, q in enumerate(qs)
        ]
    )
    return agg.select(F.inline(rows)).toDF(label_col, *names)


def approx_column_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: an estimate of its number of distinct non-null values (HyperLogLog++,
    relative standard deviation ``rsd``); 0 when the column is all NULL.

    The table is read once and unpivoted on the fly into (column name, 64-bit hash of
    the value) pairs, which feed one sketch per column name. A wide one-row aggregate
    with a large sketch per column generates code too big to compile well; one
    grouped sketch stays small, and partial sketches are merged after the shuffle.
    """
    names = list(df.columns)

    def hashable(field: StructField) -> Column:
        c = F.col(quote(field.name))
        # Maps have no hash; their entries, sorted, identify them.
        return F.array_sort(F.map_entries(c)) if isinstance(field.dataType, MapType) else c

    pairs = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.when(F.col(quote(f.name)).isNotNull(), F.xxhash64(hashable(f))).alias("__hash"),
            )
            for f in df.schema.fields
        ]
    )
    counts = df.select(F.inline(pairs)).groupBy("column_name").agg(
        F.approx_count_distinct("__hash", rsd).cast("long").alias("n_distinct")
    )
    # Every column gets a row, also for an empty table (one row per column: a small side).
    all_names = df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    return F.broadcast(all_names).join(counts, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0).cast("long")).alias("n_distinct")
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``n``, the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))
