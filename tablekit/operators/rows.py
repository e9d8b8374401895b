"""Row-level table operators: replication, ordered limits, sampling, de-duplication and
global positions in a sort order.

None of these sends rows through the Spark driver or gathers a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import checkpoint_root
from tablekit.sources.tables import quote

_COPY = "__copy"
_RANGE = "__range"
_PART = "__part"
_MONO = "__mono"
_COUNT = "__count"
_OFFSET = "__offset"


def replicate(df: DataFrame, times: int, spread: int | None = None) -> DataFrame:
    """Every row of ``df`` exactly ``times`` times, like a UNION ALL of ``times`` copies.

    Built as one scan that emits each row ``times`` times (``explode(sequence(...))``)
    instead of a union that scans the input ``times`` times. ``times`` below 1 is an
    error; note that ``sequence(1, 0)`` would silently give two copies, so it is checked.

    Emitting copies in place keeps the input's partitioning, so a small input read by
    a few tasks would have those few tasks write every copy. Where the input has fewer
    partitions than the cluster has task slots, the copy numbers are therefore cut into
    ``spread`` ranges first, and the (row, range) pairs are dealt out evenly over
    ``spread`` times the input's partitions: only ``rows x spread`` small pairs move,
    never the copies. ``spread`` 1 means no shuffle.
    """
    if isinstance(times, bool) or not isinstance(times, int):
        raise TypeError(f"times must be an int, got {times!r}")
    if times < 1:
        raise ValueError(f"times must be at least 1, got {times}")
    if times == 1:
        return df
    width = planned_partitions(df)
    if spread is None:
        spread = min(times, -(-df.sparkSession.sparkContext.defaultParallelism // max(1, width)))
    cols = [F.col(quote(c)) for c in df.columns]
    if spread <= 1:
        return df.select(*cols, F.explode(F.sequence(F.lit(1), F.lit(times))).alias(_COPY)).select(*cols)
    per_range = -(-times // spread)
    # Round-robin spreads the (row, range) pairs evenly; Spark sorts before a round-robin
    # shuffle, so a retried task gets the same pairs.
    ranges = df.select(*cols, F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias(_RANGE))
    first = F.col(_RANGE) * per_range + 1
    last = F.least(first + per_range - 1, F.lit(times))
    return (
        ranges.repartition(max(1, width) * spread)
        .where(first <= F.lit(times))
        .select(*cols, F.explode(F.sequence(first, last)).alias(_COPY))
        .select(*cols)
    )


def planned_partitions(df: DataFrame) -> int:
    """The number of partitions that ``df`` is planned with. Adaptive execution would run
    earlier shuffles to tell, so it is off while planning."""
    adaptive, conf = "spark.sql.adaptive.enabled", df.sparkSession.conf
    before = conf.get(adaptive)
    conf.set(adaptive, "false")
    try:
        return df.select("*").rdd.getNumPartitions()
    finally:
        conf.set(adaptive, before)


def limit_rows(df: DataFrame, n: int, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; in ``order_by`` order when given (a top-n: each task keeps
    only its own first ``n`` rows before they are merged)."""
    if n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row occurrence independently with probability ``fraction``.

    Repeatable: the same seed and the same input (and partitioning) keep the same rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs equal NULLs. Duplicates collapse map-side first, so
    a row repeated very many times costs one partial row per task. Spark cannot compare
    map columns; turn them into sorted entry arrays (``array_sort(map_entries(m))``)
    first."""
    return df.dropDuplicates()


def with_global_position(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``, the 1-based position of each row in the global ``order_by`` order.

    A window over the whole table would pull every row into one task. Instead the rows
    are range-partitioned and sorted inside each range, and each row's position is its
    range's offset plus its index inside the range. The ranges are written once to the
    shared checkpoint folder with each row's range and index as columns, so rows and
    counts always agree, however either is planned or run again. The offsets are one row
    per range and are broadcast back.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
        .checkpoint()
    )
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(_PART)
        .agg(F.count("*").alias(_COUNT))
        .select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))
    )
    index_in_part = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(_OFFSET) + index_in_part + 1).cast("long"))
        .drop(_PART, _MONO, _OFFSET)
    )


def first_n_with_position(df: DataFrame, order_by: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with their 1-based position.

    The top-n is taken per task and merged, so only ``n`` rows per task ever move; the
    position is then numbered over those ``n`` rows alone.
    """
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_by)).cast("long"))
