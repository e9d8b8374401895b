"""Tables laid out so that a filter on either of two columns reads few of their files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.tables import quote

_FILE = "__file"
STEPS = 1000  # quantiles from which cuts are taken


def _place(value: Column, cuts: Column, parts: Column) -> Column:
    """The part of ``value`` between sorted ``cuts``. A value on several cuts is spread over
    the parts between them, and NULL, which no range holds, over all."""
    low, high = (F.size(F.filter(cuts, test)) for test in (lambda c: c < value, lambda c: c <= value))
    # A value on one cut only ends the part below it.
    spread = F.greatest(high - low, F.lit(1))
    some = F.floor(F.rand(5) * 2**20).cast("int")
    return F.when(value.isNull(), some % parts).otherwise(low + some % spread)


def save_clustered(df: DataFrame, table: str, first: str, second: str, files: int = 64) -> None:
    """Replace ``table`` with ``df`` in ``files`` files of about equal size, each holding a
    range of ``first`` (a number, date or time) and within it a range of ``second``.

    About the square root of ``files`` ranges of ``first`` hold equally many rows; one that
    a very common value makes larger gets more files. A filter on one value then reads
    about the square root of ``files``, plus those that the value fills. Ranges come from
    approximate quantiles; what reaches the driver are ``files`` cuts.
    """
    a, b = F.col(quote(first)), F.col(quote(second))
    groups = max(1, round(files**0.5))
    cuts = df.select(F.percentile_approx(a, [i / groups for i in range(1, groups)] or [0.5], 10000)).first()[0] or []
    own = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts and groups > 1 else F.array().cast(f"array<{df.schema[first].dataType.simpleString()}>")
    n_groups = len(set(cuts)) + 1 if groups > 1 else 1
    dealt = df.withColumn("__group", _place(a, own, F.lit(n_groups)))
    steps = [i / STEPS for i in range(1, STEPS)]
    found = {r["__group"]: r for r in dealt.groupBy("__group").agg(F.count("*").alias("n"), F.percentile_approx(b, steps, 10000).alias("cuts")).collect()}
    rows = sum(r["n"] for r in found.values())
    # Files by share of the rows; the largest remainders get what is left.
    share = {g: r["n"] * files / rows for g, r in found.items()}
    number = {g: max(1, int(s)) for g, s in share.items()}
    for g in sorted(share, key=lambda g: number[g] - share[g])[: max(0, files - sum(number.values()))]:
        number[g] += 1
    start, file = 0, F.lit(0)
    for g, n in number.items():
        within = [found[g]["cuts"][round(i * STEPS / n) - 1] for i in range(1, n)] if found[g]["cuts"] else []
        inner = F.array(*[F.lit(c) for c in within]) if within else F.array().cast(f"array<{df.schema[second].dataType.simpleString()}>")
        file = F.when(F.col("__group") == g, start + _place(b, inner, F.lit(n))).otherwise(file)
        start += n
    placed = dealt.withColumn(_FILE, file.cast("int")).repartitionById(max(start, 1), F.col(_FILE))
    placed.drop("__group", _FILE).sortWithinPartitions(second).write.mode("overwrite").saveAsTable(table)


def files_by_lookup(spark: SparkSession, table: str, lookups: dict[str, str]) -> DataFrame:
    """For every value of the columns in ``lookups``: column_name, the value as text, the
    rows that have it and the number of files whose least and greatest value leave room for
    it. ``lookups`` maps a column to the type that is looked up, such as a time's date."""
    rows, found = spark.table(table), None
    values = {column: F.col(quote(column)).cast(kind) for column, kind in lookups.items()}
    # Two values a file and column.
    by_file = rows.groupBy(F.col("_metadata.file_path")).agg(*[f(v) for v in values.values() for f in (F.min, F.max)]).collect()
    for i, (column, value) in enumerate(values.items()):
        low, high = ([F.lit(r[1 + 2 * i + at]) for r in by_file if r[1 + 2 * i] is not None] for at in (0, 1))
        counts = rows.where(value.isNotNull()).groupBy(value.alias("v")).agg(F.count("*").alias("n_rows"))
        # Files that begin by then, less those that have ended before.
        room = F.size(F.filter(F.array(*low), lambda x: x <= F.col("v"))) - F.size(F.filter(F.array(*high), lambda x: x < F.col("v")))
        one = counts.select(F.lit(column).alias("column_name"), F.col("v").cast("string").alias("value"), "n_rows", room.alias("n_files"))
        found = one if found is None else found.unionAll(one)
    return found
