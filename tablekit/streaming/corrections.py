"""Totals per account as a sum of changes, so that a correction takes back exactly what the
version before it had added.

Amounts are added up as decimals, and NaN and infinite ones are counted, as neither rounding
nor NaN could be taken back from a sum of doubles. Amounts that fit no common decimal are
added up apart by their size, in units of that size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.packed import items_of, valid_amounts
from tablekit.operators.versions import BASKET_VERSION_ORDER

_EXACT = "decimal(28,10)"
# Units for other amounts. Being constants, they give an amount the same decimal each time.
_UNITS = [float(f"1e{9 * k}") for k in range(-32, 35)]
_SUMS = ("n_records", "n_items", "exact", "inexact", "n_nan", "n_plus", "n_minus")


def total_changes(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    """How the records of ``batch`` change the totals per account, given the ``earlier``
    versions of records: a record's greatest version so far is taken back and its new one
    added; a version that is no greater changes nothing."""
    version = F.struct(*BASKET_VERSION_ORDER)
    known = earlier.join(batch.select("record_id").distinct(), "record_id", "left_semi")
    both = batch.select("record_id", version.alias("new"), F.lit(None).cast(batch.select(version).schema[0].dataType).alias("old"))
    both = both.union(known.select("record_id", version, version))
    changed = both.groupBy("record_id").agg(F.max("new").alias("new"), F.max("old").alias("old")).where("not new <=> old")
    signed = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull(), F.struct(F.lit(sign).alias("sign"), F.col(c).alias("v"))) for c, sign in (("new", 1), ("old", -1))])
    )
    rows = changed.select(F.explode(signed).alias("s")).select("s.sign", "s.v.account_id", "s.v.line")
    amounts = F.filter(valid_amounts(items_of(F.col("line"))), lambda a: a.isNotNull())
    items = rows.select("sign", "account_id", F.posexplode_outer(amounts).alias("pos", "amount"))
    amount, sign, infinity = F.col("amount"), F.col("sign"), float("inf")
    exact = F.when(F.abs(amount) < 1e17, amount.try_cast(_EXACT))
    fits = F.coalesce(exact.cast("double") == amount, F.lit(False))
    finite = F.abs(amount) < infinity
    parts = {
        "n_records": F.coalesce("pos", F.lit(0)) == 0,
        "n_items": amount.isNotNull(),
        "n_nan": F.isnan(amount),
        "n_plus": amount == infinity,
        "n_minus": amount == -infinity,
    }
    sums = {name: F.sum(F.when(held, sign).otherwise(0)) for name, held in parts.items()}
    sums["exact"] = F.coalesce(F.sum(F.when(fits, F.when(sign > 0, exact).otherwise(-exact))), F.lit(0)).cast("decimal(38,10)")
    units = F.array(*[F.lit(u) for u in _UNITS])
    size = F.greatest(F.size(F.filter(units, lambda u: u <= F.abs(amount))) - 1, F.lit(0))
    items = items.withColumn("size", F.when(finite & ~fits, size))
    scaled = (amount / F.get(units, F.col("size"))).cast("decimal(28,18)")
    sums["inexact"] = F.coalesce(F.sum(F.when(sign > 0, scaled).otherwise(-scaled)), F.lit(0)).cast("decimal(38,18)")
    return items.groupBy("account_id", "size").agg(*[sums[name].alias(name) for name in _SUMS])


def current_totals(changes: DataFrame) -> DataFrame:
    """The totals per account that all ``changes`` add up to: n_records, n_items and total
    (0 without items, NaN if one is NaN). Accounts without a record have no row."""
    by_size = changes.groupBy("account_id", "size").agg(*[F.sum(name).alias(name) for name in _SUMS])
    unit = F.get(F.array(*[F.lit(u) for u in _UNITS]), F.coalesce("size", F.lit(0)))
    in_full = by_size.withColumn("inexact", F.when(F.col("inexact") == 0, 0.0).otherwise(F.col("inexact").cast("double") * unit))
    summed = in_full.groupBy("account_id").agg(*[F.sum(name).alias(name) for name in _SUMS]).where("n_records > 0")
    total = (
        F.when((F.col("n_nan") > 0) | ((F.col("n_plus") > 0) & (F.col("n_minus") > 0)), F.lit(float("nan")))
        .when(F.col("n_plus") > 0, F.lit(float("inf")))
        .when(F.col("n_minus") > 0, F.lit(float("-inf")))
        .otherwise(F.col("exact").cast("double") + F.col("inexact"))
    )
    return summed.select("account_id", "n_records", "n_items", total.alias("total"))
