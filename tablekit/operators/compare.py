"""Compare two versions of a keyed table cell by cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.sources.tables import quote


def table_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """One row per difference between two versions with the same columns and unique keys:
    ``key``, ``change``, ``column_name``, ``old_value`` and ``new_value``.

    ``added`` and ``removed`` rows name no column; ``changed`` ones give both cells as
    text. NULL equals only NULL and NaN equals NaN.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(f"the versions differ in their columns: {sorted(set(old.columns) ^ set(new.columns))}")
    rest = [c for c in old.columns if c != key]
    sides = [
        df.select(F.col(quote(key)).alias(f"{side}_key"), F.struct(F.lit(True), *[F.col(quote(c)) for c in rest]).alias(side))
        for side, df in (("old", old), ("new", new))
    ]
    joined = sides[0].join(sides[1], F.col("old_key").eqNullSafe(F.col("new_key")), "full")

    def change(kind, name=None, before=None, after=None):
        return F.struct(
            F.lit(kind).alias("change"),
            F.lit(name).cast("string").alias("column_name"),
            F.lit(before).cast("string").alias("old_value"),
            F.lit(after).cast("string").alias("new_value"),
        )

    cells = [(c, F.col("old")[c], F.col("new")[c]) for c in rest]
    changed = F.array_compact(F.array(*[F.when(~a.eqNullSafe(b), change("changed", c, a, b)) for c, a, b in cells]))
    found = (
        F.when(F.col("old").isNull(), F.array(change("added")))
        .when(F.col("new").isNull(), F.array(change("removed")))
        .otherwise(changed)
    )
    return joined.select(F.coalesce("old_key", "new_key").alias(key), F.explode(found).alias("d")).select(quote(key), "d.*")
