"""Names that differ by a slip or two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(text: Column) -> Column:
    """``text`` without each of its characters in turn."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))


def name_matches(names: DataFrame, id_col: str, name_col: str, most: int = 2) -> DataFrame:
    """Pairs of rows whose names are at most ``most`` insertions, deletions or replacements
    of one character apart: ``id_col`` (the lesser), ``other_id`` and ``distance``.

    Two such names have a text in common that either becomes by leaving out at most
    ``most`` characters. Names meet by the hashes of these texts, so only close ones are
    compared, whatever words most names share. Equal names are compared once. NULL and
    empty names match nothing.
    """
    rows = names.select(F.col(id_col).alias("id"), F.col(name_col).alias("name")).where("name <> ''")
    shorter = [F.array("name")]
    for _ in range(most):
        shorter.append(F.array_distinct(F.flatten(F.transform(shorter[-1], _without_one))))
    hashes = F.array_distinct(F.transform(F.flatten(F.array(*shorter)), lambda text: F.xxhash64(text)))
    variants = rows.select("name").distinct().select("name", F.explode(hashes).alias("variant"))
    # A name has some hundred variants, so they are far larger than the names, from whose size
    # Spark would decide to broadcast them.
    other = variants.withColumnRenamed("name", "other").hint("merge")
    close = (
        variants.join(other, "variant").where("name < other").select("name", "other").distinct()
        .withColumn("distance", F.levenshtein("name", "other", most)).where("distance >= 0")
    )
    right = rows.toDF("other_id", "other")
    different = rows.join(close, "name").join(right, "other")
    equal = rows.join(right, F.col("name") == F.col("other")).where("id < other_id").withColumn("distance", F.lit(0))
    pairs = different.select("id", "other_id", "distance").unionAll(equal.select("id", "other_id", "distance"))
    return pairs.select(F.least("id", "other_id").alias(id_col), F.greatest("id", "other_id").alias("other_id"), "distance")
