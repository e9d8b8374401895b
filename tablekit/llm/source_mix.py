"""Mix document sources to target weights by repeating and thinning documents.

Each source has a target number of words. Its repetition rate is target / size; every
document is emitted floor(rate) times, plus one more copy with the probability of the
rate's fraction, decided by a seeded hash of the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.common import cut_lineage, join_small, n_words

# Seeds tried for each source; the one whose sampled copies come nearest its target wins.
DRAWS = 16


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``sizes`` (source, source_size: one row per source) with ``target`` words.

    Sources in code-point order, NULL last, take ``weights`` in turn, repeating. Together
    they share ``share`` times all sizes; no target passes ``most`` times its source's
    size, and what is above is shared again by weight.

    That is filling vessels to one level: target = min(level * weight, cap). With the
    sources ordered by cap / weight, assuming that exactly the first i are full gives a
    level that is never above the true one, and one i hits it, so the level is the
    greatest of them. The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("__fill", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("__rank") % len(weights) + 1).cast("int"))
    ranked = (
        sizes.withColumn("__rank", F.row_number().over(order) - 1)
        .withColumn("__weight", weight)
        .withColumn("__cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("__fill", F.col("__cap") / F.col("__weight"))
    )
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("__cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("__weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    return (
        ranked.withColumn("__level", (wanted - full_before) / weight_left)
        .withColumn("__level", F.max("__level").over(everything))
        .withColumn("target", F.least(F.col("__level") * F.col("__weight"), F.col("__cap")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with ``size``, ``source_size``, ``target`` and
    ``copies``: how often the mix takes each document. :func:`emit_copies` repeats them.

    A hash of id and text decides the extra copy, so reruns agree. Each source uses that
    one of :data:`DRAWS` seeds whose total comes nearest its target. NULL or empty texts
    have size 0 and are emitted by the same rule; NULL sources form one source; repeated
    rows get the same decision. Columns of ``docs`` with the names of the added ones are
    replaced. An empty table gives an empty mix.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    sized = cut_lineage(docs.select("source", n_words(F.col("text")).alias("size"), key.alias("__key")))
    targets = cut_lineage(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    ).withColumn("__rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    base = F.floor("__rate")

    def extra(seed):
        uniform = F.pmod(F.xxhash64(F.col("__key"), seed), F.lit(1 << 40)) / F.lit(float(1 << 40))
        return (uniform < F.col("__rate") - base).cast("long")

    taken = [F.sum(F.col("size") * (base + extra(F.lit(s)))).alias(f"__taken{s}") for s in range(DRAWS)]
    drawn = join_small(sized, targets, ["source"]).groupBy("source").agg(F.first("target").alias("target"), *taken)
    nearest = F.array_min(
        F.array(*[F.struct(F.abs(F.col(f"__taken{s}") - F.col("target")), F.lit(s).alias("seed")) for s in range(DRAWS)])
    )["seed"]
    seeds = drawn.select("source", nearest.alias("__seed"))
    chosen = cut_lineage(join_small(targets, seeds, ["source"]))
    return (
        join_small(docs, chosen, ["source"])
        .withColumns({"__key": key, "size": n_words(F.col("text"))})
        .withColumn("copies", (base + extra(F.col("__seed"))).cast("int"))
        .drop("__key", "__rate", "__seed")
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Each document of :func:`mix_sources` as many times as the mix takes it, without the
    added columns."""
    columns = [F.col(f"`{c}`") for c in mixed.columns if c not in ("size", "source_size", "target", "copies")]
    return mixed.where("copies > 0").select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("__copy")).drop("__copy")
