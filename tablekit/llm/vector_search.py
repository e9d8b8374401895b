"""Exact top-k search by inner product over a pivot-distance index.

One more component gives all vectors the same length, so that the greatest inner products
belong to the nearest vectors. Every vector is keyed by its nearest pivot and its distance
to it; sorted by that distance, a pivot's vectors form rings. A query first searches the
ring around its own key, then the rings that the triangle inequality cannot rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.common import cut_lineage

LAST = 2**63 - 1  # stands for a NULL id, which comes last among ties


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vectors`` (vec_id, embedding) with components floor(``scale`` * x) as ``v``, and a
    ``row`` number. Vectors that are NULL or hold a NULL or non-finite component are left
    out."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    scaled = F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return vectors.where(x.isNotNull() & finite).select(
        F.coalesce("vec_id", F.lit(LAST)).cast("long").alias("vec_id"), scaled.alias("v"), F.monotonically_increasing_id().alias("row")
    )


def _matrix(column, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled with zeros."""
    found = np.zeros((len(column), width), dtype=np.int64)
    for i, values in enumerate(column):
        found[i, : len(values)] = values
    return found


def _products(a: np.ndarray, b: np.ndarray, length: float) -> np.ndarray:
    """Exact inner products: doubles hold whole numbers up to 2**53."""
    if length < 2**52:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _distances(v: np.ndarray, height: np.ndarray, pivots: np.ndarray, tops: np.ndarray) -> np.ndarray:
    """Distances to the pivots, with the extra component ``height``."""
    v, pivots = v.astype(float), pivots.astype(float)
    squares = (v**2).sum(1) + height**2
    to = (pivots**2).sum(1) + tops**2
    return np.sqrt(np.maximum(0, squares[:, None] + to - 2 * (v @ pivots.T + np.outer(height, tops))))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id; ``ids`` ascend."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        kept = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))]


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, pivots: int = 32) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query`` (over vec_id), its
    ``k`` highest inner products with all other rows: query_id, rank (from 1), vec_id,
    score; ties to the smaller vec_id, NULL last. Fewer rows give fewer results.

    Components are made whole by :func:`whole_vectors`, which also says which vectors take
    no part; shorter vectors count as filled with zeros; a repeated row is another row.
    An empty table gives an empty result; other columns are ignored.
    """
    rows = cut_lineage(whole_vectors(vectors, scale))
    squares = F.aggregate("v", F.lit(0.0), lambda s, c: s + c.cast("double") * c)
    facts = rows.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"), F.max(squares).alias("length")).first()
    n, width, length = facts["n"], facts["width"] or 0, facts["length"] or 0.0
    chosen = rows.orderBy(F.xxhash64("v", F.lit(11)), "v").limit(pivots).select("v").collect()
    points = _matrix([r["v"] for r in chosen], width)
    tops = np.sqrt(np.maximum(0, length - (points.astype(float) ** 2).sum(1)))

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            v = _matrix(batch["v"], width)
            height = np.sqrt(np.maximum(0, length - (v.astype(float) ** 2).sum(1)))
            away = _distances(v, height, points, tops)
            pivot = away.argmin(1) if len(points) else np.zeros(len(v), int)
            yield batch.assign(pivot=pivot, distance=away[np.arange(len(v)), pivot])

    keyed = cut_lineage(rows.mapInPandas(key, "vec_id long, v array<long>, row long, pivot long, distance double"))
    rings = _rings(keyed, max(256, min(8192, n // 64)), np.sqrt(length))
    first, last = rings["low"].to_numpy(), rings["high"].to_numpy()
    owner, parts = rings["pivot"].to_numpy(np.int64), rings["parts"].to_numpy(np.int64)
    start = np.concatenate([[0], np.cumsum(parts)])  # shard numbers of each ring's parts

    def shelve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ring = np.zeros(len(batch), np.int64)
            for pivot in batch["pivot"].unique():
                own, mine = np.flatnonzero(owner == pivot), (batch["pivot"] == pivot).to_numpy()
                ring[mine] = own[np.searchsorted(last[own], batch["distance"].to_numpy()[mine])]
            yield batch.assign(shard=start[ring] + batch["row"].to_numpy() % parts[ring])[["shard", "vec_id", "row", "v"]]

    shelved = keyed.mapInPandas(shelve, "shard long, vec_id long, row long, v array<long>")
    asked = keyed.where(F.col("vec_id") != LAST).where(is_query).select("vec_id", "row", "v", "pivot", "distance")

    def visit(batches: Iterator[pd.DataFrame], later: bool) -> Iterator[pd.DataFrame]:
        """Rows for the shards that each query visits: first those of its nearest ring,
        ``later`` all others that may hold a score as high as ``least``."""
        for batch in batches:
            q = _matrix(batch["v"], width)
            own = (q.astype(float) ** 2).sum(1)
            away = _distances(q, np.zeros(len(q)), points, tops)[:, owner]
            gap = np.maximum(0, np.maximum(away - last, first - away))
            nearest = gap.argmin(1)
            if later:
                most = (own[:, None] + length - gap**2) / 2
                chosen = most * (1 + 1e-9) + 1e-6 * (1 + length) >= batch["least"].to_numpy(float)[:, None]
                chosen[np.arange(len(q)), nearest] = False
            else:
                chosen = np.zeros(gap.shape, bool)
                chosen[np.arange(len(q)), nearest] = True
            query, ring = np.nonzero(chosen)
            copies = parts[ring]
            query, ring = np.repeat(query, copies), np.repeat(ring, copies)
            part = np.arange(len(ring)) - np.repeat(np.cumsum(copies) - copies, copies)
            visits = batch.iloc[query][["vec_id", "row", "v"]]
            yield visits.assign(shard=start[ring] + part)[["shard", "vec_id", "row", "v"]]

    def search(queries: pd.DataFrame, shelf: pd.DataFrame) -> pd.DataFrame:
        shelf = shelf.sort_values(["vec_id", "row"])
        ids, own, found = shelf["vec_id"].to_numpy(), shelf["row"].to_numpy(), []
        v = _matrix(shelf["v"], width)
        for at in range(0, len(queries) if len(shelf) else 0, 256):
            part = queries.iloc[at : at + 256]
            for query, row, scores in zip(part["vec_id"], part["row"], _products(_matrix(part["v"], width), v, length)):
                others = np.flatnonzero(own != row) if row in own else slice(None)
                best = _best(scores[others], ids[others], k)
                found.append(pd.DataFrame({"query_id": query, "row": row, "vec_id": ids[others][best], "other": own[others][best], "score": scores[others][best]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "row", "vec_id", "other", "score"], dtype="int64")

    def searched(queries: DataFrame, later: bool) -> DataFrame:
        visits = queries.mapInPandas(lambda batches: visit(batches, later), "shard long, vec_id long, row long, v array<long>")
        return visits.groupBy("shard").cogroup(shelved.groupBy("shard")).applyInPandas(search, "query_id long, row long, vec_id long, other long, score long")

    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id", "other")
    near = cut_lineage(searched(asked, False).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank"))
    # A query with k results has a score to beat; one with fewer visits every ring.
    least = near.groupBy("row").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("least"))
    again = asked.join(least, "row", "left").select("vec_id", "row", "v", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    both = near.unionByName(searched(again, True)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return both.select("query_id", F.col("rank").cast("int"), F.nullif("vec_id", F.lit(LAST)).alias("vec_id"), "score")


def _rings(keyed: DataFrame, size: int, radius: float) -> pd.DataFrame:
    """Rings of about ``size`` vectors around each pivot (pivot, low, high, parts), by
    distance. Fine rings of equal width are counted, then neighbours are joined; one that
    holds many vectors at nearly one distance is searched in ``parts``."""
    width = max(float(radius), 1e-9) / 256
    fine = keyed.groupBy("pivot", F.floor(F.col("distance") / width).alias("ring")).agg(
        F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high")
    )
    found: list[list] = []
    for r in fine.orderBy("pivot", "ring").collect():
        if found and found[-1][0] == r["pivot"] and found[-1][3] + r["n"] <= size:
            found[-1][2], found[-1][3] = r["high"], found[-1][3] + r["n"]
        else:
            found.append([r["pivot"], r["low"], r["high"], r["n"]])
    rings = pd.DataFrame(found, columns=["pivot", "low", "high", "n"])
    return rings.assign(parts=(rings["n"] // size + 1).astype("int64")) if len(rings) else rings.assign(parts=[])
