"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are spread over shards by a vantage-point tree: every inner node compares a
fingerprint's Hamming distance to its vantage point with a threshold. Two fingerprints
within the radius have distances to any point that differ by the radius at most, so a
fingerprint that near a boundary goes to both sides, and every close pair meets in a
shard. Shards search their fingerprints exactly.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablekit.llm.common import cut_lineage, words_of
from tablekit.llm.components import components

SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of the text's word shingles, A-Z lower-cased: a bit is set where
    more than half of the shingles' hashes have it. A text of fewer words is one shingle;
    no words give 0."""
    words = [w.lower() for w in words_of(text)] if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint_of` as a bigint column with the same bits."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def _distances(values: np.ndarray, point) -> np.ndarray:
    return np.bitwise_count(values ^ point)


def grow_tree(sample: np.ndarray, leaf: int, radius: int) -> list[tuple]:
    """A vantage-point tree over sampled fingerprints as rows (vantage point, threshold,
    left child, right child); a leaf is a negative child number.

    Each node takes the candidate point whose median distance splits the sample with the
    fewest points near the boundary, and stays a leaf when that would hardly part them,
    as within one large group of near copies.
    """
    nodes: list[tuple] = []
    leaves = 0
    waiting = [(sample, None, 0)]
    while waiting:
        points, parent, side = waiting.pop()
        best = None
        for vantage in points[:: max(1, len(points) // 8)][:8] if len(points) > leaf else ():
            d = _distances(points, vantage)
            for threshold in {int(np.median(d)), int(np.median(d)) - 1}:
                left, right = int((d <= threshold).sum()), int((d > threshold - radius).sum())
                if best is None or max(left, right) + left + right < best[0]:
                    best = (max(left, right) + left + right, vantage, threshold, d)
        if best is None or best[0] > 2.4 * len(points):
            leaves += 1
            me = -leaves
        else:
            _, vantage, threshold, d = best
            me = len(nodes)
            nodes.append([vantage, threshold, None, None])
            waiting += [(points[d <= threshold], me, 2), (points[d > threshold - radius], me, 3)]
        if parent is not None:
            nodes[parent][side] = me
    return [tuple(n) for n in nodes]


def shards_of(values: np.ndarray, tree: list[tuple], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``values``, shard) for every shard that each fingerprint belongs to."""
    found, waiting = [], [(np.arange(len(values)), 0 if tree else -1)]
    while waiting:
        rows, node = waiting.pop()
        if node < 0:
            found.append((rows, np.full(len(rows), -node)))
            continue
        vantage, threshold, left, right = tree[node]
        d = _distances(values[rows], vantage)
        waiting += [(rows[d <= threshold], left), (rows[d > threshold - radius], right)]
    return np.concatenate([r for r, _ in found]), np.concatenate([s for _, s in found])


def near_links(values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly what pairs within ``radius`` connect: each group of
    ``values`` as a star. Works outwards from one value at a time, so memory stays
    linear and a group of n values gives n - 1 links."""
    left, starts, ends = np.sort(values), [], []
    while len(left) > 1:
        start, left = left[0], left[1:]
        edge = [start]
        while edge and len(left):
            near = _distances(left, edge.pop()) <= radius
            if near.any():
                reached, left = left[near], left[~near]
                edge.extend(reached)
                starts.append(np.full(len(reached), start))
                ends.append(reached)
    empty = [np.array([], dtype=values.dtype)]
    return np.concatenate(starts or empty), np.concatenate(ends or empty)


def split_links(values: np.ndarray, radius: int, leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`near_links`, for shards of any size: a large one is split by a tree of its
    own first, so that the work stays nearly in proportion."""
    tree = grow_tree(values, leaf, radius) if len(values) > 4 * leaf else []
    if not tree:
        return near_links(values, radius)
    rows, parts = shards_of(values, tree, radius)
    order = np.argsort(parts, kind="stable")
    cuts = np.flatnonzero(np.diff(parts[order])) + 1
    links = [near_links(values[own], radius) for own in np.split(rows[order], cuts)]
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def similar_fingerprints(prints: DataFrame, radius: int = 2, leaf: int = 4096, sample: int = 50_000) -> DataFrame:
    """``prints`` (fp: distinct fingerprints) to links (a, b) that connect all pairs within
    ``radius`` bits.

    The tree is grown on up to ``sample`` fingerprints chosen by hash, scaled so that a
    shard holds about ``leaf`` of all; every fingerprint is then placed and searched. Where
    the sample is too small for that, the shards' own tasks split them further.
    """
    total = prints.count()
    picked = np.array(
        [r[0] for r in prints.orderBy(F.xxhash64("fp", F.lit(5)), "fp").limit(sample).collect()], dtype=np.int64
    ).view(np.uint64)
    tree = grow_tree(picked, max(8, int(leaf * len(picked) / max(total, 1))), radius)

    def place(batches):
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64).view(np.uint64)
            rows, shards = shards_of(values, tree, radius)
            yield pd.DataFrame({"shard": shards, "fp": values[rows].view(np.int64)})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        a, b = split_links(shard["fp"].to_numpy(np.int64).view(np.uint64), radius, leaf)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return prints.select("fp").mapInPandas(place, "shard long, fp long").groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` (doc_id, text) to (doc_id, fp, group_fp, component_id), one row per document.

    Documents whose fingerprints differ in ``radius`` bits or fewer are linked;
    ``component_id`` is the smallest doc_id reachable by links and ``group_fp`` one
    fingerprint that names the component. NULL, empty and blank texts share fingerprint
    0 and are linked like any other. NULL ids take part but never become a component_id
    unless the component has no other. Repeated rows each get a row; an empty table
    gives an empty result; other columns are ignored.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")))
    return prints.join(_groups(prints, radius), "fp").select("doc_id", "fp", "group_fp", "component_id")


def _groups(prints: DataFrame, radius: int) -> DataFrame:
    """(fp, group_fp, component_id) for each distinct fingerprint."""
    distinct = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")))
    roots = components(similar_fingerprints(distinct, radius)).withColumnRenamed("node", "fp")
    grouped = distinct.join(roots, "fp", "left").select("fp", "least_id", F.coalesce("root", "fp").alias("group_fp"))
    least = grouped.groupBy("group_fp").agg(F.min("least_id").alias("component_id"))
    return grouped.join(least, "group_fp").select("fp", "group_fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document left of each component: the one with its smallest
    doc_id. All columns stay as they are."""
    # Rows are chosen by the hashes of id and text, and texts joined by these, so that the
    # copies of one text, however many, never meet in one task.
    keys = {f"__key{i}": F.xxhash64(F.lit(i), F.col("doc_id").isNull(), "doc_id", "text") for i in (0, 1)}
    prints = cut_lineage(docs.select("doc_id", *[k.alias(c) for c, k in keys.items()], fingerprint(F.col("text"), shingle).alias("fp")))
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *keys)).alias("least")
    groups = _groups(prints, radius).select("fp", "group_fp")
    chosen = prints.groupBy("fp").agg(least).join(groups, "fp").groupBy("group_fp").agg(F.min("least").alias("least"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    kept = docs.withColumns(keys).join(chosen.select(*[f"least.{c}" for c in keys]), [*keys], "left_semi")
    return kept.dropDuplicates([*keys]).select(*columns)
