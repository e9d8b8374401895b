"""Hard negatives: for an anchor and each of its best matches of the same label, the rows
of other labels that score nearly as high.

Scores are inner products of whole numbers. Components are shifted to be non-negative, and
the components of several rows are packed into separate fields of one wide number. One
multiplication for each component of an anchor then scores all rows of the pack, and the
fields of the sum hold their exact scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.common import cut_lineage

WIDE = 53  # bits of a whole number that a double holds exactly
ROWS, ANCHORS = 8192, 4096  # in a block
AT_ONCE = 256  # anchors scored together
LAST = 2**63 - 1  # stands for a NULL id, which comes last among ties


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, ``anchors`` by ``rows``.

    A field must hold the greatest possible sum of shifted products. Where not even one
    such sum fits into a double, plain whole numbers multiply (and wrap beyond 64 bits).
    """
    width = rows.shape[1]
    if not (len(anchors) and len(rows) and width):
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = min(0, int(anchors.min())), min(0, int(rows.min()))
    most = width * (int(anchors.max()) - low_a) * (int(rows.max()) - low_r)
    field = max(1, most.bit_length())
    fields = WIDE // field
    if not fields:
        return anchors @ rows.T
    shifted = np.zeros((-(-len(rows) // fields) * fields, width))
    shifted[: len(rows)] = rows - low_r
    weights = 2.0 ** (field * np.arange(fields))
    packs = np.einsum("pfw,f->pw", shifted.reshape(-1, fields, width), weights)
    sums = ((anchors - low_a).astype(float) @ packs.T).astype(np.int64)
    parts = (sums[:, :, None] >> (field * np.arange(fields))) & ((1 << field) - 1)
    found = parts.reshape(len(anchors), -1)[:, : len(rows)]
    # (a - la)(r - lr) = ar - la r - lr a + la lr, summed over the components.
    return found + low_a * rows.sum(1) + low_r * anchors.sum(1)[:, None] - width * low_a * low_r


def _highest(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores of each row, ties to the smaller id."""
    least = np.iinfo(np.int64).min
    masked = np.where(allowed, scores, least)
    if masked.shape[1] > k:
        limit = np.partition(masked, masked.shape[1] - k, axis=1)[:, masked.shape[1] - k, None]
        allowed = allowed & (masked >= limit)
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    found = np.zeros((len(vectors), width), np.int64)
    for i, values in enumerate(vectors):
        found[i, : len(values)] = values
    return found


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For every row of ``vectors`` (vec_id, embedding, label) that ``is_anchor`` (over
    vec_id) and each of its ``positives`` best rows of the same label, the ``negatives``
    best rows of other labels whose score is within ``window`` per cent of the positive's:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Components become floor(``scale`` * x); higher scores come first, then smaller ids,
    NULL last. Rows with a NULL label or vector, or a NULL or non-finite component, take
    no part; shorter vectors count as filled with zeros; a repeated row is another row. An
    anchor without another row of its label gives no rows, nor does an empty table. Other
    columns are ignored.

    Anchors meet all rows in blocks of both, whatever the labels, so a common label makes
    no task larger. Each block returns only its best rows.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & x.isNotNull() & finite).select(
        F.coalesce(F.col("vec_id").cast("long"), F.lit(LAST)).alias("id"),
        F.col("label").cast("string").alias("label"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = cut_lineage(rows)
    facts = rows.agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors"), F.max(F.size("v")).alias("width")).first()
    width = facts["width"] or 0
    row_blocks, anchor_blocks = facts["n"] // ROWS + 1, facts["anchors"] // ANCHORS + 1

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def everywhere(df: DataFrame, other: str, n: int) -> DataFrame:
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))

    against = everywhere(rows.drop("anchor").withColumn("rows", block(row_blocks)), "anchors", anchor_blocks)

    def meet(anchors: DataFrame, search, schema: str) -> DataFrame:
        """``search`` every block of anchors against every block of rows."""
        sent = everywhere(anchors.withColumn("anchors", block(anchor_blocks)), "rows", row_blocks)
        return sent.groupBy("anchors", "rows").cogroup(against.groupBy("anchors", "rows")).applyInPandas(search, schema)

    def scored(anchors: pd.DataFrame, others: pd.DataFrame):
        """Anchors in small groups with their scores, and whether the labels are equal."""
        v = _matrix(others["v"], width)
        code = pd.factorize(pd.concat([anchors["label"], others["label"]]))[0]
        own, label = code[: len(anchors), None], code[len(anchors) :]
        for at in range(0, len(anchors) if len(others) else 0, AT_ONCE):
            part = anchors.iloc[at : at + AT_ONCE]
            yield part, packed_scores(_matrix(part["v"], width), v), own[at : at + AT_ONCE] == label

    def search_positives(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        ids, own, found = others["id"].to_numpy(), others["row"].to_numpy(), []
        for part, scores, same in scored(anchors, others):
            i, j = _highest(scores, same & (part["row"].to_numpy()[:, None] != own), ids, positives)
            found.append(pd.DataFrame({"row": part["row"].to_numpy()[i], "id": ids[j], "other": own[j], "score": scores[i, j]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["row", "id", "other", "score"], dtype="int64")

    def search_negatives(anchors: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        ids, own, found = others["id"].to_numpy(), others["row"].to_numpy(), []
        for part, scores, same in scored(anchors, others):
            known = part["matches"].map(len).to_numpy()
            for place in range(known.max()):
                with_match = np.flatnonzero(known > place)
                match = np.array([part["matches"].iloc[i][place] for i in with_match])[:, None]
                theirs = scores[with_match]
                near = ~same[with_match] & (100 * theirs >= window[0] * match) & (100 * theirs <= window[1] * match)
                i, j = _highest(theirs, near, ids, negatives)
                found.append(pd.DataFrame({"row": part["row"].to_numpy()[with_match[i]], "place": place, "id": ids[j], "other": own[j], "score": theirs[i, j]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["row", "place", "id", "other", "score"], dtype="int64")

    best = (F.desc("score"), F.col("id"), F.col("other"))
    anchors = rows.where("anchor").select("row", "id", "label", "v")
    matches = meet(anchors, search_positives, "row long, id long, other long, score long")
    matches = matches.withColumn("rank", F.row_number().over(Window.partitionBy("row").orderBy(*best))).where(F.col("rank") <= positives)
    matches = matches.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("matches"))
    matched = cut_lineage(anchors.join(matches, "row"))
    asked = matched.withColumn("matches", F.col("matches.score"))
    near = meet(asked, search_negatives, "row long, place int, id long, other long, score long")
    near = near.withColumn("rank", F.row_number().over(Window.partitionBy("row", "place").orderBy(*best))).where(F.col("rank") <= negatives)
    named = matched.select("row", F.col("id").alias("anchor_id"), F.posexplode("matches").alias("place", "match"))

    def shown(c: str) -> Column:
        return F.nullif(F.col(c), F.lit(LAST))

    return near.join(named, ["row", "place"]).select(
        shown("anchor_id").alias("anchor_id"), shown("match.id").alias("positive_id"), "rank", shown("id").alias("negative_id"),
        F.col("match.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
