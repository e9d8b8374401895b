"""Text quality by compression: which of two dictionaries helps zstandard more.

One dictionary is built from good labelled text and one from bad. A text like the good
ones compresses better with the good dictionary; the normalised difference of the two
compressed sizes, put through a fitted logistic curve, is the chance that it is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablekit.llm.common import labelled_sample

# Texts are compressed in blocks of this many bytes, so that the dictionary matters
# as much at the end of a long text as at its start.
BLOCK = 4096
DICTIONARY = 112_640


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries from good and bad text and the logistic curve of the difference."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; the last texts themselves where there are too few to train."""
    pieces = [t[at : at + 1024] for t in texts for at in range(0, len(t), 1024)]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces, k=64, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY:]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def _difference(text: str | None, good, bad) -> float:
    """(size with the bad dictionary - size with the good one) / their sum, over all blocks."""
    data = (text or "").encode("utf-8", "replace")
    with_good = with_bad = 0
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK]
        with_good += len(good.compress(block))
        with_bad += len(bad.compress(block))
    return (with_bad - with_good) / max(1, with_bad + with_good)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 3000) -> QualityModel:
    """Fit on the whole texts of up to ``per_class`` labelled documents of each class; a
    quarter of them sets the logistic curve. Without labels of both classes nothing can be
    told apart, and every text gets the known class's score (1 if none). Copies of a text
    count as often as they are labelled; an empty table is one without labels."""
    sample = labelled_sample(docs, labels, label, per_class).select(F.coalesce("text", F.lit("")).alias("text"), "label")
    # Ids that many documents share cannot make the sample larger than stated.
    found = sample.orderBy(F.xxhash64("text"), "text").limit(2 * per_class).collect()
    rows = [(r["text"].encode("utf-8", "replace"), r["label"]) for r in found]
    parts = {c: [t for t, y in rows if y == c and t] for c in (0, 1)}
    if min(len(p) for p in parts.values()) < 2:
        return QualityModel(b"", b"", 0.0, -20.0 if parts[0] and not parts[1] else 20.0)
    kept = {c: p[len(p) // 4 :] or p for c, p in parts.items()}
    good, bad = _dictionary(kept[1]), _dictionary(kept[0])
    tools = _compressor(good), _compressor(bad)
    held = [(_difference(t.decode("utf-8", "replace"), *tools), c) for c, p in parts.items() for t in p[: max(1, len(p) // 4)]]
    x, y = np.array(held).T
    slope, offset = _logistic(x, y)
    # The curve saw both classes alike; among all labelled texts one is commoner.
    counts = dict(labels.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int")).count().collect())
    return QualityModel(good, bad, slope, offset + float(np.log(counts[1] / counts[0])))


def _logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve, classes weighed alike, slightly regularised."""
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    scale = x.std() or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    beta = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (weight * (y - p)) - 0.01 * beta)
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0] / scale), float(beta[1])


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance (0 to 1) that the whole of ``text`` is good. NULL, empty and blank texts
    compress alike with both dictionaries and get the curve's value at no difference. Rows
    are scored apart, so repeated ones score alike and an empty table gives no scores."""

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not model.good:
            difference = np.zeros(len(texts))
        else:
            tools = _compressor(model.good), _compressor(model.bad)
            difference = np.array([_difference(t, *tools) for t in texts], dtype=float)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * difference + model.offset, -30, 30))))

    return score(text)
