"""Quality rules learned from labelled texts, as an ordered list of readable conditions.

Sequential covering: a rule is grown one threshold at a time until it covers few good
texts, pruned on texts that it was not grown on, and what it covers is set aside before
the next rule. The result is a Spark conditional expression over the text statistics.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tablekit.llm.common import labelled_sample, words_of

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_stops", "n_lines")
_SPACES = list(b" \t\n\x0b\x0c\r")
_SYMBOLS = list(b"#*$%&|<>")
_CONTINUED = slice(0x80, 0xC0)  # bytes that continue a character

# What rules may test: SQL over the statistics, for texts with at least one word.
FEATURES = (
    "n_words",
    "word_chars / n_words",
    "n_symbols / n_words",
    "n_dup_lines / greatest(n_lines, 1)",
    "n_repeat_words / n_words",
    "n_upper / word_chars",
    "n_digits / word_chars",
    "n_stops / n_words",
)

Rule = tuple[tuple[str, str, float], ...]


def stats_of(text: str | None) -> tuple[int, ...]:
    """The :data:`STATS` of a text: words, code points in words, characters of
    ``#*$%&|<>``, lines with a word that equal an earlier line, words in three-word
    windows found twice or more, capital letters A-Z, digits, ``.!?`` and lines with a
    word."""
    words = words_of(text)
    if not words:
        return (0,) * len(STATS)
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(data) - int(counts[_CONTINUED].sum() + counts[_SPACES].sum()),
        int(counts[_SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        int(counts[65:91].sum()),
        int(counts[48:58].sum()),
        int(counts[list(b".!?")].sum()),
        len(lines),
    )


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[place] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def text_stats(text: Column) -> Column:
    """A struct of :data:`STATS` (bigint) of whole texts; all 0 for NULL."""

    @pandas_udf(", ".join(f"{name} long" for name in STATS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([stats_of(t) for t in texts], columns=list(STATS), dtype="int64")

    return count(text)


def _covers(rule, x: np.ndarray) -> np.ndarray:
    held = np.ones(len(x), bool)
    for feature, sign, limit in rule:
        held &= x[:, feature] <= limit if sign == "<=" else x[:, feature] > limit
    return held


def _grow(x: np.ndarray, bad: np.ndarray, cuts: int = 40, longest: int = 4) -> list:
    """Add the condition with the greatest information gain until no good text is covered."""
    rule, held = [], np.ones(len(x), bool)
    while len(rule) < longest and (held & ~bad).any():
        p, n = (held & bad).sum(), (held & ~bad).sum()
        best = (0.0, None)
        for feature in range(x.shape[1]):
            values = x[held, feature]
            for limit in np.unique(np.quantile(values, np.linspace(0, 1, cuts + 1)[:-1])):
                under = values <= limit
                for sign, side in (("<=", under), (">", ~under)):
                    p1 = (side & bad[held]).sum()
                    if p1:
                        gain = p1 * (np.log2(p1 / side.sum()) - np.log2(p / (p + n)))
                        if gain > best[0] + 1e-9:
                            best = (gain, (feature, sign, float(limit)))
        if best[1] is None:
            break
        rule.append(best[1])
        held = _covers(rule, x)
    return rule


def learn_rules(x: np.ndarray, bad: np.ndarray, precision: float = 0.9, least: int = 5) -> list[list]:
    """An ordered list of conjunctions (feature number, sign, limit) that cover bad rows.

    Two thirds of the rows grow a rule; the others prune it to the beginning that tells
    bad from good best. Ends when a rule covers fewer than ``least`` bad rows or less
    than ``precision`` of what it covers is bad, so good texts are left alone.
    """
    rules, part, left = [], np.arange(len(x)) % 3 == 2, np.ones(len(x), bool)
    while (left & bad & ~part).any():
        grown = _grow(x[left & ~part], bad[left & ~part])
        if not grown:
            break
        worth = []
        for end in range(1, len(grown) + 1):
            held = _covers(grown[:end], x) & left & part
            worth.append(((held & bad).sum() - (held & ~bad).sum()) / max(1, held.sum()))
        rule = grown[: int(np.argmax(worth)) + 1]
        held = _covers(rule, x) & left
        if (held & bad).sum() < least or (held & bad).sum() < precision * held.sum():
            break
        rules.append(rule)
        left &= ~held
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, passed: str, label: str = "quality", per_class: int = 5000) -> list[Rule]:
    """Rules that cover texts labelled 0, learned from up to ``per_class`` labelled texts
    of each class that meet the SQL condition ``passed``. No labels give no rules."""
    stats = labelled_sample(docs, labels, label, per_class).select(text_stats(F.col("text")).alias("s"), "doc_id", "label")
    tested = stats.select("s.*", "doc_id", "label").where(f"n_words > 0 and ({passed})")
    rows = tested.selectExpr("label", *[f"double({f})" for f in FEATURES], "xxhash64(doc_id) as place").orderBy("place")
    found = np.array([tuple(r)[:-1] for r in rows.limit(2 * per_class).collect()], dtype=float)
    if not len(found):
        return []
    rules = learn_rules(found[:, 1:], found[:, 0] == 0)
    return [tuple((FEATURES[f], sign, limit) for f, sign, limit in rule) for rule in rules]


def rule_verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that holds, from 1, or 0: ``CASE WHEN ... END`` over
    the statistics' columns."""
    verdict = F.when(F.col("n_words") == 0, F.lit(0))
    for number, rule in enumerate(rules, 1):
        held = F.lit(True)
        for feature, sign, limit in rule:
            held = held & F.expr(f"{feature} {sign} double('{limit!r}')")
        verdict = verdict.when(held, F.lit(number))
    return verdict.otherwise(F.lit(0))
