"""Language of a text by unigram word pieces, summed over all ways to cut a word.

Every language has its own probabilities for the pieces of one fixed public vocabulary.
A word's probability in a language is the sum over all its segmentations, found by the
forward algorithm; the text goes to the language that makes its words likeliest.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Runs of letters; longer ones are scored in parts, which keeps products in range.
LETTERS = re.compile(r"[^\W\d_]{1,24}")
START = "▁"
UNKNOWN = 1e-7  # of a letter that the vocabulary lacks
LONGEST = 16


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for each piece, its probability in each of them."""

    languages: tuple[str, ...]
    pieces: dict[str, tuple[float, ...]]


def vocabulary(model_file: str) -> set[str]:
    """The pieces of a sentencepiece model that are lower-case words or parts of them."""
    tool = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = map(tool.id_to_piece, range(tool.vocab_size()))
    return {p for p in pieces if p == p.lower() and LETTERS.fullmatch(p.removeprefix(START)) and len(p) <= LONGEST}


def _arcs(word: str, pieces) -> list[tuple[int, int, str]]:
    """All (start, end, piece) in ``word``, by end; any single letter counts as a piece."""
    return [
        (start, end, word[start:end])
        for end in range(1, len(word) + 1)
        for start in range(max(0, end - LONGEST), end)
        if end - start == 1 or word[start:end] in pieces
    ]


def _expected(words: list[tuple[list[tuple[int, int, str]], int]], chances: dict[str, float]) -> dict[str, float]:
    """How often each piece is used in words, given as (arcs, times), over all
    segmentations by their probability."""
    used: dict[str, float] = defaultdict(float)
    for arcs, times in words:
        end_of_word = arcs[-1][1]
        ahead, behind = [1.0] + [0.0] * end_of_word, [0.0] * end_of_word + [1.0]
        weights = [chances.get(piece, UNKNOWN) for _, _, piece in arcs]
        for (start, end, _), weight in zip(arcs, weights):
            ahead[end] += ahead[start] * weight
        # Arcs come by end, so each one's end is complete before its start is needed.
        for (start, end, piece), weight in zip(reversed(arcs), reversed(weights)):
            behind[start] += behind[end] * weight
        share = times / ahead[-1]
        for (start, end, piece), weight in zip(arcs, weights):
            used[piece] += share * ahead[start] * weight * behind[end]
    return used


def fit_languages(
    docs: DataFrame, vocabulary_file: str, docs_each: int = 500, rounds: int = 3
) -> LanguageModel:
    """Learn from ``docs`` (text, lang), leaving out NULL languages.

    The first ``docs_each`` distinct texts with letters of each language, in hash order,
    are read, and all their words set its piece probabilities by expectation maximisation.
    Repeated rows count once; an empty table gives a model without languages.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    docs = docs.select("lang", "text", F.xxhash64("text", F.lit(3)).alias("hash"))

    def first(rows: DataFrame, *key: Column | str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang", *key).orderBy("hash"))
        return rows.withColumn("place", place).where(F.col("place") <= docs_each).drop("place")

    def count(batches):
        seen = set()  # copies of a text count once
        for batch in batches:
            found = []
            for lang, text, number in zip(batch["lang"], batch["text"], batch["hash"]):
                if (lang, number) not in seen:
                    seen.add((lang, number))
                    found += [(lang, number, *word) for word in Counter(LETTERS.findall(text.lower())).items()]
            yield pd.DataFrame(found, columns=["lang", "hash", "word", "n"])

    # In parts first, so that no task gets the candidates of a whole language.
    chosen = first(first(docs.select("lang", "hash").distinct(), F.shiftright("hash", 8) % 64))
    counted = docs.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "text", "hash")
    counted = counted.mapInPandas(count, "lang string, hash long, word string, n long").distinct()
    top = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).orderBy("lang", "word").collect()
    if not top:
        return LanguageModel((), {})
    known = vocabulary(vocabulary_file)
    languages = tuple(sorted({r["lang"] for r in top}))
    tables = []
    for lang in languages:
        own = [(_arcs(START + r["word"], known), r["n"]) for r in top if r["lang"] == lang]
        chances = dict.fromkeys(known, 1 / len(known))
        for _ in range(rounds):
            used = _expected(own, chances)
            total = sum(used.values()) + 0.01 * len(known)
            chances = {p: (used.get(p, 0.0) + 0.01) / total for p in known | used.keys()}
        tables.append(chances)
    every = set().union(*tables)
    return LanguageModel(languages, {p: tuple(t.get(p, UNKNOWN) for t in tables) for p in every})


class _WordScores:
    """Log probabilities of words, one row a word and one column a language, kept from
    batch to batch until there are too many."""

    def __init__(self, model: LanguageModel, most: int = 300_000):
        self.most = most
        # Pieces are found by a number made of their letters from the last to the first.
        letters = {p: _number(p) for p in model.pieces}
        order = sorted(letters, key=letters.get)
        self.numbers = np.array([letters[p] for p in order], np.uint64)
        self.chances = np.array([model.pieces[p] for p in order]).reshape(len(order), len(model.languages))
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.rows = np.zeros((0, self.chances.shape[1]))

    def learn(self, words: set[str]) -> None:
        """Make rows for ``words`` that have none."""
        if len(self.place) > self.most:
            self.clear()
        by_length = defaultdict(list)
        for word in words - self.place.keys():
            by_length[len(word)].append(word)
        for own in by_length.values():
            self.place.update(zip(own, range(len(self.place), len(self.place) + len(own))))
        self.rows = np.concatenate([self.rows, *map(self._forward, by_length.values())])

    def _forward(self, words: list[str]) -> np.ndarray:
        """The forward algorithm for words of one length, all at once: what reaches a
        letter is the sum over the pieces that end there."""
        letters = np.array([START + w for w in words]).view(np.uint32).reshape(len(words), -1)
        length = letters.shape[1]
        ahead = np.zeros((length + 1, len(words), self.rows.shape[1]))
        ahead[0] = 1.0
        for end in range(1, length + 1):
            number = np.zeros(len(words), np.uint64)
            for start in range(end - 1, max(0, end - LONGEST) - 1, -1):
                number = number * _BASE + letters[:, start]
                at = np.minimum(np.searchsorted(self.numbers, number), len(self.numbers) - 1)
                known = self.numbers[at] == number
                ahead[end, known] += ahead[start, known] * self.chances[at[known]]
                if end - start == 1:
                    ahead[end, ~known] += ahead[start, ~known] * UNKNOWN
        return np.log(ahead[-1])

    def of(self, words: list[str]) -> np.ndarray:
        """The summed log probabilities of learned ``words``."""
        return self.rows[[self.place[w] for w in words]].sum(axis=0)


_BASE = np.uint64(0x9E3779B97F4A7C15)


def _number(piece: str) -> int:
    number = 0
    for letter in reversed(piece):
        number = (number * int(_BASE) + ord(letter)) % 2**64
    return number


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``, the chance of that language among the
    learned ones, over the whole text. Texts without letters, NULL and a model without
    languages give ``und`` with score 0; ties go to the first language by name."""
    shared: list[_WordScores] = []

    @pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not shared:
            shared.append(_WordScores(model))
        found = []
        for at in range(0, len(texts), 500):
            part = [LETTERS.findall(t.lower()) if t and model.languages else [] for t in texts[at : at + 500]]
            shared[0].learn(set().union(*part))
            for words in part:
                if not any(letter.isalpha() for word in words for letter in word):
                    found.append(("und", 0.0))
                    continue
                logs = shared[0].of(words)
                best = int(np.argmax(logs))
                found.append((model.languages[best], float(1 / np.exp(logs - logs[best]).sum())))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)
