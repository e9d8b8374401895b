"""Language-model scores of texts from a probabilistic suffix tree.

The tree's contexts are the words before a place in a text, up to some number. A context
is tested if the learned texts hold it often enough, and kept where the words after it are
distributed otherwise than after its own suffix. A word is scored after the longest context
kept.

Words and contexts are as many as the corpus has, so no task and no driver holds them all.
Texts are dealt into blocks. For one context length after the other, each block asks how
often the pairs (context, next word) that it holds occur in all learned texts. The pairs of
a context meet in one shard, which adds them up, tests the context and answers every block
in the order in which it asked. Answers are kept in the checkpoint folder, so that what was
asked can be removed before the next length: the disk holds the questions of one length only.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.common import cut_lineage, shuffles_freed

# Longest context in words, and how often the learned texts must hold a context to test it.
DEPTH = 2
SEEN = 20
# A context seen more often than this is dealt to several shards by its next words. Their
# sums meet again before it is tested, so this bounds the shards and changes no score.
SPLIT = 1_000_000
BLOCK_BYTES = 8_000_000

ASKED = "block long, shard long, runs binary, sizes binary, nexts binary, counts binary, suffix binary"
ANSWERED = "block long, length int, shard long, counts binary, kinds binary, tokens long, words long, parts binary"


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two."""
    h = (a ^ (b + np.uint64(0x9E3779B97F4A7C15) + (a << np.uint64(6)))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(31))


def run_of(keys: np.ndarray, part: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The hash of a run: a context, or one part of a split context, which is odd."""
    return mixed(keys, part) >> np.uint64(1) << np.uint64(1) | (parts > 1).astype(np.uint64)


def is_kept(gained: np.ndarray, total: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Whether the code length that contexts save on the learned texts passes what their
    parameters cost. ``gained`` sums c * log(c) over the counts c of the words after a context,
    less their log chance after its suffix; ``total`` sums the counts."""
    return gained - total * np.log(np.maximum(total, 1)) > 0.5 * kinds * np.log(total + 1)


def cell(values: np.ndarray) -> bytes:
    """Numbers as a compressed binary cell. All first bytes stand together, then all second
    ones and so on, as small and sorted numbers then take little room."""
    return zstandard.compress(values.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def joined(cells: pa.Array | pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of several cells in a row, and how many each cell has."""
    width = np.dtype(kind).itemsize
    found = [np.frombuffer(zstandard.decompress(c), np.uint8).reshape(width, -1).T for c in cells.to_pylist()]
    every = np.concatenate([np.empty((0, width), np.uint8), *found])
    return every.view(kind).ravel(), np.array([len(numbers) for numbers in found], np.int64)


@dataclass(frozen=True)
class Places:
    """The tokens of some texts in a row. A text is an empty token, its words (A-Z
    lower-cased) and an empty token for its end; all but the first are scored.

    ``hashes``: of each different token; ``token``: which of them a place holds; ``text``:
    the text that a place belongs to; ``first``: where texts start."""

    hashes: np.ndarray
    token: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @staticmethod
    def of(texts: pa.ChunkedArray) -> Places:
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))).combine_chunks()
        words, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
        filled = pc.greater(pc.binary_length(words), 0)
        words, owner = words.filter(filled).dictionary_encode(), owner[filled.to_numpy(zero_copy_only=False)]
        different = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        found = pd.util.hash_array(np.append(different, b"").astype(object), categorize=False)
        hashes, rank = np.unique(found, return_inverse=True)
        sizes = np.bincount(owner, minlength=len(lists)) + 2
        token = np.full(sizes.sum(), rank[-1])
        token[np.arange(len(owner)) + 2 * owner + 1] = rank[words.indices.to_numpy()]
        return Places(hashes, token, np.repeat(np.arange(len(lists)), sizes), np.cumsum(sizes) - sizes)


@dataclass(frozen=True)
class Contexts:
    """Contexts of one length: ``at`` has the number of each place's context (-1: none);
    ``keys`` and ``seen`` have each context's hash and how often it was learned."""

    at: np.ndarray
    keys: np.ndarray
    seen: np.ndarray


class Pairs:
    """The different pairs of a context and its next word among ``places``, in the order of
    their runs. A run has the pairs of one context, or of one part of a split context."""

    def __init__(self, places: Places, contexts: Contexts, split: int):
        self.places = np.flatnonzero(contexts.at >= 0)
        codes = contexts.at[self.places] * len(places.hashes) + places.token[self.places]
        codes, pair = np.unique(codes, return_inverse=True)
        context, token = np.divmod(codes, len(places.hashes))
        parts = (contexts.seen // split + 1).astype(np.uint64)[context]
        run = run_of(contexts.keys[context], (places.hashes[token] & np.uint64(0xFFFFFFFF)) % parts, parts)
        order = np.argsort(run, kind="stable")
        position = np.empty_like(order)
        position[order] = np.arange(len(order))
        self.pair = position[pair]
        self.context, self.nexts, self.parts = context[order], places.hashes[token[order]], parts[order]
        run = run[order]
        self.starts = np.flatnonzero(np.append(True, run[1:] != run[:-1])[: len(run)])
        self.runs = run[self.starts]
        self.sizes = np.diff(np.append(self.starts, len(run)))

    def asked(self, length: int, block: int, shards: int, learned: np.ndarray, chance: np.ndarray) -> pa.Table:
        """A row for each shard: its runs, their pairs, how often the ``learned`` places hold
        each pair, and the log chance of those places after the context's suffix. The shard
        of the block's own number is always asked, as it also tells what all blocks need."""
        weight = learned[self.places].astype(float)
        counts = np.bincount(self.pair, weight, len(self.nexts)).astype(np.uint32)
        by_pair = np.bincount(self.pair, weight * np.log(chance[self.places]), len(self.nexts))
        suffix = np.add.reduceat(by_pair, self.starts) if len(self.starts) else by_pair
        nexts = self.nexts if length == 0 else (self.nexts >> np.uint64(32)).astype(np.uint32)
        shard = (self.runs >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        found = np.unique(np.append(shard, np.uint64(block)))
        edges = np.append(self.starts, len(nexts))
        rows = []
        for a, b in zip(np.searchsorted(shard, found), np.searchsorted(shard, found, "right")):
            pairs = slice(edges[a], edges[b])
            runs = (self.runs[a:b], self.sizes[a:b].astype(np.uint32), nexts[pairs], counts[pairs], suffix[a:b].astype(np.float32))
            rows.append([cell(values) for values in runs])
        cells = [pa.array(column, pa.binary()) for column in zip(*rows)]
        names = ["block", "shard", "runs", "sizes", "nexts", "counts", "suffix"]
        return pa.table([pa.array([block] * len(rows), pa.int64()), pa.array(found.astype(np.int64)), *cells], names)


def add_up(rows: pa.Table, length: int) -> pa.Table:
    """Answer the blocks' questions to one shard: how often each pair was learned, and for
    each run how many different words follow, 0 if its context is not kept.

    The first row also has the shard's learned tokens and different words, and the sums of
    its parts of split contexts: their hash, different words and gain (see :func:`is_kept`).
    """
    (runs, n_runs), (sizes, _) = joined(rows["runs"], np.uint64), joined(rows["sizes"], np.uint32)
    nexts, n_pairs = joined(rows["nexts"], np.uint64 if length == 0 else np.uint32)
    runs, run = np.unique(runs, return_inverse=True)
    of_pair = np.repeat(run, sizes)
    order = np.lexsort((nexts, of_pair))
    new = np.append(True, (np.diff(of_pair[order]) != 0) | (nexts[order][1:] != nexts[order][:-1]))[: len(order)]
    same = np.empty(len(order), np.int64)
    same[order] = np.cumsum(new) - 1
    totals = np.bincount(same, joined(rows["counts"], np.uint32)[0])
    owner = of_pair[order][new]
    kinds = np.bincount(owner, totals > 0, len(runs))
    total = np.bincount(owner, totals, len(runs))
    gained = np.bincount(owner, totals * np.log(np.maximum(totals, 1)), len(runs))
    gained -= np.bincount(run, joined(rows["suffix"], np.float32)[0], len(runs))
    split = runs % np.uint64(2) == 1 if length else np.zeros(len(runs), bool)
    parts = np.column_stack([runs[split], kinds[split].astype(np.uint64), gained[split].view(np.uint64)])
    kinds[~is_kept(gained, total, kinds)] = 0

    def cells(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return pa.array([cell(part) for part in np.split(values.astype(np.uint32), np.cumsum(sizes)[:-1])], pa.binary())

    rest = [0] * (len(rows) - 1)
    return pa.table(
        {
            "block": rows["block"],
            "length": pa.array([length] * len(rows), pa.int32()),
            "shard": rows["shard"],
            "counts": cells(totals[same], n_pairs),
            "kinds": cells(kinds[run], n_runs),
            "tokens": pa.array([int(totals.sum()), *rest], pa.int64()),
            "words": pa.array([int(np.count_nonzero(totals)), *rest], pa.int64()),
            "parts": pa.array([cell(parts)] + [None] * len(rest), pa.binary()),
        }
    )


def told_to_all(answers: pa.Table) -> dict:
    """What the answers for one context length tell every block."""
    return answers["common"].drop_null()[0].as_py()


def split_kinds(pairs: Pairs, contexts: Contexts, cells: list[bytes]) -> np.ndarray:
    """For each context how many different words follow it, if it is split and kept, else 0,
    by the sums of all its parts."""
    parts = joined(pa.array(cells, pa.binary()), np.uint64)[0].reshape(-1, 3)
    parts = parts[np.argsort(parts[:, 0])]
    runs, kinds, gained = parts[:, 0], parts[:, 1].astype(float), np.ascontiguousarray(parts[:, 2]).view(float)
    found = np.zeros(len(contexts.keys))
    split, first = np.unique(pairs.context[pairs.parts > 1], return_index=True)
    for context, n in zip(split, pairs.parts[pairs.parts > 1][first]):
        own = np.isin(runs, run_of(contexts.keys[context], np.arange(n, dtype=np.uint64), n))
        if is_kept(gained[own].sum(), contexts.seen[context], kinds[own].sum()):
            found[context] = kinds[own].sum()
    return found


@dataclass(frozen=True)
class Scored:
    """What a block knows of its places after the answers so far: the ``contexts`` to ask for
    next, how often each place's token was learned, and its chance."""

    places: Places
    contexts: Contexts
    known: np.ndarray
    chance: np.ndarray


def score_places(texts: pa.ChunkedArray, answers: pa.Table, shards: int, split: int) -> Scored:
    """Score the places of a block's ``texts`` by the ``answers`` that it got.

    Without a context the chance is (c + 1) / (N + V + 1). After a kept context it is
    interpolated with the chance after its suffix, weighed by how many different words follow.
    """
    places = Places.of(texts)
    size = len(places.token)
    # The empty context is dealt to some runs in every shard.
    contexts = Contexts(np.zeros(size, np.int64), np.zeros(1, np.uint64), np.array([4 * shards * split]))
    known, chance = np.zeros(size), np.ones(size)
    for length in range(len(pc.unique(answers["length"]))):
        own = answers.filter(pc.equal(answers["length"], length)).sort_by("shard")
        pairs = Pairs(places, contexts, split)
        learned = joined(own["counts"], np.uint32)[0].astype(np.int64)
        n, at = learned[pairs.pair], pairs.places
        if length == 0:
            known = n
            common = told_to_all(own)
            chance = (n + 1) / (common["tokens"] + common["words"] + 1)
        else:
            kinds = np.repeat(joined(own["kinds"], np.uint32)[0], pairs.sizes).astype(float)
            of_split = split_kinds(pairs, contexts, told_to_all(own)["parts"])
            kinds = np.where(pairs.parts > 1, of_split[pairs.context], kinds)[pairs.pair]
            after = (n + kinds * chance[at]) / np.maximum(contexts.seen[contexts.at[at]] + kinds, 1)
            chance[at] = np.where(kinds > 0, after, chance[at])
        following = np.full(size, -1)
        following[at] = np.where(n >= SEEN, pairs.pair, -1)
        following = np.roll(following, 1)
        following[places.first] = -1
        contexts = Contexts(following, mixed(contexts.keys[pairs.context], pairs.nexts), learned)
    return Scored(places, contexts, known, chance)


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """``docs`` (doc_id, text) to doc_id, learned, n_tokens, n_known, train_tokens,
    base_score and score, one row a document; the model learns from rows that are
    ``learned``.

    Tokens are the text's words, A-Z lower-cased, and one end. ``base_score`` sums
    log10((c + 1) / (N + V + 1)) with c the token's count in the learned texts, N all
    their tokens and V the distinct ones; ``n_known`` tokens have c > 0. ``score`` is the
    suffix tree's log10 probability of the text. NULL and empty texts are one end; with
    nothing learned every chance is 1; repeated rows each get a row; an empty table gives
    an empty result; other columns are ignored. ``docs`` is computed anew for each context
    length.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, split = size // BLOCK_BYTES + 1, SPLIT
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards))
    blocks = docs.select("doc_id", "text", learned.alias("learned"), block.alias("block")).groupBy("block")

    def ask(rows: pa.Table, answers: pa.Table | None) -> pa.Table:
        length = 0 if answers is None else len(pc.unique(answers["length"]))
        nothing = pa.table({"length": pa.array([], pa.int32())})
        found = score_places(rows["text"], nothing if answers is None else answers, shards, split)
        counted = pc.fill_null(rows["learned"], False).to_numpy()[found.places.text]
        counted[found.places.first] = False
        pairs = Pairs(found.places, found.contexts, split)
        return pairs.asked(length, rows["block"][0].as_py(), shards, counted, found.chance)

    def first_ask(rows: pa.Table) -> pa.Table:
        return ask(rows, None)

    def answer(asked: DataFrame, length: int) -> DataFrame:
        answered = cut_lineage(asked.groupBy("shard").applyInArrow(lambda rows: add_up(rows, length), ANSWERED))
        sums = [F.sum("tokens").alias("tokens"), F.sum("words").alias("words"), F.collect_list("parts").alias("parts")]
        common = answered.agg(F.struct(*sums)).scalar()
        return answered.drop("parts").withColumn("common", F.when(F.col("shard") == F.col("block"), common))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = score_places(rows["text"], answers, shards, split)
        common = told_to_all(answers.filter(pc.equal(answers["length"], 0)))
        n, v = common["tokens"], common["words"]
        scored = np.ones(len(found.known), bool)
        scored[found.places.first] = False
        text, known = found.places.text[scored], found.known[scored]

        def summed(values: np.ndarray) -> np.ndarray:
            return np.bincount(text, values, len(rows))

        return pa.table(
            {
                "doc_id": rows["doc_id"],
                "learned": rows["learned"],
                "n_tokens": np.bincount(text, minlength=len(rows)),
                "n_known": summed(known > 0).astype(np.int64),
                "train_tokens": np.full(len(rows), n),
                "base_score": summed(np.log10((known + 1) / (n + v + 1))),
                "score": summed(np.log10(found.chance[scored])),
            }
        )

    with shuffles_freed(docs.sparkSession):
        answers = [answer(blocks.applyInArrow(first_ask, ASKED), 0)]
        for length in range(1, DEPTH + 1):
            so_far = reduce(DataFrame.unionByName, answers)
            asked = blocks.cogroup(so_far.groupBy("block")).applyInArrow(ask, ASKED)
            answers.append(answer(asked, length))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.cogroup(reduce(DataFrame.unionByName, answers).groupBy("block")).applyInArrow(
        score,
        f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
