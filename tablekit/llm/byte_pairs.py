"""Byte-pair encoding and decoding in numpy matrices.

Texts are split by the tokenizer's pattern. The different pieces of a block of texts are
dealt out by length into padded matrices of byte tokens, one piece a row. In each round
every row merges its leftmost pair of lowest rank, found in a hash table of pairs, and
closes the gap; rows without such a pair are done.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How the vocabulary's tokenizer cuts text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between other characters always starts a piece, so texts may be cut there.
BETWEEN = regex.compile(r"(?<=\S)(?= \S)")
NONE = np.iinfo(np.int32).max  # the rank of a pair that does not merge
WIDTHS = [4, 6, 8, 12, 16, 24, 32, 64, 128, 256]  # of the matrices; longer pieces go alone
CHARS_AT_ONCE = 1_000_000
ROWS_AT_ONCE = 500  # texts whose ids a task holds before it passes them on
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Rank of every pair of tokens that forms a token: a hash table in two arrays.

    Pairs are stored in the order of their hashes, each at its hash or the next free
    place, so a search ends at the first free place.
    """

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[token[:at]] << 32) | ranks[token[at:]]: rank
            for token, rank in ranks.items()
            for at in range(1, len(token))
            if token[:at] in ranks and token[at:] in ranks
        }
        keys = np.fromiter(pairs.keys(), np.uint64, len(pairs))
        bits = max(4, int(len(pairs) * 4).bit_length())
        self.shift = np.uint64(64 - bits)
        home = self._home(keys)
        order = np.argsort(home, kind="stable")
        index = np.arange(len(keys))
        place = index + np.maximum.accumulate(home[order] - index) if len(keys) else index
        size = (1 << bits) + len(keys) + 1
        self.free = np.uint64(2**64 - 1)
        self.keys, self.ranks = np.full(size, self.free), np.full(size, NONE, np.int32)
        self.keys[place] = keys[order]
        self.ranks[place] = np.fromiter(pairs.values(), np.int32, len(pairs))[order]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * MULTIPLIER) >> self.shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; NONE where either is padding (-1) or they do not merge."""
        found = np.full(len(left), NONE, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        keys = (left[open_].astype(np.uint64) << np.uint64(32)) | right[open_].astype(np.uint64)
        place = self._home(keys)
        while len(open_):
            there = self.keys[place]
            hit = there == keys
            found[open_[hit]] = self.ranks[place[hit]]
            more = ~hit & (there != self.free)
            open_, keys, place = open_[more], keys[more], place[more] + 1
        return found


class Vocabulary:
    """A byte-pair vocabulary: base64 tokens and their ranks, one pair a line.

    Ranks must be in the order in which training found the tokens, as in all published
    vocabularies: then merging all places of a pair at once gives what one after the
    other does, and every token's own bytes merge into it.
    """

    def __init__(self, lines: str):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}
        self.pairs = PairTable(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = {rank: token for token, rank in ranks.items()}
        token_list = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in token_list], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(token_list), np.uint8)

    def merge_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in order, and each piece's number of tokens."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        tokens = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        below = 0
        for width in WIDTHS:
            rows = np.flatnonzero((sizes > below) & (sizes <= width))
            if len(rows):
                self._merge_rows(tokens, starts[rows], sizes[rows], width)
            below = width
        for row in np.flatnonzero(sizes > below):
            own = tokens[starts[row] : starts[row] + sizes[row]]
            merged = self._merge_long(own.copy())
            own[: len(merged)], own[len(merged) :] = merged, -1
        counts = np.add.reduceat(tokens >= 0, starts, dtype=np.int64) if len(pieces) else sizes
        return tokens[tokens >= 0], counts

    def _merge_rows(self, tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> None:
        """Merge the pieces at ``starts`` in place; what they no longer need becomes -1."""
        columns = np.arange(width)
        inside = columns < sizes[:, None]
        places = (starts[:, None] + columns)[inside]
        ids = np.full(inside.shape, -1, np.int32)
        ids[inside], tokens[places] = tokens[places], -1
        ranks = self._ranks(ids)
        while True:
            at = ranks.argmin(1)
            best = ranks[np.arange(len(ids)), at]
            done = best == NONE
            if done.any():
                kept = ids[done] >= 0
                tokens[(starts[done][:, None] + np.arange(ids.shape[1]))[kept]] = ids[done][kept]
                ids, ranks, starts, at, best = (x[~done] for x in (ids, ranks, starts, at, best))
            if not len(ids):
                return
            row = np.arange(len(ids))
            ids[row, at] = best
            kept = np.ones(ids.shape, bool)
            kept[row, at + 1] = False
            ids, ranks = (x[kept].reshape(len(ids), -1) for x in (ids, ranks))
            self._renew(ids, ranks, row, at)

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece, every place of its lowest pair in a round."""
        ids, ranks = ids[None], self._ranks(ids[None])
        while (best := ranks.min()) < NONE:
            at = np.flatnonzero(ranks[0] == best)
            # Of overlapping places, as in "aaa", the first, third, ... merge.
            index = np.arange(len(at))
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, index, 0))
            at = at[(index - run) % 2 == 0]
            ids[0, at] = best
            kept = np.ones(ids.shape, bool)
            kept[0, at + 1] = False
            ids, ranks = ids[kept][None], ranks[kept][None]
            self._renew(ids, ranks, np.zeros(len(at), np.int64), at - np.arange(len(at)))
        return ids[0]

    def _ranks(self, ids: np.ndarray) -> np.ndarray:
        """The rank of every token with its right neighbour; the last has none."""
        ranks = np.full(ids.shape, NONE, np.int32)
        ranks[:, :-1] = self.pairs.rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        return ranks

    def _renew(self, ids: np.ndarray, ranks: np.ndarray, row: np.ndarray, at: np.ndarray) -> None:
        """Look up the pairs on both sides of the tokens new at (``row``, ``at``)."""
        right = at + 1 < ids.shape[1]
        ranks[row[~right], at[~right]] = NONE
        for near, place in ((at > 0, at - 1), (right, at)):
            r, c = row[near], place[near]
            ranks[r, c] = self.pairs.rank(ids[r, c], ids[r, c + 1])

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        parts: list[bytes] = []
        for block in _blocks(texts):
            pieces, ends, last = [], [], []
            for part, ends_text in block:
                pieces += _split(part)
                ends.append(len(pieces))
                last.append(ends_text)
            code, different = pd.factorize(np.array(pieces, dtype=object))
            tokens, counts = self.merge_pieces([p.encode() for p in different])
            tokens = _gather(tokens, np.cumsum(counts) - counts, counts, code).astype("<u4")
            cut = np.concatenate([[0], np.cumsum(counts[code])])[ends]
            for start, stop, ends_text in zip([0, *cut], cut, last):
                parts.append(tokens[start:stop].tobytes())
                if ends_text:
                    yield b"".join(parts)
                    parts = []

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that the ids stand for; ids that no token has stand for none."""
        tokens = np.frombuffer(ids or b"", "<u4").astype(np.int64)
        return _gather(self.letters, self.starts, self.sizes, tokens[tokens < len(self.sizes)]).tobytes()


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The ragged ``rows`` of ``values``, one after another."""
    own = sizes[rows]
    before = np.cumsum(own) - own
    return values[np.repeat(starts[rows] - before, own) + np.arange(own.sum())]


def _blocks(texts: list[str | None]) -> Iterator[list[tuple[str, bool]]]:
    """Texts in blocks of about CHARS_AT_ONCE characters as (part, whether it ends its text)."""
    block, size = [], 0
    for text in texts:
        text, at = text or "", 0
        while at is not None:
            cut = BETWEEN.search(text, at + CHARS_AT_ONCE) if len(text) - at > CHARS_AT_ONCE else None
            block.append((text[at : cut.start() if cut else None], not cut))
            size += len(block[-1][0])
            at = cut.start() if cut else None
            if size >= CHARS_AT_ONCE:
                yield block
                block, size = [], 0
    if block:
        yield block


@cache
def _patterns() -> tuple[frozenset[str], regex.Pattern, regex.Pattern]:
    """Characters that are letters or digits to this pattern library but not yet to the
    tokenizer's, and the split pattern without and with regard to them."""
    every = "".join(chr(i) for i in range(128, 0x110000) if not 0xD800 <= i < 0xE000)
    alone = {bytes([b]): b for b in range(256)}
    newer: set[str] = set()
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding("kind", pat_str=f"{kind}+", mergeable_ranks=alone, special_tokens={})
        newer |= set(regex.findall(kind, every)) - set(bytes(known.encode_ordinary(every)).decode())
    if not newer:
        return frozenset(), regex.compile(SPLIT), regex.compile(SPLIT)
    codes = np.array(sorted(map(ord, newer)))
    runs = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    apart = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    exact = SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{apart}])")
    for kind in (r"\p{L}", r"\p{N}"):
        exact = exact.replace(f" ?{kind}+", f" ?(?:(?![{apart}]){kind})+")
    return frozenset(newer), regex.compile(SPLIT), regex.compile(exact)


def _split(text: str) -> list[str]:
    newer, plain, exact = _patterns()
    return (plain if text.isascii() or newer.isdisjoint(text) else exact).findall(text)


@cache
def vocabulary(lines: str) -> Vocabulary:
    """Made once in every Python worker."""
    return Vocabulary(lines)


def read_ranks(spark: SparkSession, ranks_file: str) -> Broadcast:
    """The lines of a vocabulary file, sent to every executor once."""
    with open(ranks_file) as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, ranks: Broadcast, decoded: bool = False) -> DataFrame:
    """``docs`` with the token ids of ``text`` as a binary column ``ids``: little-endian
    unsigned 32-bit numbers. ``decoded`` adds the bytes that they decode to, as a column of
    that name. Columns of these names are replaced, others stay.

    ``ranks`` comes from :func:`read_ranks`. NULL and empty texts have no ids; special
    tokens' names are ordinary text. Texts are encoded whole, whatever their length, and
    each on its own, so repeated rows get equal ids and an empty table gives none.
    """
    docs = docs.drop("ids", "decoded")
    names = [*docs.columns, "ids", *["decoded"] * decoded]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                found = [list(known.encode(part.column("text").to_pylist()))]
                if decoded:
                    found.append([known.decode(ids) for ids in found[0]])
                yield pa.RecordBatch.from_arrays([*part.columns, *[pa.array(c, pa.binary()) for c in found]], names)

    added = [T.StructField(c, T.BinaryType()) for c in names[len(docs.columns) :]]
    return docs.mapInArrow(add, T.StructType([*docs.schema.fields, *added]))


def decode(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that a column of ids, as :func:`encode_texts` gives them, stands for; none
    for NULL, and none for ids that the vocabulary lacks."""

    @F.pandas_udf("binary")
    def letters(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = vocabulary(ranks.value)
        for batch in batches:
            yield pd.Series([known.decode(own) for own in batch], dtype=object)

    return letters(ids)
