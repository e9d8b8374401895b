"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut; what remains is packed by bin completion:
around the largest piece left, the fillings of the rest of its sequence are searched for
the one that wastes least, starting from the best-fit filling.
"""

from __future__ import annotations

import base64
import math
import zlib
from bisect import bisect_right
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.llm import byte_pairs
from tablekit.llm.common import cut_lineage

# How the vocabulary's tokenizer cuts text before merging bytes: the same pieces as
# byte_pairs.SPLIT, written so that the pattern never has to go back over a word.
SPLIT = r"""'(?:[stmd]|re|ve|ll)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL = "<|endoftext|>"
CAPACITY = 2048
ROWS_AT_ONCE = 500  # documents whose pieces a task holds before it passes them on


@cache
def _encoder(ranks: str) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary file's text, made once per worker."""
    merges = dict((base64.b64decode(token), int(rank)) for token, rank in map(str.split, ranks.splitlines()))
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


def _ids(text: str, lines: str) -> np.ndarray:
    """The tokens of a whole text. The tokenizer's pattern fails on very long white space;
    such texts are encoded by :mod:`tablekit.llm.byte_pairs`, with the same ids."""
    try:
        return _encoder(lines).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        special = np.array([_encoder(lines).encode_single_token(SPECIAL)], "<u4")
        parts = [np.frombuffer(ids, "<u4") for ids in byte_pairs.vocabulary(lines).encode(text.split(SPECIAL))]
        return np.concatenate([parts[0], *[x for part in parts[1:] for x in (special, part)]])


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, end: int = 0, keep_ids: bool = True) -> DataFrame:
    """``docs`` (doc_id, text) to pieces of at most ``capacity`` tokens: doc_id, piece,
    start, length, ids_crc32 (over little-endian unsigned 32-bit ids) and, with
    ``keep_ids``, ids: little-endian, of two bytes each, or four if the vocabulary has
    more than 65,536 tokens.

    A document is its text's tokens, then ``end``. Only longer documents are cut, into
    full pieces after a first one that takes the remainder. NULL text counts as empty.
    ``ranks_file`` is a byte-pair vocabulary of base64 tokens and ranks.
    """
    with open(ranks_file) as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches):
        encoder = _encoder(vocabulary.value)
        stored = "<u2" if encoder.n_vocab <= 1 << 16 else "<u4"
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part, rows = batch.iloc[at : at + ROWS_AT_ONCE], []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = np.append(_ids(text or "", vocabulary.value), end).astype("<u4")
                    n = len(ids)
                    first = n % capacity or capacity
                    starts = [0, *range(first, n, capacity)]
                    for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], n])):
                        own = ids[start:stop]
                        kept = [own.astype(stored).tobytes()] if keep_ids else []
                        rows.append((doc_id, piece, start, stop - start, zlib.crc32(own.tobytes()), *kept))
                yield pd.DataFrame(rows, columns=names)

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("piece", T.IntegerType()),
            *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")],
            *([T.StructField("ids", T.BinaryType())] if keep_ids else []),
        ]
    )
    names = schema.names
    # Ids pass through as text, as pandas would turn whole numbers with NULLs into floats.
    by_text = T.StructType([T.StructField("doc_id", T.StringType()), *schema.fields[1:]])
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, by_text)
    return found.withColumn("doc_id", F.col("doc_id").cast(schema["doc_id"].dataType))


def _fillings(counts: np.ndarray, gap: int, width: int, tries: int = 300) -> list[tuple[int, ...]]:
    """Up to ``width`` undominated ways to fill ``gap`` with the pieces at hand, least
    waste first.

    A filling is dominated when another does as well with larger pieces. So a single
    piece that fills the gap is the only answer, larger pieces are tried first, as many
    of each as fit, and an exact completion ends its branch. The first filling found is
    the best fit. ``tries`` bounds the search.
    """
    if gap and counts[gap]:
        return [(gap,)]
    sizes = np.flatnonzero(counts[: gap + 1]).tolist()
    found: list[tuple[int, tuple[int, ...]]] = []

    def extend(filling: tuple[int, ...], left: int, below: int) -> None:
        nonlocal tries
        fits = bisect_right(sizes, left, 0, below)
        if left and counts[left] > filling.count(left):
            found.append((0, (*filling, left)))
        elif not fits:
            found.append((left, filling))
        else:
            for i in range(fits - 1, -1, -1):
                copies = min(int(counts[sizes[i]]), left // sizes[i])
                extend((*filling, *[sizes[i]] * copies), left - copies * sizes[i], i)
                tries -= 1
                if tries <= 0 or sum(waste == 0 for waste, _ in found) >= width:
                    return

    extend((), gap, len(sizes))
    return [filling for _, filling in sorted(found, key=lambda f: f[0])[:width]]


def plan_sequences(
    lengths: np.ndarray, capacity: int = CAPACITY, width: int = 4, nodes: int = 5_000
) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many sequences use each, for pieces of these lengths.

    Searches depth first: each node completes a sequence around the largest piece left,
    with each of its fillings in turn, and repeats it while the pieces last. The first
    plan is the incumbent; a branch is cut when its sequences so far and the least that
    the rest could need are no fewer than the incumbent's. Ends at a plan that needs no
    more sequences than the total length does, or after ``nodes`` nodes.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    total = int(lengths.sum())
    least = -(-total // capacity)
    best, fewest, used = [], math.inf, 0
    path: list[tuple[tuple[int, ...], int, list]] = []
    while True:
        options = []
        if not total and used < fewest:
            best, fewest = [(filling, times) for filling, times, _ in path], used
        elif used - (-total // capacity) < fewest:
            largest = int(np.flatnonzero(counts)[-1])
            counts[largest] -= 1
            options = [(largest, *filling) for filling in _fillings(counts, capacity - largest, width)]
            counts[largest] += 1
        while not options and path:
            filling, times, options = path.pop()
            np.add.at(counts, list(filling), times)
            total += times * sum(filling)
            used -= times
        if not options or fewest <= least or (nodes <= 0 and fewest < math.inf):
            return best
        filling = options.pop(0)
        times = min(int(counts[size]) // n for size, n in Counter(filling).items())
        np.subtract.at(counts, list(filling), times)
        total -= times * sum(filling)
        used += times
        path.append((filling, times, options))
        nodes -= 1


def place_pieces(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    free = np.concatenate([[0], np.cumsum(counts)[:-1]])
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    n = 0
    for filling, times in plan_sequences(lengths, capacity):
        at = 0
        for size in filling:
            rows = order[free[size] : free[size] + times]
            sequence[rows], offset[rows] = np.arange(n, n + times), at
            free[size] += times
            at += size
        n += times
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group: int = 20_000) -> DataFrame:
    """``pieces`` (with ``length``) plus ``sequence_id`` and ``offset``, its place there.

    Pieces are dealt by hash into groups of about ``group``, each packed by itself: a
    group leaves at most about one sequence unfilled, and no task holds more than one.
    Offsets have no gaps from 0. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, math.ceil(pieces.count() / group))
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(key, rows):
        sequence, offset = place_pieces(rows["length"].to_numpy(np.int64), capacity)
        return rows.drop(columns="__group").assign(sequence_id=(key[0] << 40) + sequence, offset=offset)

    keyed = pieces.withColumn("doc_id", F.col("doc_id").cast("string")).withColumn(
        "__group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    )
    by_text = T.StructType([T.StructField(f.name, T.StringType() if f.name == "doc_id" else f.dataType) for f in schema])
    packed = keyed.groupBy("__group").applyInPandas(pack, by_text)
    return packed.withColumn("doc_id", F.col("doc_id").cast(schema["doc_id"].dataType))


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """The pieces of all ``docs`` (see :func:`token_pieces`), each with its place in a
    sequence (see :func:`pack_pieces`)."""
    return pack_pieces(cut_lineage(token_pieces(docs, ranks_file, capacity, keep_ids=keep_ids)), capacity)
