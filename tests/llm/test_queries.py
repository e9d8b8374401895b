"""The queries over a folder of tables: their columns, folds and plain counts, against short
Python versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
import xxhash

from tablekit.llm import queries
from tablekit.sources.tables import read_named

COLUMNS = {
    queries.main_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.mixed_sources: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.rule_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.packed_sequences: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    queries.found_secrets: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.near_duplicate_documents: "doc_id bigint, fingerprint string, component_id bigint",
    queries.byte_pair_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
}


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r["doc_id"]: r["text"] or "" for r in read_named(spark, odd, "documents").where("doc_id % 5 < 2 or text is null").collect()}


@pytest.fixture(scope="module")
def results(spark, odd):
    """Each query's rows, worked out once."""
    found: dict = {}

    def of(query):
        if query not in found:
            found[query] = query(spark, odd)
        return found[query]

    return of


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_columns(results, query):
    wanted = [tuple(c.split()) for c in COLUMNS[query].split(", ")]
    assert [c for c in results(query).dtypes if c in wanted] == wanted


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts == 2


def test_text_statistics(results, texts):
    for r in results(queries.rule_quality).collect():
        if r["doc_id"] not in texts:
            continue
        text = texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = text.split("\n")
        dup = sum(line in lines[:i] for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line))
        assert tuple(r)[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r["base_failed"] and r["kept"])


def test_secret_digests(results, texts):
    kinds = {
        "assign": (r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    for r in results(queries.found_secrets).collect():
        if r["doc_id"] in texts:
            spans = [
                (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
                for place, (kind, (pattern, least)) in enumerate(kinds.items())
                for m in re.finditer(pattern, texts[r["doc_id"]])
                if len(m[1]) >= least
            ]
            assert tuple(r)[1:4] == tuple(sum(s[1] == place for s in spans) for place in range(3))
            assert r["base_sha256"] == hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest()


def test_unigram_scores(spark, odd, results):
    docs = [(r["doc_id"], (r["text"] or "").encode().lower().split() + [b""]) for r in read_named(spark, odd, "documents").collect()]
    counts = Counter(w for i, words in docs if not fold(i, 7) for w in words)
    n, v = sum(counts.values()), len(counts)
    expected = {i: (fold(i, 7), len(w), sum(x in counts for x in w), n, sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w)) for i, w in docs}
    for r in results(queries.language_model_scores).collect():
        assert tuple(r)[1:5] == expected[r["doc_id"]][:4] and r["base_score"] == pytest.approx(expected[r["doc_id"]][4])


def test_fingerprints(results, texts):
    for r in results(queries.near_duplicate_documents).collect():
        if r["doc_id"] in texts:
            words = texts[r["doc_id"]].encode().lower().split()
            shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
            hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
            bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
            assert r["fingerprint"] == f"{bits:016x}" and r["component_id"] <= r["doc_id"]


@pytest.mark.parametrize("query", [queries.document_languages, queries.quality_scores], ids=lambda q: q.__name__)
def test_folds_and_scores(results, query):
    for r in results(query).collect():
        assert r["held_out"] == fold(r["doc_id"], 4) and 0 <= r["score"] <= 1
        if query is queries.quality_scores:
            assert r["predicted"] == (r["score"] >= 0.7)
