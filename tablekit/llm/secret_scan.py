"""Secret scans over every version of every file, with a ledger of scanned content.

Texts are addressed by the SHA-256 of their content. The ledger holds, for each content
and rule set already scanned, the secrets found there; a scan reads only content that the
ledger lacks under the current rules, once however many paths hold it, and then joins the
findings back to all paths. Everything is built-in column functions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A private key reaches from its first line to its END line, the next with five dashes.
# Without one it reaches over the base64 that follows: runs that are long, padded or alone
# on their line, which may be quoted or end in a written-out \n. No group repeats without
# bound, as that would use up the stack on long texts.
_KEY_LINE = r"[A-Z ]{0,30}PRIVATE KEY-----"
_KEY_GAP = r"""(?:\\[nr]|[\s"'>#|*,;])"""
_KEY_TEXT = r"[A-Za-z0-9+/]++(?:(?<=[A-Za-z0-9+/]{40})|={1,2}(?![A-Za-z0-9+/=])|[ \t]*+(?:\\[nr]|[\r\n]|\z))"
_KEY_REST = (
    r"(?:\s{1,4}(?:Proc-Type|DEK-Info):[^\r\n\\]*+){0,2}"
    rf"[\s\S]*?(?={_KEY_GAP}{{1,80}}+(?!{_KEY_TEXT})|(?!{_KEY_GAP})[^A-Za-z0-9+/=]|\z)"
)

# kind, pattern, the group whose length counts, its least length. Matches that are too
# short are dropped after matching, as they use up their characters.
RULES = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
    ("private_key", rf"-----BEGIN {_KEY_LINE}(?:(?>[\s\S]*?-----)END {_KEY_LINE}|{_KEY_REST})", 0, 1),
)
KINDS = tuple(rule[0] for rule in RULES)


def rules_version(rules=RULES) -> str:
    """A name for the rule set that changes with any rule."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _matches(text: Column, rank: int, rule: tuple) -> Column:
    """Spans (start, rank, end) of one rule's matches in ``text``, in code points.

    Splitting at the pattern gives the text between the matches; adding up the lengths of
    both gives the places. Texts without a match skip that work.
    """
    _, pattern, group, least = rule
    wanted = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pieces = F.arrays_zip(gaps.alias("gap"), lengths.alias("length"), wanted.alias("wanted"))
    found = "array<struct<start:int,rank:int,end:int,wanted:int>>"
    walked = F.aggregate(
        F.filter(pieces, lambda p: p["length"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(found).alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + p["gap"] + p["length"]).alias("at"),
            F.concat(
                done["spans"],
                F.array(
                    F.struct(
                        (done["at"] + p["gap"]).alias("start"),
                        F.lit(rank).alias("rank"),
                        (done["at"] + p["gap"] + p["length"]).alias("end"),
                        p["wanted"].alias("wanted"),
                    )
                ),
            ).alias("spans"),
        ),
    )["spans"]
    kept = F.transform(
        F.filter(walked, lambda s: s["wanted"] >= least),
        lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")),
    )
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast("array<struct<start:int,rank:int,end:int>>"))


def secret_spans(text: Column, rules=RULES) -> Column:
    """All secrets in ``text``: array of (start, rank, end) by start, then rank, where
    rank is the rule's place in ``rules``, places count code points and end is
    exclusive. Spans of different rules may overlap."""
    return F.array_sort(F.concat(*[_matches(text, rank, rule) for rank, rule in enumerate(rules)]))


def _exists(df: DataFrame, path: str) -> bool:
    jvm = df.sparkSession.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    return place.getFileSystem(conf).exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))


def scan_versions(versions: DataFrame, ledger: str, rules=RULES, keep_text: bool = False) -> DataFrame:
    """``versions`` (any id columns and ``text``) with ``blob``, the content's SHA-256, and
    ``spans``, its secrets as in :func:`secret_spans`; without the text unless asked.

    ``ledger`` is a folder on shared storage, made by the first scan. Later scans with
    the same rules read only texts whose content is new; a changed rule set scans
    everything once more. One scan at a time may write to a ledger. NULL texts count as
    empty; repeated rows each get a result; an empty table gives an empty result; columns
    called ``blob`` or ``spans`` are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    addressed = versions.drop("blob", "spans").withColumn("blob", F.unhex(F.sha2(text, 256)))
    version = rules_version(rules)
    contents = addressed.select("blob", text.alias("text"))
    read = versions.sparkSession.read.schema("blob binary, rules string, spans array<struct<start:int,rank:int,end:int>>")
    if _exists(versions, ledger):
        contents = contents.join(read.parquet(ledger).where(F.col("rules") == version), "blob", "left_anti")
    (
        contents.dropDuplicates(["blob"])
        .select("blob", F.lit(version).alias("rules"), secret_spans(F.col("text"), rules).alias("spans"))
        .write.mode("append")
        .parquet(ledger)
    )
    # Most content has no secrets, so only the rest is joined back.
    found = read.parquet(ledger).where((F.col("rules") == version) & (F.size("spans") > 0)).select("blob", "spans")
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    paths = addressed if keep_text else addressed.drop("text")
    return paths.join(found, "blob", "left").withColumn("spans", F.coalesce("spans", none))


def joined_spans(spans: Column, rules=RULES) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in their order."""
    kinds = F.array(*[F.lit(rule[0]) for rule in rules])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def count_kind(spans: Column, kind: str, rules=RULES) -> Column:
    """How many of the spans are of one kind, as bigint."""
    rank = [rule[0] for rule in rules].index(kind)
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span of :func:`secret_spans` replaced by ``mark``; spans that
    overlap an earlier one are covered by its mark."""
    walked = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= done["at"],
                F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)),
            ).otherwise(done["text"]).alias("text"),
        ),
    )
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(walked["text"], F.substring(text, walked["at"] + 1, F.length(text)))
    )
