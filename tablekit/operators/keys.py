"""Which columns identify a table's rows, and which columns tables can be joined by.

Values travel as two 64-bit hashes with different seeds, so the widest column costs as much
as a number, and every aggregate has a fixed width and is combined inside each task before
the shuffle. Two different values agree in both hashes with a chance of one in 2**128.
"""

from __future__ import annotations

from itertools import combinations
from math import inf, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, MapType, StringType

from tablekit.sources.tables import quote

SEEDS = (1, 2)
SAMPLE_ROWS = 200_000


def _hashes(parts: list[Column]) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *parts) for seed in SEEDS]


def unique_keys(df: DataFrame) -> DataFrame:
    """Every smallest set of columns that identifies the rows of ``df``: ``key_columns``
    (names in table order, joined by commas), ``n_columns`` and ``has_null``, whether any of
    them holds a NULL.

    Repeated rows count once; NULL equals NULL and NaN equals NaN. Sets are tried by size,
    and none that contains a key. A set is ruled out without a look at the rows when its
    columns have too few different values between them, and large tables rule out most
    others on some of their rows; what is left is tested on all rows, one size in one job.
    In a table without rows every single column is a key.
    """
    names = df.columns
    columns = [F.col(quote(f.name)) for f in df.schema.fields]
    # Maps have no hash; their entries, sorted, identify them. A NULL alone does not change
    # a hash, so whether a value is NULL is hashed too.
    values = [F.array_sort(F.map_entries(c)) if isinstance(f.dataType, MapType) else c for c, f in zip(columns, df.schema.fields)]
    parts = [[c.isNull(), v] for c, v in zip(columns, values)]
    everything = tuple(range(len(names)))
    # Every value is hashed once; the hash of a set of columns is that of their hashes.
    hashed = df.select(*[h.alias(f"c{i}_{at}") for i, part in enumerate(parts) for at, h in enumerate(_hashes(part))])

    def of(own: tuple[int, ...]) -> list[Column]:
        return [F.xxhash64(*[f"c{c}_{at}" for c in own]) for at in range(2)]

    rows = hashed.select("*", *[h.alias(f"row{at}") for at, h in enumerate(of(everything))])

    def test(rows: DataFrame, sets: list[tuple[int, ...]]) -> dict[tuple[int, ...], tuple[int, bool]]:
        """For each set its number of different values, and whether it identifies the rows."""
        entries = [
            F.struct(F.lit(at).alias("at"), *[h.alias(f"h{i}") for i, h in enumerate(of(own))])
            for at, own in enumerate(sets)
        ]
        found = (
            rows.select("row0", "row1", F.explode(F.array(*entries)).alias("e"))
            .groupBy("e.at", "e.h0", "e.h1")
            .agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("row0", "row1") for f in (F.min, F.max)])
            .groupBy("at")
            .agg(F.count("*").alias("n"), F.bool_and(F.expr("min_row0 = max_row0 and min_row1 = max_row1")).alias("unique"))
        )
        return {sets[r["at"]]: (r["n"], r["unique"]) for r in found.collect()}

    facts = df.agg(F.count("*"), *[F.count_if(c.isNull()) for c in columns]).first()
    if not facts[0]:
        keys = [(c,) for c in everything]
        return _keys(df, keys, facts)
    some = rows.limit(SAMPLE_ROWS) if facts[0] > 10 * SAMPLE_ROWS else None
    first = test(rows, list(dict.fromkeys([*[(c,) for c in everything], everything])))
    n_rows = first[everything][0]
    # How many different values a set can have at most.
    most = {own: n for own, (n, _) in first.items()}
    keys = [own for own, (_, unique) in first.items() if unique and len(own) == 1]
    for size in range(2, len(names) + 1):
        sets = [own for own in combinations(everything, size) if not any(set(key) <= set(own) for key in keys)]
        if not sets:
            break
        for own in sets:
            known_most = min(most.get(part, inf) * most[(c,)] for c in own for part in [tuple(x for x in own if x != c)])
            most[own] = min(most.get(own, inf), known_most, prod(most[(c,)] for c in own))
        sets = [own for own in sets if most[own] >= n_rows]
        if sets and some is not None:
            tried = test(some, sets)
            sets = [own for own in sets if tried[own][1]]
        if sets:
            tested = test(rows, sets)
            most |= {own: n for own, (n, _) in tested.items()}
            keys += [own for own in sets if tested[own][1]]
    return _keys(df, keys, facts)


def _keys(df: DataFrame, keys: list[tuple[int, ...]], facts) -> DataFrame:
    rows = [(",".join(df.columns[c] for c in own), len(own), any(facts[1 + c] for c in own)) for own in keys]
    return df.sparkSession.createDataFrame(rows, "key_columns string, n_columns int, has_null boolean")


def joinable_columns(tables: dict[str, DataFrame], least: tuple[int, int] = (9, 10)) -> DataFrame:
    """Ordered pairs of columns of ``tables`` where the second holds at least ``least`` (a
    share, as numerator and denominator) of the first one's different values: table_name,
    column_name, other_table, other_column, ``n_values`` and ``n_found``.

    Whole numbers of any width compare by value, texts byte for byte; other columns and
    NULLs are left out. Each different value gets one bit for every column that holds it,
    so one aggregate over all tables finds all pairs; what is left are the few
    combinations of columns that occur, with the number of their values.
    """
    columns, values = [], []
    for table, df in tables.items():
        entries = []
        for f in df.schema.fields:
            if isinstance(f.dataType, (IntegralType, StringType)):
                value = F.col(quote(f.name))
                whole = isinstance(f.dataType, IntegralType)
                hashed = _hashes([F.lit(whole), value.cast("long") if whole else value])
                entries.append(F.when(value.isNotNull(), F.struct(F.lit(len(columns)).alias("at"), *[h.alias(f"h{i}") for i, h in enumerate(hashed)])))
                columns.append((table, f.name))
        if entries:
            values.append(df.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*"))
    spark = next(iter(tables.values())).sparkSession
    names = F.broadcast(spark.createDataFrame([(i, *c) for i, c in enumerate(columns)], "at int, t string, c string"))
    if not values:
        return spark.createDataFrame([], "table_name string, column_name string, other_table string, other_column string, n_values long, n_found long")
    every = values[0]
    for more in values[1:]:
        every = every.unionAll(more)
    words = range(len(columns) // 63 + 1)
    bits = [F.when(F.floor(F.col("at") / 63) == w, F.expr("shiftleft(1L, at % 63)")).otherwise(F.lit(0).cast("long")) for w in words]
    held = every.select("h0", "h1", *[b.alias(f"w{w}") for w, b in enumerate(bits)]).groupBy("h0", "h1").agg(*[F.bit_or(f"w{w}").alias(f"w{w}") for w in words])
    together = held.groupBy(*[f"w{w}" for w in words]).agg(F.count("*").alias("n"))
    places = F.filter(
        F.sequence(F.lit(0), F.lit(len(columns) - 1)),
        lambda i: F.get(F.array(*[f"w{w}" for w in words]), F.floor(i / 63).cast("int")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), i % 63)) != 0,
    )
    pairs = (
        together.select("n", places.alias("held"))
        .select("n", "held", F.explode("held").alias("a"))
        .select("n", "a", F.explode("held").alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_found"))
    )
    own = pairs.where("a = b").select("a", F.col("n_found").alias("n_values"))
    enough = F.col("n_found") * least[1] >= F.col("n_values") * least[0]
    return (
        pairs.where("a <> b").join(own, "a").where(enough)
        .join(names.toDF("a", "table_name", "column_name"), "a")
        .join(names.toDF("b", "other_table", "other_column"), "b")
        .select("table_name", "column_name", "other_table", "other_column", "n_values", "n_found")
    )
