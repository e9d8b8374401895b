"""Key sets and joinable columns against searches over every set and pair of columns."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tablekit.operators import keys
from tablekit.plans.catalog import JOINED_TABLES
from tablekit.plans import catalog
from tablekit.sources.tables import read_named


def brute_keys(rows: list[tuple], names: list[str]) -> set[tuple]:
    rows, found = list(dict.fromkeys(rows)), []
    for size in range(1, len(names) + 1):
        for own in combinations(range(len(names)), size):
            if not any(set(k) <= set(own) for k in found) and len({tuple(r[c] for c in own) for r in rows}) == len(rows):
                found.append(own)
    return {(",".join(names[c] for c in own), len(own), any(r[c] is None for r in rows for c in own)) for own in found}


@pytest.mark.parametrize("seed", range(5))
def test_smallest_keys(spark, seed, monkeypatch):
    monkeypatch.setattr(keys, "SAMPLE_ROWS", [3, 200_000][seed % 2])
    rng = random.Random(seed)
    rows = [tuple(rng.choice([None, *range(n)]) for n in (2, 3, 4, 6, 9)) for _ in range(60 if seed else 1)]
    rows = [(str(a) if a is not None else None, b, c, d, e) for a, b, c, d, e in rows + rows[:5]]
    df = spark.createDataFrame(rows, "a string, b int, c long, d int, e int")
    assert {tuple(r) for r in keys.unique_keys(df).collect()} == brute_keys(rows, df.columns)


def test_keys_of_odd_tables(spark):
    empty = spark.createDataFrame([], "a int, b int")
    assert sorted(tuple(r) for r in keys.unique_keys(empty).collect()) == [("a", 1, False), ("b", 1, False)]
    nan = float("nan")
    swapped = spark.createDataFrame([(None, "x", nan), ("x", None, nan), ("x", None, nan)], "a string, b string, c double")
    assert sorted(tuple(r) for r in keys.unique_keys(swapped).collect()) == [("a", 1, True), ("b", 1, True)]


def brute_joins(tables: dict) -> set[tuple]:
    values = {}
    for name, df in tables.items():
        rows = df.collect()
        for column, kind in df.dtypes:
            if kind in ("string", "int", "bigint", "smallint", "tinyint"):
                values[name, column] = {r[column] for r in rows} - {None}
    return {
        (*a, *b, len(own), len(own & other))
        for a, own in values.items() for b, other in values.items()
        if a != b and own and 10 * len(own & other) >= 9 * len(own)
    }


def test_joinable_columns(spark, sf0001):
    found = {tuple(r) for r in catalog.joinable_columns(spark, sf0001).collect()}
    assert found == brute_joins({name: read_named(spark, sf0001, name) for name in JOINED_TABLES})
    assert ("orders", "o_custkey", "customer", "c_custkey") in {r[:4] for r in found}


def test_joinable_columns_of_odd_tables(spark):
    a = spark.createDataFrame([(1, "1", None)] * 3 + [(2, "x", None)], "i tinyint, s string, nothing string")
    b = spark.createDataFrame([(i, str(i), 1.0) for i in range(10)], "i long, s string, d double")
    wide = spark.createDataFrame([tuple(range(70))], ", ".join(f"c{i} int" for i in range(70)))
    for tables in ({"a": a, "b": b}, {"a": a, "wide": wide}, {"none": a.select("nothing"), "b": b.select("d")}):
        assert {tuple(r) for r in keys.joinable_columns(tables).collect()} == brute_joins(tables)
