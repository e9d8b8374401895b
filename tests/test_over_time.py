"""Statements, name matches, demand levels and clustered tables against plain searches."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from fractions import Fraction
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.operators import levels, names, statements
from tablekit.plans import basket
from tablekit.session import fresh_table_name
from tests.conftest import assert_same_rows


def test_running_totals_of_a_hot_key(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 1, 1, 1, 1, 2, 3]), i, float(rng.randrange(100))) for i in range(5000)]
    expected, so_far = [], {}
    for key, i, amount in rows:
        so_far[key] = so_far.get(key, 0.0) + amount
        expected.append((key, i, amount, so_far[key]))
    df = spark.createDataFrame(rows, "key int, i int, amount double").repartition(5)
    assert_same_rows(statements.running_totals(df, "key", ["i"], "amount").collect(), expected)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_name_matches(spark):
    rng = random.Random(2)
    letters = ["a", "b", "é", "😀", " "]
    rows = [(i, None if i % 50 == 0 else "".join(rng.choices(letters, k=rng.randrange(9)))) for i in range(300)]
    expected = {(i, j, distance(a, b)) for i, a in rows for j, b in rows if i < j and a and b and distance(a, b) <= 2}
    found = names.name_matches(spark.createDataFrame(rows, "i int, name string"), "i", "name").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_name_variants_are_not_broadcast(spark, capsys):
    few = spark.sql("SELECT * FROM VALUES (1, 'amber'), (2, 'ambr') AS t(i, name)")
    names.name_matches(few, "i", "name").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [variant" in plan and "BroadcastHashJoin [variant" not in plan


def cheapest(demand: list[int], least: int) -> list[int]:
    """The best division by exact sums over all divisions."""
    days = len(demand)
    half = Fraction(sum((b - a) ** 2 for a, b in zip(demand, demand[1:])), 2 * (days - 1))

    @cache
    def on(i: int) -> list[tuple[int, ...]]:
        return [()] if i == days else [(i, *rest) for j in range(i + least, days + 1) for rest in on(j)]

    def cost(starts):
        spread = Fraction(0)
        for a, b in zip(starts, [*starts[1:], days]):
            own = demand[a:b]
            spread += sum(x * x for x in own) - Fraction(sum(own) ** 2, len(own))
        return spread, len(starts)

    exact = {starts: cost(starts) for starts in on(0)}
    total = {s: float(spread) + 3 * math.log(days) * float(half) * n for s, (spread, n) in exact.items()}
    low = min(total.values())
    return list(min((s for s in total if total[s] <= low + 1e-9 * (1 + low)), key=lambda s: (len(s), s)))


def test_levels_are_the_cheapest():
    rng = random.Random(3)
    series = [[rng.choice([0, 0, 1, 5])] * 4 + [rng.randrange(k) for _ in range(5)] + [rng.randrange(k) + 4 for _ in range(6)] for k in (1, 2, 3, 9) for _ in range(25)]
    series += [[0] * 15, [1] * 15, [0, 1] * 7 + [0], [0] * 7 + [9] + [0] * 7]
    assert levels.best_levels(np.array(series), 3) == [cheapest(s, 3) for s in series]


def test_demand_levels(spark, sf0001):
    start, end = date(2026, 1, 1), date(2026, 6, 30)
    found = levels.demand_levels(basket.basket_lines(spark, sf0001), start, end).collect()
    by_product: dict = {}
    for r in sorted(found):
        by_product.setdefault(r["product"], []).append(r)
    for own in by_product.values():
        assert own[0]["first_day"] == start and own[-1]["last_day"] == end
        assert all(a["last_day"] + timedelta(1) == b["first_day"] for a, b in zip(own, own[1:]))
    assert len(by_product["sku-00042"]) >= 1 and all(r["mean_demand"] >= 0 for r in found)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_lookups_read_few_files(spark, request, folder):
    tables, table = request.getfixturevalue(folder), fresh_table_name("t_clustered")
    lookups = basket.clustered_layout(spark, tables, table).collect()
    rows = basket.basket_lines(spark, tables)
    n, stored = rows.count(), spark.table(table)
    assert stored.exceptAll(rows).count() == rows.exceptAll(stored).count() == 0
    sizes = [r["count"] for r in stored.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(sizes) == 64 and max(sizes) <= n / 30
    assert all(1 <= r["n_files"] <= 64 * (1 / 3 + r["n_rows"] / n) for r in lookups)
    assert sum(r["n_rows"] for r in lookups if r["column_name"] == "account_id") == rows.where("account_id is not null").count()
