"""Profiles: against Spark's built-in describe, and on edge cases."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators import profile
from tablekit.operators.profile import describe_columns, mergeable_profile, merged_profile
from tablekit.plans import catalog
from tablekit.plans.jobs import update_profile
from tablekit.session import fresh_table_name
from tablekit.sources.tables import read_named, table_scan


def as_dict(df):
    rows = df.collect()
    return {r[0]: r.asDict() for r in rows}


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    try:
        x, y = float(a), float(b)
    except ValueError:
        return a == b
    if math.isnan(x) or math.isnan(y):
        return math.isnan(x) and math.isnan(y)
    return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_builtin_describe_on_numbers_and_text(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    for name in ("survey_csv", "accounts"):
        df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        kept = [c for c, t in df.dtypes if t in ("string", "bigint", "double", "int")]
        ours = as_dict(profile.describe_columns(df, kept))
        builtin = as_dict(df.describe(*kept))
        for stat in profile.STATISTICS:
            # The built-in deviation loses about 1e-9 on large values with a small
            # spread (ids); ours is checked against exact arithmetic below.
            rel = 1e-8 if stat == "stddev" else 1e-9
            for c in kept:
                assert close(ours[stat][c], builtin[stat][c], rel), (name, stat, c, ours[stat][c], builtin[stat][c])


def test_deviation_is_exact_for_large_ids(spark, sf001):
    from fractions import Fraction

    df = catalog.accounts(spark, sf001)
    ids = [r[0] for r in df.select("account_id").collect()]
    n, total, squares = len(ids), sum(ids), sum(x * x for x in ids)
    exact = math.sqrt(Fraction(n * squares - total * total, n * (n - 1)))
    got = float(as_dict(profile.describe_columns(df))["stddev"]["account_id"])
    assert math.isclose(got, exact, rel_tol=1e-12)


def test_text_rules(spark):
    df = spark.createDataFrame([("10",), ("9",), ("abc",), (" 34 ",), ("NaN",), (None,)], "s string")
    got = as_dict(profile.describe_columns(df))
    assert got["count"]["s"] == "5"
    assert got["mean"]["s"] == "NaN"
    assert (got["min"]["s"], got["max"]["s"]) == (" 34 ", "abc")
    clean = spark.createDataFrame([("10",), ("9",), ("abc",), (" 34.0 ",)], "s string")
    assert float(as_dict(profile.describe_columns(clean))["mean"]["s"]) == pytest.approx(53 / 3)


def test_empty_one_row_and_all_null(spark):
    empty = spark.createDataFrame([], "a double, b string")
    got = as_dict(profile.describe_columns(empty))
    assert got["count"] == {"summary": "count", "a": "0", "b": "0"}
    assert all(got[s]["a"] is None for s in ("mean", "stddev", "min", "max"))
    one = spark.createDataFrame([(1.5, None)], "a double, b string")
    got = as_dict(profile.describe_columns(one))
    assert (got["mean"]["a"], got["stddev"]["a"], got["min"]["a"]) == ("1.5", None, "1.5")
    assert got["count"]["b"] == "0" and got["max"]["b"] is None


def test_other_types_and_awkward_names(spark):
    df = spark.createDataFrame(
        [(True, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5), [1], 1.0),
         (False, dt.date(2023, 5, 6), dt.datetime(2024, 1, 2, 3, 4, 5, 120000), None, 2.0)],
        "flag boolean, day date, at timestamp, arr array<int>, `a.b` double",
    )
    got = as_dict(profile.describe_columns(df))
    assert (got["min"]["flag"], got["max"]["flag"]) == ("false", "true")
    assert (got["min"]["day"], got["max"]["day"]) == ("2023-05-06", "2024-01-02")
    assert (got["min"]["at"], got["max"]["at"]) == ("2024-01-02 03:04:05", "2024-01-02 03:04:05.12")
    assert got["mean"]["at"] is None and got["count"]["arr"] == "1" and got["min"]["arr"] is None
    assert got["mean"]["a.b"] == "1.5"
    with pytest.raises(ValueError):
        profile.describe_columns(df.withColumnRenamed("flag", "summary"))
    relabelled = profile.describe_columns(df.withColumnRenamed("flag", "summary"), label_col="stat")
    assert relabelled.columns[:2] == ["stat", "summary"]


def test_row_count_comes_with_the_profile(spark, sf001):
    df = catalog.accounts(spark, sf001)
    n, rows, schema = profile.profile_with_row_count(df)
    assert n == df.count()
    lazy = as_dict(profile.describe_columns(df))
    assert {r[0]: r.asDict() for r in spark.createDataFrame(rows, schema).collect()} == lazy


def test_replication_keeps_mean_min_max(spark, sf001):
    base = as_dict(catalog.describe_survey(spark, sf001))
    x5 = as_dict(catalog.replicate_and_profile(spark, sf001.replace("sf0.01", "sf0.01"), times=5))
    accounts = as_dict(profile.describe_columns(catalog.accounts(spark, sf001)))
    for c in accounts["count"]:
        if c == "summary":
            continue
        assert int(x5["count"][c]) == 5 * int(accounts["count"][c])
        for stat in ("mean", "min", "max"):
            assert close(x5[stat][c], accounts[stat][c]), (stat, c)
    assert base["count"]["person_id"] == str(spark.read.parquet(f"{sf001}/survey_csv.parquet").count())


def test_partitioned_profile_equals_flat(spark, sf001):
    flat = as_dict(profile.describe_columns(catalog.accounts(spark, sf001)))
    part = as_dict(catalog.profile_partitioned_table(spark, sf001))
    assert list(part["count"]) == ["summary", "account_id", "account_name", "region_code", "opened_at",
                                   "credit_limit", "updated_at", "status"]
    for stat in profile.STATISTICS:
        for c in flat[stat]:
            assert close(part[stat][c], flat[stat][c]), (stat, c)


def test_approx_percentiles_and_distinct(spark, sf001):
    df = catalog.accounts(spark, sf001)
    got = as_dict(catalog.approx_profile_percentiles(spark, sf001))
    assert list(got) == ["25%", "50%", "75%"]
    ids = sorted(r[0] for r in df.select("account_id").collect())
    for label, q in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        value = int(got[label]["account_id"])
        lo = ids[max(0, math.ceil((q - 0.01) * len(ids)) - 1)]
        hi = ids[min(len(ids) - 1, math.ceil((q + 0.01) * len(ids)) - 1)]
        assert lo <= value <= hi and value in ids
    distinct = {r[0]: r[1] for r in catalog.approx_column_distinct(spark, sf001).collect()}
    for c in df.columns:
        exact = df.select(c).where(F.col(c).isNotNull()).distinct().count()
        assert abs(distinct[c] - exact) <= 0.05 * exact
    empty = profile.approx_column_distinct(df.limit(0))
    assert {r[0]: r[1] for r in empty.collect()} == {c: 0 for c in df.columns}


def test_deviation_with_non_finite_values_first(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (3.0,)], "x double")
    assert as_dict(profile.describe_columns(df))["stddev"]["x"] == "NaN"
    finite = spark.createDataFrame([(None,), (1e12 + 1,), (1e12 + 3,)], "x double")
    assert float(as_dict(profile.describe_columns(finite))["stddev"]["x"]) == math.sqrt(2.0)


def test_distinct_counts_for_maps_and_arrays(spark):
    df = spark.createDataFrame(
        [({"a": 1}, [1, 2]), ({"a": 1}, [1, 2]), ({"b": 2, "a": 1}, None), (None, [3])],
        "m map<string,int>, xs array<int>",
    )
    got = {r[0]: r[1] for r in profile.approx_column_distinct(df).collect()}
    assert got == {"m": 2, "xs": 2}


def test_wide_integers_and_late_first_values(spark):
    df = spark.createDataFrame([(-9 * 10**18, -2 * 10**9), (9 * 10**18, 2 * 10**9)], "a bigint, b int")
    got = as_dict(profile.describe_columns(df))["stddev"]
    assert float(got["a"]) == pytest.approx(9e18 * math.sqrt(2)) and float(got["b"]) == pytest.approx(2e9 * math.sqrt(2))
    ids = spark.range(0, 5000, numPartitions=1).select(F.when(F.col("id") >= 2000, F.col("id") + 10**10).alias("x"))
    exact = math.sqrt(sum((i - 1499.5) ** 2 for i in range(3000)) / 2999)
    assert float(as_dict(profile.describe_columns(ids))["stddev"]["x"]) == pytest.approx(exact, rel=1e-12)


@pytest.mark.parametrize("name, cuts", [("basket_lines", [0.2]), ("accounts", [1e-9, 1.0])])
def test_profiles_merge(spark, odd, name, cuts):
    df = read_named(spark, odd, name)
    more = {"ids": F.lit(10**15) + F.xxhash64(df.columns[0]) % 7, "list": F.array(F.lit(1)), "sure": F.lit(True), "none": F.lit(None).cast("int")}
    whole = df.withColumns(more)
    merged = merged_profile(reduce(DataFrame.unionAll, [mergeable_profile(part) for part in whole.randomSplit([*cuts, 0.3], 7)]))
    expected = describe_columns(whole)
    assert merged.columns == expected.columns
    for got, want in zip(merged.collect(), expected.collect()):
        for a, b, column in zip(got, want, merged.columns):
            assert close(a, b), (got[0], column, a, b)


def test_a_growing_profile(spark):
    parts, output = fresh_table_name("t_parts"), fresh_table_name("t_growing")
    days = [spark.createDataFrame(rows, "n long, s string") for rows in ([(1, "9"), (2, None)], [(9, "10"), (None, "b")])]
    for day, rows in [(0, days[0]), (1, days[0]), (1, days[1]), (0, days[0])]:
        update_profile(spark, rows, f"day {day}", parts, output)
    assert as_dict(table_scan(spark, output)) == as_dict(describe_columns(days[0].union(days[1])))
