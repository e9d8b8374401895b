"""Packed-record parsing and operators on small hand-made records, edge cases included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablekit.functions import packed as pk
from tablekit.operators import packed

# Two small packed records, made up for these tests.
EXAMPLE = [(0, "tea,t1,4|jam,t3,2.5|jam,t2,-1"), (1, "rye,t5,0.25|jam,t4,6")]


def records(spark, rows):
    return spark.createDataFrame(rows, "record_id bigint, line string")


def items_of(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(pk.items_of(F.col("line"))).first()[0]


@pytest.mark.parametrize(
    "line,expected",
    [
        ("a|b||", ["a", "b"]),
        ("|a", ["", "a"]),
        ("a||b", ["a", "", "b"]),
        ("|", []),
        ("||", []),
        ("", [""]),
        (None, []),
        ("a", ["a"]),
        ("a|b|", ["a", "b"]),
    ],
)
def test_split_follows_the_jvm(spark, line, expected):
    assert items_of(spark, line) == expected


@pytest.mark.parametrize(
    "item,reason",
    [
        ("", "empty_item"),
        ("p,t", "missing_field"),
        ("p,t,", "missing_field"),
        (",,,", "missing_field"),
        ("p,t,x", "bad_amount"),
        ("p,t,n/a", "bad_amount"),
        ("p,t,1,234", None),
        ("p,t,,5", "bad_amount"),
        ("p,t,1,z", None),
        ("p,t, 12.5", None),
        ("p,t,4.125e-03", None),
        ("p,t,NaN", None),
        ("p,t,-Infinity", None),
        ("p,t,inf", "bad_amount"),
        ("p,t,1.5d", "bad_amount"),
        ("p,t,.5", None),
        ("p,t,1.", None),
    ],
)
def test_item_reason(spark, item, reason):
    row = spark.createDataFrame([(item,)], "item string").select(pk.item_reason(F.col("item"))).first()
    assert row[0] == reason


def test_fields_and_amounts(spark):
    df = spark.createDataFrame([("p,t,1,z",), (",a1,-3",), ("x,y, 2.5 ",), ("q,r,Infinity",)], "item string")
    got = df.select(pk.product_of(F.col("item")), pk.ts_of(F.col("item")), pk.amount_of(F.col("item"))).collect()
    assert [tuple(r) for r in got] == [("p", "t", 1.0), ("", "a1", -3.0), ("x", "y", 2.5), ("q", "r", math.inf)]


def test_example_records(spark):
    df = records(spark, EXAMPLE)
    assert packed.item_count(df).first()["n"] == 5
    assert packed.items_explode(df).count() == 5
    assert sorted(r[0] for r in packed.distinct_keys(df).collect()) == ["jam", "rye", "tea"]
    sums = {r[0]: r[1] for r in packed.sum_by_key(df).collect()}
    assert sums == pytest.approx({"tea": 4.0, "jam": 7.5, "rye": 0.25})
    mins = {r[0]: r[1] for r in packed.min_by_key(df).collect()}
    assert mins == pytest.approx({"tea": 4.0, "jam": -1.0, "rye": 0.25})
    maxs = {r[0]: r[1] for r in packed.max_by_key(df).collect()}
    assert maxs == pytest.approx({"tea": 4.0, "jam": 6.0, "rye": 0.25})
    per_record = {r[0]: r[1] for r in packed.record_amount_sum(df).collect()}
    assert per_record == pytest.approx({0: 5.5, 1: 6.25})
    order = [r["item"] for r in packed.sort_items(df).orderBy("position").collect()]
    assert order == ["tea,t1,4", "jam,t2,-1", "jam,t3,2.5", "jam,t4,6", "rye,t5,0.25"]
    arrays = packed.items_array(df).orderBy("record_id").collect()
    assert [len(r[1]) for r in arrays] == [3, 2]


def test_nan_makes_group_results_nan(spark):
    df = records(spark, [(0, "p,t,1|p,t,NaN"), (1, "q,t,-1|q,t,-Infinity")])
    stats = {r["product"]: r for r in packed.key_amount_stats(df).collect()}
    assert all(math.isnan(stats["p"][c]) for c in ("total", "min_amount", "max_amount"))
    assert stats["q"]["min_amount"] == -math.inf and stats["q"]["max_amount"] == -1.0
    assert math.isnan(packed.min_by_key(df).where("product = 'p'").first()[1])


def test_positions_do_not_depend_on_shuffle_reuse(spark):
    df = records(spark, [(i, f"p,t{i * 7919 % 1000:04d},1") for i in range(5000)]).repartition(6)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = sorted(r["position"] for r in packed.sort_items(df).collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == list(range(1, 5001))


def test_time_text_sorts_as_text(spark):
    df = records(spark, [(0, "p,a2,1|p,a10,1")])
    assert [r["item"] for r in packed.sort_items(df).orderBy("position").collect()] == ["p,a10,1", "p,a2,1"]


def test_global_position_matches_a_single_window(spark):
    rows = [(i % 37, f"p{i % 5},t{(i * 7919) % 101:03d},{i}|q,t{i % 13:03d},1") for i in range(2000)]
    df = records(spark, rows).repartition(7)
    got = [(r["position"], r["record_id"], r["pos"], r["item"]) for r in packed.sort_items(df).collect()]
    assert sorted(p for p, *_ in got) == list(range(1, 4001))
    items = packed.explode_items(df).withColumn("ts", pk.ts_of(F.col("item")))
    from pyspark.sql import Window

    brute = items.select(
        F.row_number().over(Window.orderBy("ts", "record_id", "pos", "item")).alias("position"),
        "record_id", "pos", "item",
    ).collect()
    by_pos = {p: (rid, pos, item) for p, rid, pos, item in got}
    for r in brute:
        assert by_pos[r["position"]] == (r["record_id"], r["pos"], r["item"])
    first = packed.sorted_items_first_n(df, 100).orderBy("position").collect()
    assert [r["position"] for r in first] == list(range(1, 101))
    assert [r["item"] for r in first] == [by_pos[p][2] for p in range(1, 101)]


@pytest.mark.parametrize("line,bad", [("p,t", "p,t"), ("p,t,x", "p,t,x"), ("|p,t,1", ""), ("p,t,1|q,t", "q,t")])
def test_strict_operators_fail_on_a_bad_item(spark, line, bad):
    df = records(spark, [(0, line)])
    # The sort runs two stages at once; Spark then wraps both failures in one error.
    for operator in (packed.sum_by_key, packed.record_amount_sum, packed.sort_items, packed.items_parse):
        with pytest.raises(Exception) as failure:
            operator(df).collect()
        assert f"bad packed item: '{bad}'" in str(failure.value)


def test_record_item_stats_edges(spark):
    df = spark.createDataFrame(
        [(0, None), (1, "|"), (2, ""), (3, "p,t,1|bad|q,t,2||")],
        "record_id bigint, line string",
    ).withColumn("received_at", F.current_timestamp())
    got = {r["record_id"]: r for r in packed.record_item_stats(df).collect()}
    assert (got[0]["n_items"], got[0]["total"], got[0]["first_item"]) == (0, 0.0, None)
    assert (got[1]["n_items"], got[1]["last_item"]) == (0, None)
    assert (got[2]["n_items"], got[2]["n_valid"], got[2]["first_item"]) == (1, 0, "")
    assert (got[3]["n_items"], got[3]["n_valid"], got[3]["total"]) == (3, 2, 3.0)
    assert (got[3]["first_item"], got[3]["last_item"]) == ("p,t,1", "q,t,2")


def test_counts_add_up(spark, sf001):
    from tablekit.plans import basket

    n = basket.item_count(spark, sf001).first()["n"]
    assert basket.count_by_key(spark, sf001).agg(F.sum("n_items")).first()[0] == n
    assert basket.item_validation_summary(spark, sf001).agg(F.sum("n_items")).first()[0] == n
    assert basket.items_explode(spark, sf001).count() == n


def test_hot_product_share_by_hand(spark):
    # Baskets of two days and one without a time, made up for this test.
    rows = [("b,t,1|a,t,1", "2026-01-01"), ("c,t,1", "2026-01-01"), ("x,t,1|y,t,1|y,t,2", "2026-01-02"), ("z,t,1", None)]
    df = spark.createDataFrame(rows, "line string, day string").withColumn("event_time", F.to_timestamp("day")).drop("day")
    got = {str(r["day"]): tuple(r)[1:4] for r in packed.hot_product_share(df).collect()}
    assert got == {"2026-01-01": (3, "a", 1), "2026-01-02": (3, "y", 2), "None": (1, "z", 1)}
