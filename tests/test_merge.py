"""Latest-version merges: order, batches and replays do not change the result."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablekit.operators.versions import latest_versions
from tablekit.plans import basket
from tablekit.plans.merge import merge_latest, read_merged
from tablekit.session import fresh_table_name
from tablekit.sources.tables import table_scan
from tests.conftest import assert_same_rows


def test_batches_in_any_order_give_the_one_shot_result(spark, odd):
    lines = basket.basket_lines(spark, odd)
    expected = latest_versions(lines).collect()
    halves = lines.randomSplit([0.5, 0.5], seed=3)
    for order in (halves, halves[::-1]):
        table = fresh_table_name("t_merge")
        for part in order:
            merge_latest(spark, part, table)
        merge_latest(spark, order[0], table)
        assert_same_rows(read_merged(spark, table).collect(), expected)


def test_ties_and_null_lines(spark):
    at = F.to_timestamp(F.lit("2026-01-01 00:00:00"))
    rows = spark.createDataFrame(
        [(1, 5, "f1", "b"), (1, 5, "f2", None), (1, 4, "f3", "z"), (2, 7, "f1", None), (2, 6, "f1", "x")],
        "record_id bigint, account_id bigint, source_file string, line string",
    ).withColumn("received_at", at).withColumn("event_time", F.lit(None).cast("timestamp"))
    got = {r["record_id"]: (r["line"], r["source_file"]) for r in latest_versions(rows).collect()}
    assert got == {1: ("z", "f3"), 2: ("x", "f1")}


def test_record_corrections_by_position(spark):
    from tablekit.operators.versions import record_corrections

    at = [F.to_timestamp(F.lit(t)) for t in ("2026-01-01 00:00:00", "2026-01-02 00:00:00", "2026-01-03 00:00:00")]
    # Versions of three records, made up for this test.
    rows = spark.createDataFrame(
        [(1, "a,t,1|b,t,2", 0), (1, "a,t,1|c,t,3|d,t,4", 1),
         (2, "a,t,1", 0), (2, "a,t,1", 1),
         (3, "a,t,1|b,t,2", 0), (3, None, 2)],
        "record_id bigint, line string, version int",
    ).select(
        "record_id", "line",
        F.when(F.col("version") == 0, at[0]).when(F.col("version") == 1, at[1]).otherwise(at[2]).alias("received_at"),
        F.lit("f").alias("source_file"), F.lit(7).cast("long").alias("account_id"),
        F.lit(None).cast("timestamp").alias("event_time"),
    )
    got = {r["record_id"]: tuple(r)[1:] for r in record_corrections(rows).collect()}
    assert got == {1: (2, 1, 0, 1, 1), 3: (2, 0, 2, 0, 0)}


def test_collector_of_landing_paths(spark):
    from tablekit.operators.packed import collector_of

    paths = ["landing/2026-01-01/c0003-00.txt", "landing/resend/c000-00200.txt", "plain.txt", None]
    df = spark.createDataFrame([(p,) for p in paths], "source_file string")
    assert [r[0] for r in df.select(collector_of(F.col("source_file"))).collect()] == ["c0003", "c000", "", None]


def test_the_bucket_count_is_the_tables_own(spark):
    table = fresh_table_name("t_buckets")
    rows = spark.range(50).select(F.col("id").alias("record_id"), F.lit(1).alias("v"))
    merge_latest(spark, rows, table, order=["v"], buckets=4)
    merge_latest(spark, rows.withColumn("v", F.lit(2)), table, order=["v"], buckets=8)
    got = table_scan(spark, table)
    assert got.count() == 50 and got.where("v = 2").count() == 50


def test_a_merge_that_was_stopped_loses_nothing_and_can_be_repeated(spark, monkeypatch):
    table = fresh_table_name("t_stopped")
    rows = spark.range(20).select(F.col("id").alias("record_id"), F.lit(1).alias("v"))
    update = rows.where("record_id < 5").withColumn("v", F.lit(2))
    merge_latest(spark, rows, table, order=["v"], buckets=4)
    run = SparkSession.sql

    def stop_before_drop(session, query, *rest, **options):
        if " DROP " in query:
            raise KeyboardInterrupt
        return run(session, query, *rest, **options)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SparkSession, "sql", stop_before_drop)
        merge_latest(spark, update, table, order=["v"])
    stopped = {tuple(r) for r in read_merged(spark, table).collect()}
    assert stopped == {(i, 1) for i in range(20)} | {(i, 2) for i in range(5)}
    merge_latest(spark, update, table, order=["v"])
    assert sorted(map(tuple, read_merged(spark, table).collect())) == [(i, 2 if i < 5 else 1) for i in range(20)]
