"""Streaming jobs: staged arrivals with a restart between them equal the batch result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tablekit.functions import packed as pk
from tablekit.operators import packed, rows
from tablekit.operators.versions import latest_versions
from tablekit.plans import basket
from tablekit.session import fresh_table_name
from tablekit.sources.tables import table_scan
from tablekit.streaming import jobs
from tablekit.streaming.corrections import current_totals, total_changes
from tablekit.streaming.sinks import append_batch, append_new_rows, merge_batch, read_appended, stored_before
from tests.conftest import assert_same_rows


def staged_run(spark, tables_dir, start, parts=4):
    """Write the rows as ``parts`` files in arrival order, two per run, and run the job
    after every second file on one checkpoint."""
    work = tempfile.mkdtemp(prefix="tablekit-stream-")
    landing, checkpoint = f"{work}/landing", f"{work}/state"
    lines = basket.basket_lines(spark, tables_dir)
    cuts = lines.select(F.percentile_approx("received_at", [i / parts for i in range(1, parts)])).first()[0]
    bounds = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = lines
        if lo is not None:
            part = part.where(F.col("received_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("received_at") < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(landing)
        if i % 2 == 1:
            jobs.run_to_end(start(jobs.basket_stream(spark, landing, max_files_per_trigger=1), checkpoint))
    return lines


@pytest.fixture(scope="module")
def tables(odd):
    return odd


def test_ingest_and_dedup(spark, tables):
    ingested, deduped = fresh_table_name("s_ingest"), fresh_table_name("s_dedup")
    lines = staged_run(spark, tables, lambda s, c: jobs.ingest(s, ingested, c))
    assert_same_rows(read_appended(table_scan(spark, ingested)).collect(), lines.collect())
    staged_run(spark, tables, lambda s, c: jobs.dedup_lines(s, deduped, c))
    assert_same_rows(read_appended(table_scan(spark, deduped)).collect(), rows.dedup_rows(lines).collect())


def test_dedup_keeps_new_rows_however_late(spark):
    table = fresh_table_name("s_late")
    batches = [[(1, "2026-01-09"), (2, "2026-01-09"), (2, "2026-01-09")], [(3, "2026-01-04"), (1, "2026-01-09")], [(3, "2026-01-04"), (4, None)]]
    for number, batch in [*enumerate(batches), (2, batches[2])]:
        df = spark.createDataFrame(batch, "id int, day string").select("id", F.to_timestamp("day").alias("received_at"))
        append_new_rows(df, number, table, "received_at")
    assert sorted(r["id"] for r in read_appended(table_scan(spark, table)).collect()) == [1, 2, 3, 4]


def test_running_totals(spark, tables):
    totals, hourly = fresh_table_name("s_totals"), fresh_table_name("s_hourly")
    lines = staged_run(spark, tables, lambda s, c: jobs.key_totals(s, totals, c))
    expected = packed.key_amount_stats(lines).select("product", "n_items", "total")
    assert_same_rows(read_appended(table_scan(spark, totals)).collect(), expected.collect())
    staged_run(spark, tables, lambda s, c: jobs.hourly_amounts(s, hourly, c))
    items = F.filter(pk.items_of(F.col("line")), pk.item_is_valid)
    batch = (
        lines.where(F.col("event_time").isNotNull())
        .select(F.date_trunc("hour", "event_time").alias("window_start"),
                F.size(items).alias("n"),
                F.aggregate(F.transform(items, pk.amount_of), F.lit(0.0), lambda a, x: a + x).alias("t"))
        .groupBy("window_start")
        .agg(F.count(F.lit(1)), F.sum("n").cast("long"), F.sum("t"))
    )
    assert_same_rows(read_appended(table_scan(spark, hourly)).collect(), batch.collect())


def test_watermark_drops_only_late_rows(spark, tables):
    full, bounded = fresh_table_name("s_full"), fresh_table_name("s_bounded")
    staged_run(spark, tables, lambda s, c: jobs.hourly_amounts(s, full, c))
    staged_run(spark, tables, lambda s, c: jobs.hourly_amounts(s, bounded, c, watermark="6 hours"))
    a = read_appended(table_scan(spark, full)).agg(F.sum("n_rows")).first()[0]
    b = read_appended(table_scan(spark, bounded)).agg(F.sum("n_rows")).first()[0]
    # Rows that come within the watermark are all counted; about one in fifty is later.
    hours = (F.unix_timestamp("received_at") - F.unix_timestamp("event_time")) / 3600
    in_time = basket.basket_lines(spark, tables).where(hours <= 6).count()
    assert in_time <= b <= a


def test_quarantine_and_upsert(spark, tables):
    clean, bad, latest = fresh_table_name("s_clean"), fresh_table_name("s_bad"), fresh_table_name("s_latest")
    lines = staged_run(spark, tables, lambda s, c: jobs.split_items(s, clean, bad, c))
    classified = packed.classified_items(lines, ["record_id", "source_file", "pos"])
    expected_bad = classified.where("reason IS NOT NULL").select("record_id", "source_file", "pos", "item", "reason")
    assert_same_rows(read_appended(table_scan(spark, bad)).collect(), expected_bad.collect())
    assert read_appended(table_scan(spark, clean)).count() == classified.where("reason IS NULL").count()
    staged_run(spark, tables, lambda s, c: jobs.upsert_latest(s, latest, c))
    assert_same_rows(read_appended(table_scan(spark, latest)).collect(), latest_versions(lines).collect())


def test_replayed_batches_change_nothing(spark):
    table, merged = fresh_table_name("s_replay"), fresh_table_name("s_replay_merge")
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    append_batch(df, 0, table)
    append_batch(df, 1, table)
    append_batch(df, 1, table)
    assert read_appended(table_scan(spark, table)).count() == 4
    merge_batch(df, 0, merged, "k")
    merge_batch(df.withColumn("v", F.col("v") * 10), 1, merged, "k")
    merge_batch(df.withColumn("v", F.col("v") * 10), 1, merged, "k")
    merge_batch(df, 0, merged, "k")
    got = {r["k"]: r["v"] for r in read_appended(table_scan(spark, merged)).collect()}
    assert got == {"a": 10, "b": 20}


def test_file_quality_equals_the_batch_report(spark, tables):
    table = fresh_table_name("s_quality")
    lines = staged_run(spark, tables, lambda s, c: jobs.file_quality(s, table, c))
    assert_same_rows(read_appended(table_scan(spark, table)).collect(), packed.source_file_quality(lines).collect())


def test_huge_amounts_are_taken_back_in_full(spark):
    schema = "record_id int, account_id int, event_time timestamp, received_at int, source_file string, line string"
    # Made up for this test: huge amounts that are corrected to 5.
    rows = [(1, 7, None, 1, "f", "a,t,1e300"), (2, 7, None, 1, "f", "a,t,2e17"), (3, 8, None, 1, "f", "a,t,1.5e308|a,t,1.5e308|a,t,1e-300")]
    first = spark.createDataFrame(rows, schema)
    second = spark.createDataFrame([(1, 7, None, 2, "f", "a,t,5"), (3, 8, None, 2, "f", "a,t,5")], schema)
    changes = total_changes(first, first.limit(0))
    assert {r["account_id"]: r["total"] for r in current_totals(changes).collect()} == {7: 1e300, 8: float("inf")}
    both = changes.unionAll(total_changes(second, first))
    assert {tuple(r) for r in current_totals(both).collect()} == {(7, 2, 2, 2e17 + 5), (8, 1, 1, 5.0)}


def test_corrections_leave_no_trace_in_account_totals(spark):
    schema = "record_id int, account_id int, event_time timestamp, received_at int, source_file string, line string"
    # Versions of four records, made up for this test: 1 loses a NaN and a huge amount, 2
    # moves to another account, 3 is repeated, and an older version of 4 comes late.
    batches = [
        [(1, 7, 1, "a,t,NaN|a,t,1e30|a,t,0.1"), (2, 8, 1, "a,t,5"), (3, None, 1, "a,t,Infinity"), (4, 7, 5, None)],
        [(1, 7, 2, "a,t,0.1|a,t,0.2|a,t,x"), (2, 7, 2, "a,t,5"), (3, None, 1, "a,t,Infinity"), (4, 7, 4, "a,t,9")],
    ]
    changes, versions = fresh_table_name("s_changes"), fresh_table_name("s_versions")
    for number in (0, 1, 1):
        batch = spark.createDataFrame([(r, a, None, at, "f", line) for r, a, at, line in batches[number]], schema)
        append_batch(total_changes(batch, stored_before(batch, number, versions)), number, changes)
        append_batch(latest_versions(batch), number, versions)
    got = {tuple(r) for r in current_totals(table_scan(spark, changes)).collect()}
    assert got == {(7, 3, 3, 5.3), (None, 1, 1, float("inf"))}
