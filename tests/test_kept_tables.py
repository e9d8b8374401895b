"""Tables kept current, compared and compacted."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tablekit.operators.compare import table_diff
from tablekit.operators.versions import latest_versions
from tablekit.plans.sales_mart import refresh_sales, sales
from tablekit.session import fresh_table_name
from tablekit.sources.compaction import compact_partitions
from tests.test_buying import SCHEMA

NAN = float("nan")


def test_diff_names_every_changed_cell(spark):
    schema = "id long, name string, `a.b` double"
    old = spark.createDataFrame([(1, "x", NAN), (2, "x", 1.0), (3, None, 1.0), (4, "x", None)], schema)
    new = spark.createDataFrame([(1, "x", NAN), (2, "y", 2.0), (3, "", 1.0), (5, "x", None)], schema)
    assert {tuple(r) for r in table_diff(old, new, "id").collect()} == {
        (2, "changed", "name", "x", "y"),
        (2, "changed", "a.b", "1.0", "2.0"),
        (3, "changed", "name", None, ""),
        (4, "removed", None, None, None),
        (5, "added", None, None, None),
    }
    with pytest.raises(ValueError, match="name"):
        table_diff(old, new.drop("name"), "id")


def test_compaction_leaves_one_file_a_day_and_the_same_rows(spark):
    table = fresh_table_name("many_files")
    rows = spark.range(40).selectExpr("id % 7 AS v", "if(id % 4 = 3, null, date_add(date'2026-01-01', int(id % 4))) AS day")
    for _ in range(3):
        rows.repartition(2).write.mode("append").partitionBy("day").saveAsTable(table)
    before = sorted(map(str, spark.table(table).collect()))
    first = compact_partitions(spark, table, "day").collect()
    assert sorted(map(str, spark.table(table).collect())) == before
    assert len(first) == 4 and all(r["n_rows"] == 30 and r["files_before"] > 1 and r["files_after"] == 1 for r in first)
    files = set(spark.table(table).inputFiles())
    assert all(r["files_before"] == 1 for r in compact_partitions(spark, table, "day").collect())
    assert set(spark.table(table).inputFiles()) == files


def test_large_partitions_keep_several_files(spark):
    table = fresh_table_name("large_files")
    spark.range(8000).selectExpr("uuid() AS v", "1 AS day").repartition(8).write.partitionBy("day").saveAsTable(table)
    sizes = [r[0] for r in spark.table(table).select("_metadata.file_size").distinct().collect()]
    found = compact_partitions(spark, table, "day", file_bytes=4 * max(sizes)).first()
    assert (found["n_rows"], found["files_before"]) == (8000, 8) and 1 <= found["files_after"] <= 2


def test_sales_follow_corrections_across_days_and_runs(spark):
    def row(record, account, day, minute, line):
        when = day and datetime(2026, 1, day)
        return (record, account, when, datetime(2026, 2, 1, 0, minute), "f", line)

    rows = [
        row(1, 1, 1, 0, "a,t,1|a,t,2|b,t,x"),
        row(2, 2, 1, 1, "a,t,NaN"),
        row(3, 9, None, 2, "a,t,5"),
        row(2, 2, 2, 3, "a,t,4"),  # moves record 2 to another day
        row(3, 9, None, 4, None),  # leaves the rows without a day without sales
        row(1, 1, 1, 5, "a,t,1|a,t,2"),
    ]
    accounts = spark.createDataFrame([(1, " EU\t"), (2, None)], "account_id long, region_code string")
    expected = [(date(2026, 1, 1), "eu", "a", 2, 3.0), (date(2026, 1, 2), None, "a", 1, 4.0)]
    for runs in ([(0, 6)], [(0, 3), (3, 6), (3, 6)], [(4, 6), (0, 2), (2, 4), (0, 2)]):
        history, mart = fresh_table_name("history"), fresh_table_name("mart")
        for start, end in runs:
            refresh_sales(spark, spark.createDataFrame(rows[start:end], SCHEMA), str(start), accounts, history, mart)
        assert sorted(map(tuple, sales(spark, mart).collect())) == expected


def test_a_run_leaves_other_days_alone(spark):
    history, mart = fresh_table_name("history"), fresh_table_name("mart")
    accounts = spark.createDataFrame([], "account_id long, region_code string")
    for n in (1, 2):
        when = datetime(2026, 1, n)
        refresh_sales(spark, spark.createDataFrame([(n, 1, when, when, "f", "a,t,1")], SCHEMA), str(n), accounts, history, mart)
        files = {f for f in spark.table(mart).inputFiles() if "day=2026-01-01" in f}
        if n == 1:
            first = files
    assert files == first and spark.table(mart).where(F.col("n_items") > 0).count() == 2


def test_stored_versions_are_found_without_a_shuffle(spark, capsys):
    history = fresh_table_name("history")
    accounts = spark.createDataFrame([], "account_id long, region_code string")
    when = datetime(2026, 1, 1)
    refresh_sales(spark, spark.createDataFrame([(1, 1, when, when, "f", "a,t,1")], SCHEMA), "1", accounts, history, fresh_table_name("mart"))
    latest_versions(spark.table(history)).explain()
    assert "Exchange" not in capsys.readouterr().out
