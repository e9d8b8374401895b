"""Job argument rules: the driver-side check and the column check must agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablekit.plans.arguments import reason_column, request_reason
from tablekit.plans.jobs import validate_job_requests

# Invocations made up for these tests, with the expected outcome.
CASES = [
    ("load_csv", ["in.csv", "t", "5", "app", ""], None),
    ("load_csv", ["in.csv", "t", "+5", "app", "*"], None),
    ("load_csv", ["in.csv", "t", "0005", "app", " city ,joined"], None),
    ("load_csv", ["in.csv", "t", "0", "app", ""], "bad_times"),
    ("load_csv", ["in.csv", "t", "-1", "app", ""], "bad_times"),
    ("load_csv", ["in.csv", "t", " 5", "app", ""], "bad_times"),
    ("load_csv", ["in.csv", "t", "2.5", "app", ""], "bad_times"),
    ("load_csv", ["in.csv", "t", "2147483648", "app", ""], "bad_times"),
    ("load_csv", ["in.csv", "t", "2147483647", "app", ""], None),
    ("load_csv", ["in.csv", "t", "9" * 40, "app", ""], "bad_times"),
    ("load_csv", ["in.csv", "t", None, "app", ""], "bad_times"),
    ("load_csv", ["in.csv", "t", "5", "app", "Age,,city"], "bad_spec"),
    ("load_csv", ["in.csv", "t", "5", "app", " "], "bad_spec"),
    ("load_csv", ["in.csv", "t", "5", "app", None], "bad_spec"),
    ("load_csv", ["in.csv", "t", "5", "app", "nope"], None),
    ("load_csv", ["in.csv", "t", "5", "app"], "arg_count"),
    ("load_csv", ["in.csv", "t", "x", "app", "", "--verbose"], "arg_count"),
    ("profile_table", ["a", "b", "app"], None),
    ("profile_table", ["a", "a", "app"], "same_table"),
    ("profile_table", [None, "a", "app"], "same_table"),
    ("profile_table", ["a", "b"], "arg_count"),
    ("smoke_write", ["TRUE", "t", "app"], None),
    ("smoke_write", ["false", "t", "app"], None),
    ("smoke_write", ["yes", "t", "app"], "bad_flag"),
    ("smoke_write", [None, "t", "app"], "bad_flag"),
    ("load_cvs", ["x"], "unknown_job"),
    ("Load_csv", ["in.csv", "t", "5", "app", ""], "unknown_job"),
]


@pytest.mark.parametrize("job,args,reason", CASES)
def test_driver_side_rules(job, args, reason):
    assert request_reason(job, args) == reason


def test_column_rules_agree(spark):
    df = spark.createDataFrame([(j, a) for j, a, _ in CASES], "job string, args array<string>")
    got = [r[0] for r in df.select(reason_column(F.col("job"), F.col("args"))).collect()]
    assert got == [reason for _, _, reason in CASES]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_table_of_requests(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = validate_job_requests(spark, tables_dir).collect()
    source = {r["request_id"]: r for r in spark.read.parquet(f"{tables_dir}/job_requests.parquet").collect()}
    assert len(got) == len(source)
    for row in got:
        expected = request_reason(source[row["request_id"]]["job_class"], source[row["request_id"]]["args"])
        assert row["reason"] == expected and row["accepted"] == (expected is None)
