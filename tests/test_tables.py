"""Row operators, table writes and the catalog jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablekit.operators import rows
from tablekit.plans import catalog
from tablekit.plans.jobs import JobArgumentError, profile_table, smoke_write
from tablekit.session import fresh_table_name
from tablekit.sources import sinks
from tablekit.sources.tables import table_scan
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("times", [1, 2, 5, 100])
@pytest.mark.parametrize("spread", [None, 1, 3])
def test_replicate_gives_exactly_n_copies(spark, times, spread):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    out = rows.replicate(df, times, spread=spread)
    counts = {(r["k"], r["v"]): r["n"] for r in out.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {(1, "a"): 2 * times, (2, None): times}


@pytest.mark.parametrize("times", [0, -1])
def test_replicate_rejects_fewer_than_one(spark, times):
    with pytest.raises(ValueError):
        rows.replicate(spark.range(3), times)


def test_replicate_spreads_a_small_input(spark):
    df = spark.range(10).coalesce(1)
    out = rows.replicate(df, 1000)
    assert out.rdd.getNumPartitions() > 1 and out.count() == 10_000


def test_limit_and_sample(spark, sf001):
    got = catalog.limit_accounts(spark, sf001).collect()
    assert_same_rows(got, duck(sf001, "SELECT * FROM accounts ORDER BY account_id LIMIT 3"), ordered=True)
    lines = spark.read.parquet(f"{sf001}/basket_lines.parquet")
    a = rows.sample_rows(lines, 0.01, 7).collect()
    b = rows.sample_rows(lines, 0.01, 7).collect()
    n = lines.count()
    assert a == b and abs(len(a) - 0.01 * n) <= 5 * (n * 0.01 * 0.99) ** 0.5 + 1


def test_overwrite_replaces_rows_and_schema(spark, sf001):
    got = catalog.table_overwrite(spark, sf001)
    assert got.columns == ["account_id", "account_name", "region_code", "opened_at", "credit_limit", "status",
                           "updated_at"]
    assert_same_rows(got.collect(), duck(sf001, "SELECT * FROM accounts"))


def test_partitioned_write_keeps_exact_values(spark, sf001):
    table = fresh_table_name("t_part")
    got = catalog.write_partitioned_accounts(spark, sf001, table=table)
    assert got.columns[-2:] == ["status", "region_code"]
    expected = duck(sf001, """SELECT account_id, account_name, opened_at, credit_limit, updated_at, status,
                              region_code FROM accounts""")
    assert_same_rows(got.collect(), expected)
    one = table_scan(spark, table).where(F.col("status") == "ACTIVE ")
    assert one.count() == duck(sf001, "SELECT count(*) FROM accounts WHERE status = 'ACTIVE '")[0][0]
    assert "PartitionFilters: [isnotnull(status" in one._jdf.queryExecution().executedPlan().toString()


def test_partition_spec_rules(spark):
    assert sinks.parse_partition_spec("") == []
    assert sinks.parse_partition_spec("*") == "*"
    assert sinks.parse_partition_spec(" status , region_code") == ["status", "region_code"]
    for bad in ("a,,b", " , ", "a,"):
        with pytest.raises(ValueError):
            sinks.parse_partition_spec(bad)
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    with pytest.raises(ValueError, match="unknown partition column"):
        sinks.write_partitioned(df, fresh_table_name("t_bad"), "nope")


def test_partition_by_every_column(spark, sf001):
    got = catalog.accounts(spark, sf001).select("region_code", "status")
    table = fresh_table_name("t_all")
    sinks.write_partitioned_all(got, table, max_partitions=1000)
    back = table_scan(spark, table)
    assert back.columns == ["_row", "region_code", "status"]
    assert_same_rows(back.collect(), duck(sf001, "SELECT 1, region_code, status FROM accounts"))
    refused = fresh_table_name("t_all_refused")
    with pytest.raises(ValueError, match="max_partitions"):
        sinks.write_partitioned_all(got, refused, max_partitions=5)
    assert not spark.catalog.tableExists(refused)


def test_empty_and_null_partition_values(spark):
    df = spark.createDataFrame([(1, ""), (2, None), (3, "a/b"), (4, " x ")], "id int, p string")
    table = fresh_table_name("t_values")
    with pytest.raises(ValueError, match="'p'.*empty string"):
        sinks.write_partitioned(df, table, ["p"])
    assert not spark.catalog.tableExists(table)
    sinks.write_partitioned(df.where("id > 1"), table, ["p"])
    back = {r["id"]: r["p"] for r in table_scan(spark, table).collect()}
    assert back == {2: None, 3: "a/b", 4: " x "}


@pytest.mark.parametrize("partitions", [1, 2, 3, 6])
def test_replication_is_at_least_as_wide_as_its_input(spark, partitions):
    out = rows.replicate(spark.range(60).repartition(partitions), 100)
    assert out.rdd.getNumPartitions() >= max(partitions, spark.sparkContext.defaultParallelism)
    assert out.count() == 6000 and out.distinct().count() == 60


def test_profile_job(spark, sf001):
    source = fresh_table_name("t_src")
    sinks.overwrite_table(catalog.accounts(spark, sf001), source)
    out = fresh_table_name("t_profile")
    n = profile_table(spark, source, out)
    assert n == catalog.accounts(spark, sf001).count() and table_scan(spark, out).count() == 5
    with pytest.raises(JobArgumentError):
        profile_table(spark, source, source)
    for spelling in (f"default.{source}", source.upper()):
        with pytest.raises(JobArgumentError):
            profile_table(spark, source, spelling)
    assert table_scan(spark, source).count() == n
    again = profile_table(spark, source, out)
    assert again == n and table_scan(spark, out).count() == 5


def test_smoke_write(spark, sf001):
    got = catalog.smoke_write_probe(spark, sf001)
    assert got.dtypes == [("_1", "int"), ("_2", "string")] and [tuple(r) for r in got.collect()] == [(1, "0")]
    table = fresh_table_name("t_smoke")
    assert smoke_write(spark, "False", table) is False and not spark.catalog.tableExists(table)
    with pytest.raises(JobArgumentError):
        smoke_write(spark, "yes", table)


def test_command_line_entry(spark, sf001):
    from tablekit.plans.jobs import run

    source, out = fresh_table_name("t_cli_src"), fresh_table_name("t_cli_out")
    for argv in (["profile_table", source, source, "app"], ["load_csv", "x.csv", out, "0", "app", ""],
                 ["smoke_write", "maybe", out, "app"], ["load_cvs", "x"], ["profile_table", source]):
        with pytest.raises(JobArgumentError):
            run(argv, spark)
        assert not spark.catalog.tableExists(out)
    sinks.overwrite_table(catalog.accounts(spark, sf001), source)
    assert run(["profile_table", source, out, "app"], spark) == 0
    assert [r[0] for r in table_scan(spark, out).collect()] == ["count", "mean", "stddev", "min", "max"]
    assert run(["smoke_write", "TRUE", fresh_table_name("t_cli_smoke"), "app"], spark) == 0


def test_global_position_accepts_any_column_type(spark):
    df = spark.range(500).select(
        (F.col("id") * 7919 % 500).alias("k"), F.create_map(F.lit("a"), F.col("id")).alias("m")
    ).repartition(5)
    got = rows.with_global_position(df, [F.col("k")]).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 501)) and [r["k"] for r in got] == list(range(500))


def test_account_master_anomalies(spark, odd):
    from tablekit.plans.catalog_sql import ACCOUNT_MASTER_ANOMALIES_SQL

    got = catalog.account_master_anomalies(spark, odd)
    assert_same_rows(got.collect(), duck(odd, ACCOUNT_MASTER_ANOMALIES_SQL))
    assert got.where("name_form != lower(trim(name_form))").count() == 0
