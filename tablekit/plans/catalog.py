"""Jobs over catalog tables: scans, overwrites, partitioned layouts, replication and
profiles of the ``accounts``, ``probe_rows`` and ``survey_csv`` tables.

Each function takes the session and the folder holding the tables; table-writing jobs
take their target names as keyword arguments and return the saved table read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import keys, profile, rows
from tablekit.plans.jobs import profile_table, smoke_write
from tablekit.session import fresh_table_name
from tablekit.sources.sinks import overwrite_table, write_partitioned
from tablekit.sources.tables import read_named, table_scan


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account master rows."""
    return read_named(spark, tables_dir, "accounts")


def table_overwrite(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Save the probe rows, then the accounts, under one name; only the accounts remain."""
    table = table or fresh_table_name("overwrite_target")
    overwrite_table(read_named(spark, tables_dir, "probe_rows"), table)
    overwrite_table(accounts(spark, tables_dir), table)
    return table_scan(spark, table)


def write_partitioned_accounts(spark: SparkSession, tables_dir: str, table: str | None = None,
                               spec: str = "status, region_code") -> DataFrame:
    """Save the accounts partitioned by ``spec``; return the table read back."""
    table = table or fresh_table_name("accounts_by_status_region")
    write_partitioned(accounts(spark, tables_dir), table, spec)
    return table_scan(spark, table)


def replicate_accounts(spark: SparkSession, tables_dir: str, times: int = 3) -> DataFrame:
    """Every account row exactly ``times`` times."""
    return rows.replicate(accounts(spark, tables_dir), times)


def limit_accounts(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` accounts with the smallest ids."""
    return rows.limit_rows(accounts(spark, tables_dir), n, [F.col("account_id").asc()])


def approx_column_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct non-null values per accounts column."""
    return profile.approx_column_distinct(accounts(spark, tables_dir))


def approx_profile_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the accounts' numeric columns, as profile rows."""
    return profile.approx_percentiles(accounts(spark, tables_dir), (0.25, 0.5, 0.75))


def describe_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the survey cells as stored (all text)."""
    return profile.describe_columns(read_named(spark, tables_dir, "survey_csv"))


def profile_partitioned_table(spark: SparkSession, tables_dir: str, table: str | None = None,
                              output: str | None = None) -> DataFrame:
    """Save the accounts partitioned by status, profile that table, return the profile."""
    table = table or fresh_table_name("accounts_by_status")
    output = output or fresh_table_name("accounts_by_status_profile")
    write_partitioned(accounts(spark, tables_dir), table, ["status"])
    profile_table(spark, table, output)
    return table_scan(spark, output)


def replicate_and_profile(spark: SparkSession, tables_dir: str, times: int = 5,
                          table: str | None = None, output: str | None = None) -> DataFrame:
    """Save ``times`` copies of the accounts as a table, profile it, return the profile."""
    table = table or fresh_table_name("accounts_replicated")
    output = output or fresh_table_name("accounts_replicated_profile")
    overwrite_table(rows.replicate(accounts(spark, tables_dir), times), table)
    profile_table(spark, table, output)
    return table_scan(spark, output)


def smoke_write_probe(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Smoke-write the probe rows twice with the flag set; return the table read back."""
    table = table or fresh_table_name("smoke_probe")
    probe = read_named(spark, tables_dir, "probe_rows")
    smoke_write(spark, "true", table, probe)
    smoke_write(spark, "TRUE", table, probe)
    return table_scan(spark, table)


def account_master_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose name, region or status differs from its trimmed, lower-case form,
    with the three forms, to plan normalising the master. Trimming removes characters up
    to the space; NULL is its own form."""
    texts = {"name_form": "account_name", "region_form": "region_code", "status_form": "status"}
    up_to_space = F.lit("".join(map(chr, range(33))))
    forms = {form: F.lower(F.btrim(F.col(text), up_to_space)) for form, text in texts.items()}
    differs = F.lit(False)
    for form, text in texts.items():
        differs = differs | ~F.col(form).eqNullSafe(F.col(text))
    found = accounts(spark, tables_dir).select("account_id", *texts.values()).withColumns(forms)
    return found.where(differs)


# Tables whose columns may hold each other's keys.
JOINED_TABLES = ("basket_lines", "accounts", "survey_csv", "job_requests", "customer", "orders", "lineitem", "part", "supplier", "nation", "region")


def unique_keys(spark: SparkSession, tables_dir: str, names: Sequence[str] = ("basket_lines", "accounts", "survey_csv")) -> DataFrame:
    """Every smallest set of columns that identifies the rows of each table."""
    found = [keys.unique_keys(read_named(spark, tables_dir, n)).select(F.lit(n).alias("table_name"), "*") for n in names]
    return reduce(DataFrame.unionAll, found)


def joinable_columns(spark: SparkSession, tables_dir: str, names: Sequence[str] = JOINED_TABLES) -> DataFrame:
    """Column pairs by which the tables can be joined, judged by their values alone."""
    return keys.joinable_columns({n: read_named(spark, tables_dir, n) for n in names})
