"""The command-line jobs: load a CSV into a table, profile a table, smoke-write a table.

Each job exists as a Python function taking typed arguments and as a command-line entry
taking the raw argument vector, which is checked by :mod:`tablekit.plans.arguments`
before anything is read or written::

    python -m tablekit.plans.jobs load_csv <input> <table> <times> <app> <spec>
    python -m tablekit.plans.jobs profile_table <input_table> <output_table> <app>
    python -m tablekit.plans.jobs smoke_write <flag> <table> <app>

(or ``spark-submit tablekit/plans/jobs.py ...`` on a cluster).
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablekit.operators.profile import mergeable_profile, merged_profile, profile_with_row_count
from tablekit.operators.rows import replicate
from tablekit.plans.arguments import parse_flag, parse_times, reason_column, request_reason
from tablekit.sources.csv import csv_scan
from tablekit.sources.sinks import (
    ALL_COLUMNS,
    check_partition_count,
    check_partition_values,
    overwrite_table,
    parse_partition_spec,
    replace_partitions,
    write_partitioned,
    write_partitioned_all,
)
from tablekit.sources.tables import read_named, same_table, table_scan


class JobArgumentError(ValueError):
    """A job was invoked with arguments that break its rules; nothing was written."""


def load_csv_to_table(spark: SparkSession, input_path: str, table: str, times: int,
                      partition_spec: str = "", schema: StructType | None = None,
                      max_partitions: int = 1000) -> None:
    """Read a header CSV (types inferred unless ``schema``), replicate it ``times``
    times and save it as ``table``, replacing it.

    ``partition_spec`` picks the layout: ``""`` unpartitioned, ``"*"`` partitioned by
    every column (with a constant ``_row`` data column, refused beyond
    ``max_partitions`` distinct rows), else a comma-separated column list, trimmed.
    """
    if isinstance(times, bool) or not isinstance(times, int) or times < 1:
        raise JobArgumentError(f"times must be a whole number of at least 1, got {times!r}")
    try:
        spec = parse_partition_spec(partition_spec)
    except ValueError as err:
        raise JobArgumentError(str(err)) from err
    df = csv_scan(spark, input_path, schema)
    if spec == ALL_COLUMNS:
        check_partition_count(df, max_partitions)
        check_partition_values(df, df.columns)
        write_partitioned_all(replicate(df, times), table, max_partitions, checked=True)
        return
    copies = replicate(df, times)
    if spec:
        check_partition_values(df, spec)
        write_partitioned(copies, table, spec, checked=True)
    else:
        overwrite_table(copies, table)


def update_profile(spark: SparkSession, delivered: DataFrame, run: str, parts_table: str, output_table: str) -> None:
    """Bring the profile of a growing table up to date with the rows ``delivered`` in ``run``.

    Only these rows are read. A few numbers a column are kept for every run in
    ``parts_table``, from which ``output_table``, the profile of all rows so far, is written
    anew. Runs may be cut anywhere, and repeating one replaces what it wrote before.
    """
    replace_partitions(mergeable_profile(delivered).withColumn("run", F.lit(run)), parts_table, "run")
    overwrite_table(merged_profile(spark.table(parts_table)), output_table)


def profile_table(spark: SparkSession, input_table: str, output_table: str) -> int:
    """Profile every column of ``input_table`` into ``output_table`` (replacing it) and
    return the input's row count. Another spelling of the input's name is refused as the
    output too."""
    if same_table(spark, input_table, output_table):
        raise JobArgumentError("the output table must differ from the input table")
    df = table_scan(spark, input_table)
    n_rows, rows, schema = profile_with_row_count(df)
    # Five rows: one file keeps them in statistic order when read back.
    overwrite_table(spark.createDataFrame(rows, schema).coalesce(1), output_table)
    return n_rows


PROBE_SCHEMA = "_1 int, _2 string"


def smoke_write(spark: SparkSession, flag: bool | str, table: str, probe: DataFrame | None = None) -> bool:
    """Health check of the cluster and catalog: when ``flag`` is true (text is parsed in
    any letter case), save ``probe`` (by default the one row ``(1, '0')``) as ``table``,
    replacing it. Returns whether it wrote."""
    if isinstance(flag, str):
        parsed = parse_flag(flag)
        if parsed is None:
            raise JobArgumentError(f"flag must be true or false, got {flag!r}")
        flag = parsed
    if flag:
        if probe is None:
            probe = spark.createDataFrame([(1, "0")], PROBE_SCHEMA)
        overwrite_table(probe, table)
    return bool(flag)


def validate_job_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every recorded job request the way the entry points do: accepted, or the
    code of the first broken rule."""
    requests = read_named(spark, tables_dir, "job_requests")
    reason = reason_column(F.col("job_class"), F.col("args"))
    return requests.select("request_id", "job_class", reason.isNull().alias("accepted"), reason.alias("reason"))


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    """Command-line entry: ``argv`` is the job name then its raw arguments."""
    if not argv:
        raise JobArgumentError("usage: <job> <arguments...>")
    job, args = argv[0], argv[1:]
    reason = request_reason(job, args)
    if reason is not None:
        raise JobArgumentError(f"{job} {args}: rejected ({reason})")
    from tablekit.session import build_session

    spark = spark or build_session(args[-2] if job == "load_csv" else args[-1])
    if job == "load_csv":
        load_csv_to_table(spark, args[0], args[1], parse_times(args[2]), args[4])
    elif job == "profile_table":
        print(f"rows: {profile_table(spark, args[0], args[1])}")
    else:
        smoke_write(spark, args[0], args[1])
    return 0


if __name__ == "__main__":
    sys.exit(run(sys.argv[1:]))
