"""CSV sources and load jobs on small hand-made files."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from tablekit.operators.profile import describe_columns
from tablekit.plans.jobs import JobArgumentError, load_csv_to_table
from tablekit.plans.loads import quarantine_csv
from tablekit.session import fresh_table_name
from tablekit.sources import csv as csvsrc
from tablekit.sources.tables import table_scan

# A small mixed-type file, made up for these tests.
MIXED = """id,Age,city,joined,seen,spend,vip,big
1,31,Oslo,2018-01-05,2018-01-05 10:00:00,10.5,true,3000000000
2,,"Lima, PE",2018-02-06,2018-02-06 11:30:00,20,false,1
3,45,,2018-03-07,2018-03-07 12:45:00,,true,2
"""

# Cells that do and do not fit a declared schema, made up for these tests.
DIRTY = """person_id,Age,joined,last_seen,spend,vip,visits
1,34,2020-01-02,2026-01-18 14:49:52,866.61,true,5
2, 34 ,02/01/2020,2026-01-18,"1,234.50",yes,x
3,34.0,2020-02-30,,NaN,TRUE,9999999999
4,unknown,,2026-01-18T14:49:52,1e3,False,-2
5,+7,2020-01-02,2026-01-18 14:49:52,.5,FALSE,2147483648
"""

SCHEMA = StructType([
    StructField("person_id", LongType()),
    StructField("Age", IntegerType()),
    StructField("joined", DateType()),
    StructField("last_seen", TimestampType()),
    StructField("spend", DoubleType()),
    StructField("vip", BooleanType()),
    StructField("visits", IntegerType()),
])


def write_file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="tablekit-csv-")
    path = os.path.join(folder, "data.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return folder


def test_inferred_types_and_profile(spark):
    df = csvsrc.csv_scan(spark, write_file(MIXED))
    assert df.dtypes == [("id", "int"), ("Age", "int"), ("city", "string"), ("joined", "date"),
                         ("seen", "timestamp"), ("spend", "double"), ("vip", "boolean"), ("big", "bigint")]
    got = {r[0]: r.asDict() for r in describe_columns(df, ["Age", "city", "spend"]).collect()}
    assert (got["count"]["Age"], got["mean"]["Age"], got["min"]["city"], got["max"]["city"]) == ("2", "38.0",
                                                                                               "Lima, PE", "Oslo")
    assert float(got["stddev"]["Age"]) == pytest.approx(9.899494936611665, rel=1e-12)
    assert float(got["stddev"]["spend"]) == pytest.approx(6.7175144212722016, rel=1e-12)


def test_declared_schema_turns_misfits_into_nulls(spark):
    got = {r["person_id"]: r for r in csvsrc.csv_with_schema(spark, write_file(DIRTY), SCHEMA).collect()}
    assert got[1].asDict() == {"person_id": 1, "Age": 34, "joined": dt.date(2020, 1, 2),
                               "last_seen": dt.datetime(2026, 1, 18, 14, 49, 52), "spend": 866.61, "vip": True,
                               "visits": 5}
    assert (got[2]["Age"], got[2]["joined"], got[2]["last_seen"], got[2]["spend"], got[2]["vip"]) == (
        None, None, None, None, None)
    assert got[3]["Age"] is None and got[3]["joined"] is None and math.isnan(got[3]["spend"])
    assert got[3]["vip"] is True and got[3]["visits"] is None
    assert (got[4]["Age"], got[4]["last_seen"], got[4]["spend"], got[4]["vip"], got[4]["visits"]) == (
        None, None, 1000.0, False, -2)
    assert (got[5]["Age"], got[5]["spend"], got[5]["vip"], got[5]["visits"]) == (7, 0.5, False, None)


def test_quarantine_splits_every_line_once(spark):
    clean, bad = fresh_table_name("t_clean"), fresh_table_name("t_bad")
    quarantine_csv(spark, write_file(DIRTY), SCHEMA, clean, bad)
    assert sorted(r["person_id"] for r in table_scan(spark, clean).collect()) == [1]
    got = {r["person_id"]: r["bad_columns"] for r in table_scan(spark, bad).collect()}
    assert got == {
        "2": ["Age", "joined", "last_seen", "spend", "vip", "visits"],
        "3": ["Age", "joined", "visits"],
        "4": ["Age", "last_seen"],
        "5": ["visits"],
    }


def test_single_column_file_keeps_null_rows(spark):
    folder = write_file('vip\ntrue\n\nTRUE\n""\n\nyes\n')
    got = [r[0] for r in csvsrc.csv_scan(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(["true", None, "TRUE", "", None, "yes"], key=str)


def test_cells_keep_their_text(spark):
    cells = [(1, "a\nb", ""), (2, None, 'say "x", y'), (3, " z ", None)]
    folder = f"{write_file('x')}/exact"
    csvsrc.write_csv(spark.createDataFrame(cells, "id int, a string, b string"), folder)
    got = csvsrc.csv_scan(spark, folder, line_breaks=True)
    assert sorted(tuple(r) for r in got.collect()) == cells
    with pytest.raises(Exception, match="(?i)malformed"):
        csvsrc.csv_cells(spark, folder).collect()


def test_quoted_empty_cells(spark):
    quoted = '"id","n","seen","name"\n"1","5","2020-01-02 03:04:05","x"\n"2","","",""\n'
    got = csvsrc.csv_scan(spark, write_file(quoted))
    assert [t for _, t in got.dtypes] == ["int", "int", "timestamp", "string"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5, dt.datetime(2020, 1, 2, 3, 4, 5), "x"), (2, None, None, "")]
    bigint = StructType([StructField(c, LongType()) for c in ("a", "b")])
    assert [tuple(r) for r in csvsrc.csv_scan(spark, write_file('a,b\n7,""\n'), bigint).collect()] == [(7, None)]


def test_files_with_different_columns(spark):
    folder = write_file("id,name,n,day\n1,a,5,2020-01-02\n2,,,\n")
    for name, text in (("new file.csv", "n,id,extra\n3000000000,3,x\n"), ("c.csv", "day,name\n2020-01-03 04:05:06,b\n"), ("d.csv", "extra\ny\n")):
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(text)
    got = csvsrc.csv_by_header(spark, folder)
    assert got.dtypes == [("id", "int"), ("name", "string"), ("n", "bigint"), ("day", "timestamp"), ("extra", "string")]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        (1, "a", 5, dt.datetime(2020, 1, 2), None), (2, None, None, None, None), (3, None, 3000000000, None, "x"),
        (None, "b", None, dt.datetime(2020, 1, 3, 4, 5, 6), None), (None, None, None, None, "y"),
    ], key=str)


def test_quoted_empty_cells(spark):
    quoted = '"id","n","seen","name"\n"1","5","2020-01-02 03:04:05","x"\n"2","","",""\n'
    got = csvsrc.csv_scan(spark, write_file(quoted))
    assert [t for _, t in got.dtypes] == ["int", "int", "timestamp", "string"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5, dt.datetime(2020, 1, 2, 3, 4, 5), "x"), (2, None, None, "")]
    bigint = StructType([StructField(c, LongType()) for c in ("a", "b")])
    assert [tuple(r) for r in csvsrc.csv_scan(spark, write_file('a,b\n7,""\n'), bigint).collect()] == [(7, None)]


def test_files_with_different_columns(spark):
    folder = write_file("id,name,n,day\n1,a,5,2020-01-02\n2,,,\n")
    for name, text in (("new file.csv", "n,id,extra\n3000000000,3,x\n"), ("c.csv", "day,name\n2020-01-03 04:05:06,b\n"), ("d.csv", "extra\ny\n")):
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(text)
    got = csvsrc.csv_by_header(spark, folder)
    assert got.dtypes == [("id", "int"), ("name", "string"), ("n", "bigint"), ("day", "timestamp"), ("extra", "string")]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        (1, "a", 5, dt.datetime(2020, 1, 2), None), (2, None, None, None, None), (3, None, 3000000000, None, "x"),
        (None, "b", None, dt.datetime(2020, 1, 3, 4, 5, 6), None), (None, None, None, None, "y"),
    ], key=str)


def test_quoted_empty_cells(spark):
    quoted = '"id","n","seen","name"\n"1","5","2020-01-02 03:04:05","x"\n"2","","",""\n'
    got = csvsrc.csv_scan(spark, write_file(quoted))
    assert [t for _, t in got.dtypes] == ["int", "int", "timestamp", "string"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5, dt.datetime(2020, 1, 2, 3, 4, 5), "x"), (2, None, None, "")]
    bigint = StructType([StructField(c, LongType()) for c in ("a", "b")])
    assert [tuple(r) for r in csvsrc.csv_scan(spark, write_file('a,b\n7,""\n'), bigint).collect()] == [(7, None)]


def test_files_with_different_columns(spark):
    folder = write_file("id,name,n,day\n1,a,5,2020-01-02\n2,,,\n")
    for name, text in (("new file.csv", "n,id,extra\n3000000000,3,x\n"), ("c.csv", "day,name\n2020-01-03 04:05:06,b\n"), ("d.csv", "extra\ny\n")):
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(text)
    got = csvsrc.csv_by_header(spark, folder)
    assert got.dtypes == [("id", "int"), ("name", "string"), ("n", "bigint"), ("day", "timestamp"), ("extra", "string")]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        (1, "a", 5, dt.datetime(2020, 1, 2), None), (2, None, None, None, None), (3, None, 3000000000, None, "x"),
        (None, "b", None, dt.datetime(2020, 1, 3, 4, 5, 6), None), (None, None, None, None, "y"),
    ], key=str)


def test_quoted_empty_cells(spark):
    quoted = '"id","n","seen","name"\n"1","5","2020-01-02 03:04:05","x"\n"2","","",""\n'
    got = csvsrc.csv_scan(spark, write_file(quoted))
    assert [t for _, t in got.dtypes] == ["int", "int", "timestamp", "string"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5, dt.datetime(2020, 1, 2, 3, 4, 5), "x"), (2, None, None, "")]
    bigint = StructType([StructField(c, LongType()) for c in ("a", "b")])
    assert [tuple(r) for r in csvsrc.csv_scan(spark, write_file('a,b\n7,""\n'), bigint).collect()] == [(7, None)]


def test_files_with_different_columns(spark):
    folder = write_file("id,name,n,day\n1,a,5,2020-01-02\n2,,,\n")
    for name, text in (("new file.csv", "n,id,extra\n3000000000,3,x\n"), ("c.csv", "day,name\n2020-01-03 04:05:06,b\n"), ("d.csv", "extra\ny\n")):
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(text)
    got = csvsrc.csv_by_header(spark, folder)
    assert got.dtypes == [("id", "int"), ("name", "string"), ("n", "bigint"), ("day", "timestamp"), ("extra", "string")]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        (1, "a", 5, dt.datetime(2020, 1, 2), None), (2, None, None, None, None), (3, None, 3000000000, None, "x"),
        (None, "b", None, dt.datetime(2020, 1, 3, 4, 5, 6), None), (None, None, None, None, "y"),
    ], key=str)


def test_quoted_empty_cells(spark):
    quoted = '"id","n","seen","name"\n"1","5","2020-01-02 03:04:05","x"\n"2","","",""\n'
    got = csvsrc.csv_scan(spark, write_file(quoted))
    assert [t for _, t in got.dtypes] == ["int", "int", "timestamp", "string"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5, dt.datetime(2020, 1, 2, 3, 4, 5), "x"), (2, None, None, "")]
    bigint = StructType([StructField(c, LongType()) for c in ("a", "b")])
    assert [tuple(r) for r in csvsrc.csv_scan(spark, write_file('a,b\n7,""\n'), bigint).collect()] == [(7, None)]


def test_files_with_different_columns(spark):
    folder = write_file("id,name,n,day\n1,a,5,2020-01-02\n2,,,\n")
    for name, text in (("new file.csv", "n,id,extra\n3000000000,3,x\n"), ("c.csv", "day,name\n2020-01-03 04:05:06,b\n"), ("d.csv", "extra\ny\n")):
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(text)
    got = csvsrc.csv_by_header(spark, folder)
    assert got.dtypes == [("id", "int"), ("name", "string"), ("n", "bigint"), ("day", "timestamp"), ("extra", "string")]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        (1, "a", 5, dt.datetime(2020, 1, 2), None), (2, None, None, None, None), (3, None, 3000000000, None, "x"),
        (None, "b", None, dt.datetime(2020, 1, 3, 4, 5, 6), None), (None, None, None, None, "y"),
    ], key=str)


def test_quoted_empty_cells(spark):
    quoted = '"id","n","seen","name"\n"1","5","2020-01-02 03:04:05","x"\n"2","","",""\n'
    got = csvsrc.csv_scan(spark, write_file(quoted))
    assert [t for _, t in got.dtypes] == ["int", "int", "timestamp", "string"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5, dt.datetime(2020, 1, 2, 3, 4, 5), "x"), (2, None, None, "")]
    bigint = StructType([StructField(c, LongType()) for c in ("a", "b")])
    assert [tuple(r) for r in csvsrc.csv_scan(spark, write_file('a,b\n7,""\n'), bigint).collect()] == [(7, None)]


def test_files_with_different_columns(spark):
    folder = write_file("id,name,n,day\n1,a,5,2020-01-02\n2,,,\n")
    for name, text in (("new file.csv", "n,id,extra\n3000000000,3,x\n"), ("c.csv", "day,name\n2020-01-03 04:05:06,b\n"), ("d.csv", "extra\ny\n")):
        with open(os.path.join(folder, name), "w") as handle:
            handle.write(text)
    got = csvsrc.csv_by_header(spark, folder)
    assert got.dtypes == [("id", "int"), ("name", "string"), ("n", "bigint"), ("day", "timestamp"), ("extra", "string")]
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        (1, "a", 5, dt.datetime(2020, 1, 2), None), (2, None, None, None, None), (3, None, 3000000000, None, "x"),
        (None, "b", None, dt.datetime(2020, 1, 3, 4, 5, 6), None), (None, None, None, None, "y"),
    ], key=str)


def test_load_job_validates_arguments_and_replaces(spark):
    folder = write_file(MIXED)
    table = fresh_table_name("t_load")
    for bad_times in (0, -1, 2.5):
        with pytest.raises(JobArgumentError):
            load_csv_to_table(spark, folder, table, bad_times)
    assert not spark.catalog.tableExists(table)
    load_csv_to_table(spark, folder, table, 5)
    load_csv_to_table(spark, folder, table, 5)
    assert table_scan(spark, table).count() == 15
    with pytest.raises(JobArgumentError):
        load_csv_to_table(spark, folder, fresh_table_name("t_spec"), 2, "Age,,city")
    by_age = fresh_table_name("t_by_age")
    load_csv_to_table(spark, folder, by_age, 2, " Age ")
    assert table_scan(spark, by_age).columns[-1] == "Age"
    every = fresh_table_name("t_every")
    load_csv_to_table(spark, folder, every, 3, "*")
    back = table_scan(spark, every)
    assert back.columns[0] == "_row" and back.count() == 9
