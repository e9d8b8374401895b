"""Argument rules of the command-line jobs, for one invocation and for a table of them.

The jobs and their arguments, as typed on the command line:

* ``load_csv``: input path, table, times, application name, partition spec;
* ``profile_table``: input table, output table, application name;
* ``smoke_write``: write flag, table, application name.

The rules, checked in this order; the first that fails gives the reason:

1. ``unknown_job``: the job name is not exactly one of the three;
2. ``arg_count``: not exactly 5 arguments for ``load_csv``, 3 for the others;
3. ``bad_times`` (load_csv): the third argument is not an optional sign then digits,
   without spaces, worth 1 to 2147483647;
4. ``bad_spec`` (load_csv): the fifth argument is neither empty nor ``*`` and splitting
   it at commas gives a name that is empty after trimming white space;
5. ``same_table`` (profile_table): the first two arguments are equal;
6. ``bad_flag`` (smoke_write): the first argument is not ``true`` or ``false`` in any
   letter case.

A missing (NULL) argument fails the rule that reads it. :func:`request_reason` checks
one invocation on the driver; :func:`reason_column` is the same rules as one column
expression, to check a whole table of requests on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

JOB_ARITY = {"load_csv": 5, "profile_table": 3, "smoke_write": 3}
MAX_TIMES = 2147483647

_TIMES_TEXT = r"\A[+-]?[0-9]+\z"
_BLANK_TEXT = r"\A[\x00-\x20]*\z"


def parse_times(text: str | None) -> int | None:
    """The replication count written in ``text``, or None when it breaks rule 3."""
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if 1 <= value <= MAX_TIMES else None


def spec_is_valid(spec: str | None) -> bool:
    """Rule 4: empty, ``*``, or comma-separated names none of which is blank."""
    if spec is None:
        return False
    if spec in ("", "*"):
        return True
    return not any(re.fullmatch(r"[\x00-\x20]*", part) for part in spec.split(","))


def parse_flag(text: str | None) -> bool | None:
    """``true``/``false`` in any letter case, else None."""
    if text is None:
        return None
    lowered = text.lower()
    return {"true": True, "false": False}.get(lowered)


def request_reason(job: str | None, args: Sequence[str | None]) -> str | None:
    """The first failing rule's code for one invocation, or None when it is accepted."""
    if job not in JOB_ARITY:
        return "unknown_job"
    if args is None or len(args) != JOB_ARITY[job]:
        return "arg_count"
    if job == "load_csv":
        if parse_times(args[2]) is None:
            return "bad_times"
        if not spec_is_valid(args[4]):
            return "bad_spec"
    elif job == "profile_table":
        if args[0] is None or args[1] is None or args[0] == args[1]:
            return "same_table"
    elif job == "smoke_write":
        if parse_flag(args[0]) is None:
            return "bad_flag"
    return None


def _times_ok(text: Column) -> Column:
    digits = F.regexp_replace(text, r"\A([+-]?)0+(?=[0-9])", "$1")
    value = digits.try_cast("long")
    return F.coalesce(text.rlike(_TIMES_TEXT) & value.between(1, MAX_TIMES), F.lit(False))


def _spec_ok(text: Column) -> Column:
    blank_part = F.exists(F.split(text, ",", -1), lambda p: p.rlike(_BLANK_TEXT))
    return F.coalesce(text.isin("", "*") | ~blank_part, F.lit(False))


def _flag_ok(text: Column) -> Column:
    return F.coalesce(F.lower(text).isin("true", "false"), F.lit(False))


def reason_column(job: Column, args: Column) -> Column:
    """The rules as one column: the failing rule's code, or NULL when accepted."""
    arity = F.when(job == "load_csv", 5).when(job.isin("profile_table", "smoke_write"), 3)
    arg = [F.get(args, i) for i in range(5)]
    same = F.coalesce(arg[0] == arg[1], F.lit(True))
    return (
        F.when(~F.coalesce(job.isin(*JOB_ARITY), F.lit(False)), F.lit("unknown_job"))
        .when(args.isNull() | (F.size(args) != arity), F.lit("arg_count"))
        .when((job == "load_csv") & ~_times_ok(arg[2]), F.lit("bad_times"))
        .when((job == "load_csv") & ~_spec_ok(arg[4]), F.lit("bad_spec"))
        .when((job == "profile_table") & same, F.lit("same_table"))
        .when((job == "smoke_write") & ~_flag_ok(arg[0]), F.lit("bad_flag"))
    )
