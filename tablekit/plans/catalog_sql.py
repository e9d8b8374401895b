"""Reference SQL (DuckDB) for the catalog, profile and job-request jobs.

Profiles are stated as five SELECTs joined by UNION ALL, one per statistic, built from
the column list and each column's kind; text cells are compared as numbers where both
sides read as numbers.
"""

from __future__ import annotations

# A text value that reads as a number (RE2 syntax for DuckDB).
NUMBER_TEXT_RE = r"(?i)[\x00-\x20]*[+-]?(nan|inf|infinity|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)[\x00-\x20]*"


def _as_number(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '{NUMBER_TEXT_RE}') THEN CAST(trim({column}) AS DOUBLE) END"


def profile_sql(source: str, columns: list[tuple[str, str]], label: str = "summary") -> str:
    """Five-row profile of ``source`` (a table or a parenthesised query).

    ``columns`` holds (name, kind) pairs, kind being ``number``, ``text`` or ``time``.
    """

    def cell(stat: str, name: str, kind: str) -> str:
        col = f'"{name}"'
        if stat == "count":
            return f"CAST(count({col}) AS VARCHAR)"
        if stat in ("mean", "stddev"):
            if kind == "time":
                return "CAST(NULL AS VARCHAR)"
            value = col if kind == "number" else _as_number(col)
            fn = "avg" if stat == "mean" else "stddev_samp"
            return f"CAST({fn}({value}) AS VARCHAR)"
        return f"CAST({stat}({col}) AS VARCHAR)"

    selects = []
    for stat in ("count", "mean", "stddev", "min", "max"):
        cells = ", ".join(f'{cell(stat, n, k)} AS "{n}"' for n, k in columns)
        selects.append(f"SELECT '{stat}' AS {label}, {cells} FROM {source} AS t")
    return "\nUNION ALL\n".join(selects)


ACCOUNTS_COLUMNS = [
    ("account_id", "number"),
    ("account_name", "text"),
    ("region_code", "text"),
    ("opened_at", "time"),
    ("credit_limit", "number"),
    ("status", "text"),
    ("updated_at", "time"),
]

SURVEY_TEXT_COLUMNS = [
    (name, "text") for name in ("person_id", "Age", "city", "joined", "last_seen", "spend", "vip", "visits", "note")
]

ACCOUNTS_PROFILE_SQL = profile_sql("accounts", ACCOUNTS_COLUMNS)

DESCRIBE_SURVEY_SQL = profile_sql("survey_csv", SURVEY_TEXT_COLUMNS)

PROFILE_PARTITIONED_TABLE_SQL = profile_sql(
    "accounts", [c for c in ACCOUNTS_COLUMNS if c[0] != "status"] + [("status", "text")]
)

REPLICATE_AND_PROFILE_SQL = profile_sql(
    "(SELECT * FROM accounts UNION ALL SELECT * FROM accounts UNION ALL SELECT * FROM accounts "
    "UNION ALL SELECT * FROM accounts UNION ALL SELECT * FROM accounts)",
    ACCOUNTS_COLUMNS,
)

ACCOUNTS_SQL = "SELECT * FROM accounts"

TABLE_OVERWRITE_SQL = ACCOUNTS_SQL

WRITE_PARTITIONED_SQL = """
SELECT account_id, account_name, opened_at, credit_limit, updated_at, status, region_code FROM accounts
"""

REPLICATE_SQL = """
SELECT * FROM accounts UNION ALL SELECT * FROM accounts UNION ALL SELECT * FROM accounts
"""

LIMIT_ROWS_SQL = "SELECT * FROM accounts ORDER BY account_id LIMIT 3"

SMOKE_WRITE_SQL = "SELECT * FROM probe_rows"

VALIDATE_JOB_REQUESTS_SQL = r"""
SELECT request_id, job_class, reason IS NULL AS accepted, reason FROM (
    SELECT request_id, job_class,
        CASE
            WHEN job_class IS NULL OR job_class NOT IN ('load_csv', 'profile_table', 'smoke_write') THEN 'unknown_job'
            WHEN len(args) <> CASE WHEN job_class = 'load_csv' THEN 5 ELSE 3 END THEN 'arg_count'
            WHEN job_class = 'load_csv' AND NOT coalesce(
                regexp_full_match(args[3], '[+-]?[0-9]+')
                AND TRY_CAST(args[3] AS HUGEINT) BETWEEN 1 AND 2147483647, false) THEN 'bad_times'
            WHEN job_class = 'load_csv' AND (args[5] IS NULL OR (args[5] NOT IN ('', '*') AND
                len(list_filter(string_split(args[5], ','), lambda p: regexp_full_match(p, '[\x00-\x20]*'))) > 0))
                THEN 'bad_spec'
            WHEN job_class = 'profile_table' AND coalesce(args[1] = args[2], true) THEN 'same_table'
            WHEN job_class = 'smoke_write' AND NOT coalesce(lower(args[1]) IN ('true', 'false'), false)
                THEN 'bad_flag'
        END AS reason
    FROM job_requests
)
"""

PROFILE_BASKET_LINES_SQL = profile_sql(
    "basket_lines",
    [("record_id", "number"), ("account_id", "number"), ("event_time", "time"), ("received_at", "time"),
     ("source_file", "text"), ("line", "text")],
)

ACCOUNT_MASTER_ANOMALIES_SQL = r"""
WITH forms AS (
  SELECT account_id, account_name, region_code, status,
         lower(regexp_replace(account_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS name_form,
         lower(regexp_replace(region_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS region_form,
         lower(regexp_replace(status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS status_form
  FROM accounts
)
SELECT * FROM forms
WHERE account_name IS DISTINCT FROM name_form OR region_code IS DISTINCT FROM region_form
   OR status IS DISTINCT FROM status_form
"""
