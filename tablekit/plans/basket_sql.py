"""Reference SQL (DuckDB) for the packed-record jobs of :mod:`tablekit.plans.basket`.

Each constant states a job's result over the ``basket_lines`` table, parsing the packed
records with DuckDB's own list and regular-expression functions, so it checks the
Spark parser rather than restating it. The tests run both and compare.
"""

from tablekit.plans.catalog_sql import profile_sql

# Shared common table expressions: delivered rows, their items, fields and validity.
BASKET_ITEMS_CTE = r"""
WITH delivered AS (
    SELECT row_number() OVER () AS row_no, * FROM basket_lines
),
split_lines AS (
    SELECT *,
        CASE WHEN line IS NULL OR (line <> '' AND rtrim(line, '|') = '') THEN []::VARCHAR[]
             ELSE string_split(rtrim(line, '|'), '|') END AS items
    FROM delivered
),
items AS (
    SELECT row_no, record_id, account_id, event_time, received_at, source_file,
           unnest(items) AS item, unnest(range(len(items))) AS pos
    FROM split_lines
),
checked AS (
    SELECT *,
        split_part(item, ',', 1) AS product,
        string_split(rtrim(item, ','), ',')[2] AS ts,
        string_split(rtrim(item, ','), ',')[3] AS amount_text,
        CASE WHEN item = '' THEN 'empty_item'
             WHEN len(string_split(rtrim(item, ','), ',')) < 3 THEN 'missing_field'
             WHEN NOT coalesce(regexp_full_match(string_split(rtrim(item, ','), ',')[3],
                 '[\x00-\x20]*[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*'), false)
                 THEN 'bad_amount'
        END AS reason
    FROM items
),
valid AS (
    SELECT *, CAST(trim(amount_text) AS DOUBLE) AS amount FROM checked WHERE reason IS NULL
)
"""

# The same over the latest version of each record only.
LATEST_ITEMS_CTE = BASKET_ITEMS_CTE.replace(
    "FROM basket_lines",
    """FROM (
        SELECT * FROM basket_lines
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, line DESC NULLS LAST,
            source_file DESC, account_id DESC NULLS LAST, event_time DESC NULLS LAST) = 1
    )""",
)

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM basket_lines"

ITEM_COUNT_SQL = BASKET_ITEMS_CTE + "SELECT count(*)::BIGINT AS n FROM items"

ITEMS_ARRAY_SQL = BASKET_ITEMS_CTE + "SELECT record_id, items AS product_ts_amount FROM split_lines"

PACKED_ARRAY_TABLE_SQL = BASKET_ITEMS_CTE + "SELECT items AS product_ts_amount FROM split_lines"

ITEMS_EXPLODE_SQL = BASKET_ITEMS_CTE + "SELECT record_id, pos::INTEGER AS pos, item FROM items"

DISTINCT_KEYS_SQL = BASKET_ITEMS_CTE + "SELECT DISTINCT product FROM checked"

DISTINCT_ITEMS_SQL = BASKET_ITEMS_CTE + "SELECT DISTINCT item FROM items"

COUNT_BY_KEY_SQL = BASKET_ITEMS_CTE + """
SELECT product, count(*)::BIGINT AS n_items FROM checked GROUP BY product
"""

ITEM_VALIDATION_SUMMARY_SQL = BASKET_ITEMS_CTE + """
SELECT coalesce(reason, 'valid') AS reason, count(*)::BIGINT AS n_items FROM checked GROUP BY 1
"""

KEY_AMOUNT_STATS_SQL = BASKET_ITEMS_CTE + """
SELECT product,
       count(*)::BIGINT AS n_items,
       sum(amount) AS total,
       CASE WHEN isnan(max(amount)) THEN 'NaN'::DOUBLE ELSE min(amount) END AS min_amount,
       max(amount) AS max_amount
FROM valid GROUP BY product
"""

ACCOUNT_AMOUNT_TOTALS_SQL = BASKET_ITEMS_CTE + """
, per_row AS (
    SELECT s.row_no, s.account_id, count(v.item) AS n_valid, coalesce(sum(v.amount), 0.0) AS total
    FROM split_lines s LEFT JOIN valid v ON s.row_no = v.row_no
    GROUP BY s.row_no, s.account_id
)
SELECT account_id, count(*)::BIGINT AS n_rows, sum(n_valid)::BIGINT AS n_items, sum(total) AS total
FROM per_row GROUP BY account_id
"""

RECORD_ITEM_STATS_SQL = BASKET_ITEMS_CTE + """
SELECT s.record_id, s.received_at,
       len(s.items)::INTEGER AS n_items,
       count(v.item)::INTEGER AS n_valid,
       coalesce(sum(v.amount), 0.0) AS total,
       CASE WHEN len(s.items) > 0 THEN s.items[1] END AS first_item,
       CASE WHEN len(s.items) > 0 THEN s.items[len(s.items)] END AS last_item
FROM split_lines s LEFT JOIN valid v ON s.row_no = v.row_no
GROUP BY s.row_no, s.record_id, s.received_at, s.items
"""

PRODUCT_DAILY_TOTALS_SQL = BASKET_ITEMS_CTE + """
SELECT CAST(event_time AS DATE) AS day, product, count(*)::BIGINT AS n_items, sum(amount) AS total
FROM valid GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_AMOUNT_SQL = BASKET_ITEMS_CTE + """
, totals AS (SELECT product, sum(amount) AS total FROM valid WHERE isfinite(amount) GROUP BY product)
SELECT (row_number() OVER (ORDER BY total DESC, product))::INTEGER AS rank, product, total
FROM totals ORDER BY total DESC, product LIMIT 10
"""

LATE_ARRIVAL_COUNTS_SQL = """
SELECT CAST(received_at AS DATE) AS day,
       count(*)::BIGINT AS n_rows,
       (count(*) FILTER (WHERE event_time IS NOT NULL AND event_time < received_at - INTERVAL 24 HOUR))::BIGINT
           AS n_late
FROM basket_lines GROUP BY 1
"""

DUPLICATE_RECORD_REPORT_SQL = """
SELECT record_id,
       count(*)::BIGINT AS n_rows,
       (count(DISTINCT line) + max(CASE WHEN line IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_lines,
       min(received_at) AS first_received,
       max(received_at) AS last_received
FROM basket_lines GROUP BY record_id HAVING count(*) >= 2
"""

DEDUP_BASKET_LINES_SQL = "SELECT DISTINCT * FROM basket_lines"

BASKET_UPSERT_SQL = """
SELECT record_id, account_id, event_time, received_at, source_file, line FROM (
    SELECT *, row_number() OVER (
        PARTITION BY record_id
        ORDER BY received_at DESC, line DESC NULLS LAST, source_file DESC NULLS LAST,
                 account_id DESC NULLS LAST, event_time DESC NULLS LAST) AS version_rank
    FROM basket_lines
) WHERE version_rank = 1
"""

BAD_ITEM_QUARANTINE_SQL = BASKET_ITEMS_CTE + """
SELECT record_id, source_file, pos::INTEGER AS pos, item, reason FROM checked WHERE reason IS NOT NULL
"""

CLEAN_ITEMS_SQL = BASKET_ITEMS_CTE + """
SELECT record_id, pos::INTEGER AS pos, product, ts, amount FROM valid
"""

ITEMS_BY_DAY_TABLE_SQL = BASKET_ITEMS_CTE + """
SELECT record_id, pos::INTEGER AS pos, product, ts, amount, CAST(event_time AS DATE) AS event_day FROM valid
"""

ACCOUNT_TOTALS_NAMED_SQL = BASKET_ITEMS_CTE + """
, per_row AS (
    SELECT s.row_no, s.account_id, count(v.item) AS n_valid, coalesce(sum(v.amount), 0.0) AS total
    FROM split_lines s LEFT JOIN valid v ON s.row_no = v.row_no
    GROUP BY s.row_no, s.account_id
),
totals AS (
    SELECT account_id, count(*)::BIGINT AS n_rows, sum(n_valid)::BIGINT AS n_items, sum(total) AS total
    FROM per_row GROUP BY account_id
)
SELECT t.account_id, a.account_name, a.region_code, a.status, t.n_rows, t.n_items, t.total
FROM totals t LEFT JOIN accounts a ON t.account_id = a.account_id
"""

SOURCE_FILE_QUALITY_SQL = BASKET_ITEMS_CTE + """
, per_row AS (
    SELECT s.row_no, s.source_file, len(s.items) AS n_items,
           count(c.item) FILTER (WHERE c.reason IS NULL) AS n_valid,
           count(c.item) FILTER (WHERE c.reason = 'empty_item') AS n_empty_item,
           count(c.item) FILTER (WHERE c.reason = 'missing_field') AS n_missing_field,
           count(c.item) FILTER (WHERE c.reason = 'bad_amount') AS n_bad_amount
    FROM split_lines s LEFT JOIN checked c ON s.row_no = c.row_no
    GROUP BY s.row_no, s.source_file, s.items
)
SELECT source_file, count(*)::BIGINT AS n_rows, sum(n_items)::BIGINT AS n_items, sum(n_valid)::BIGINT AS n_valid,
       sum(n_empty_item)::BIGINT AS n_empty_item, sum(n_missing_field)::BIGINT AS n_missing_field,
       sum(n_bad_amount)::BIGINT AS n_bad_amount
FROM per_row GROUP BY source_file
"""

LATE_ITEMS_BY_COLLECTOR_SQL = BASKET_ITEMS_CTE + """
, per_row AS (
    SELECT regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^(.*)-[^-]*$', 1) AS collector,
           CAST(received_at AS DATE) AS day,
           coalesce(event_time < received_at - INTERVAL 24 HOUR, false) AS late,
           len(items) AS n_items
    FROM split_lines
)
SELECT collector, day, count(*)::BIGINT AS n_rows, (count(*) FILTER (WHERE late))::BIGINT AS n_late,
       coalesce(sum(n_items) FILTER (WHERE late), 0)::BIGINT AS n_late_items
FROM per_row GROUP BY collector, day
"""

PROFILE_BASKET_ITEMS_SQL = BASKET_ITEMS_CTE + profile_sql(
    "(SELECT product, ts, amount FROM valid)", [("product", "text"), ("ts", "text"), ("amount", "number")]
)

HOT_PRODUCT_SHARE_SQL = BASKET_ITEMS_CTE + """
, counts AS (
    SELECT CAST(event_time AS DATE) AS day, product, count(*) AS n FROM checked GROUP BY 1, 2
),
ranked AS (
    SELECT day, product, n, sum(n) OVER (PARTITION BY day) AS n_items,
           row_number() OVER (PARTITION BY day ORDER BY n DESC, product) AS rank_in_day
    FROM counts
)
SELECT day, n_items::BIGINT AS n_items, product AS top_product, n::BIGINT AS top_items,
       n / n_items AS top_share
FROM ranked WHERE rank_in_day = 1
"""

RECORD_CORRECTIONS_SQL = """
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY record_id ORDER BY received_at, line NULLS FIRST, source_file NULLS FIRST,
                           account_id NULLS FIRST, event_time NULLS FIRST) AS first_rank,
        row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, line DESC NULLS LAST,
                           source_file DESC NULLS LAST, account_id DESC NULLS LAST,
                           event_time DESC NULLS LAST) AS last_rank
    FROM basket_lines
),
corrected AS (
    SELECT record_id, count(DISTINCT line) + max(CASE WHEN line IS NULL THEN 1 ELSE 0 END) AS n_versions
    FROM basket_lines GROUP BY record_id
    HAVING count(DISTINCT line) + max(CASE WHEN line IS NULL THEN 1 ELSE 0 END) >= 2
),
split AS (
    SELECT record_id, first_rank, last_rank,
        CASE WHEN line IS NULL OR (line <> '' AND rtrim(line, '|') = '') THEN []::VARCHAR[]
             ELSE string_split(rtrim(line, '|'), '|') END AS items
    FROM ranked WHERE first_rank = 1 OR last_rank = 1
),
first_items AS (
    SELECT record_id, unnest(items) AS item, unnest(range(len(items))) AS pos FROM split WHERE first_rank = 1
),
last_items AS (
    SELECT record_id, unnest(items) AS item, unnest(range(len(items))) AS pos FROM split WHERE last_rank = 1
),
matched AS (
    SELECT coalesce(f.record_id, l.record_id) AS record_id, f.item AS first_item, l.item AS last_item
    FROM first_items f FULL OUTER JOIN last_items l ON f.record_id = l.record_id AND f.pos = l.pos
)
SELECT c.record_id, c.n_versions::BIGINT AS n_versions,
       (count(m.record_id) FILTER (WHERE m.first_item IS NULL))::BIGINT AS added,
       (count(m.record_id) FILTER (WHERE m.last_item IS NULL))::BIGINT AS dropped,
       (count(m.record_id) FILTER (WHERE m.first_item <> m.last_item))::BIGINT AS replaced,
       (count(m.record_id) FILTER (WHERE m.first_item = m.last_item))::BIGINT AS kept
FROM corrected c LEFT JOIN matched m ON c.record_id = m.record_id
GROUP BY c.record_id, c.n_versions
"""

ITEM_TIME_FORMATS_SQL = BASKET_ITEMS_CTE + """
, shaped AS (
    SELECT product,
           regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AS standard,
           regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') AS t_separated
    FROM checked WHERE ts IS NOT NULL
)
SELECT product, count(*)::BIGINT AS n_items,
       (count(*) FILTER (WHERE standard))::BIGINT AS n_standard,
       (count(*) FILTER (WHERE t_separated))::BIGINT AS n_t_separated,
       (count(*) FILTER (WHERE NOT standard AND NOT t_separated))::BIGINT AS n_other
FROM shaped GROUP BY product
"""

ACCOUNT_COHORT_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT account_id, date_trunc('month', event_time)::DATE AS month
    FROM basket_lines WHERE account_id IS NOT NULL AND event_time IS NOT NULL
),
cohorts AS (SELECT account_id, min(month) AS cohort_month FROM active GROUP BY account_id),
sizes AS (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_after,
       count(*)::BIGINT AS n_active, count(*) / any_value(n) AS share
FROM active JOIN cohorts USING (account_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
"""

# The products of the latest version of each record, each once.
_BASKETS = """
WITH latest AS (
    SELECT record_id, line FROM basket_lines
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, line DESC NULLS LAST) = 1
),
baskets AS (
    SELECT DISTINCT record_id, product
    FROM (SELECT record_id, split_part(unnest(string_split(line, '|')), ',', 1) AS product FROM latest)
    WHERE product <> ''
)
"""

BOUGHT_TOGETHER_SQL = _BASKETS + """
, total AS (SELECT count(DISTINCT record_id) AS n FROM baskets),
single AS (SELECT product, count(*) AS n FROM baskets GROUP BY product),
pairs AS (
    SELECT a.product, b.product AS other, count(*)::BIGINT AS n_both
    FROM baskets a JOIN baskets b ON a.record_id = b.record_id AND a.product <> b.product
    GROUP BY a.product, b.product
)
SELECT p.product, p.other, n_both, n_both / s.n AS confidence, (n_both / s.n) / (o.n / total.n) AS lift
FROM pairs p JOIN single s ON s.product = p.product JOIN single o ON o.product = p.other, total
WHERE 200 * n_both >= total.n
"""

RUNNING_ACCOUNT_TOTALS_SQL = LATEST_ITEMS_CTE.rstrip() + """,
lines AS (
    SELECT account_id, event_time, record_id, coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS amount
    FROM (SELECT DISTINCT ON (record_id) account_id, event_time, record_id FROM basket_lines
          ORDER BY record_id, received_at DESC, line DESC NULLS LAST, source_file DESC, account_id DESC NULLS LAST, event_time DESC NULLS LAST)
    LEFT JOIN (SELECT record_id, amount FROM valid) USING (record_id)
    WHERE account_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT *, sum(amount) OVER (PARTITION BY account_id ORDER BY event_time, record_id) AS running_total FROM lines
"""

MONTHLY_SALES_REVISIONS_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', received_at)::DATE AS known_month FROM basket_lines),
known AS (
    SELECT * FROM months JOIN basket_lines ON received_at < known_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY known_month, record_id ORDER BY received_at DESC, line DESC NULLS LAST,
        source_file DESC, account_id DESC NULLS LAST, event_time DESC NULLS LAST) = 1
),
amounts AS (
    SELECT known_month, date_trunc('month', event_time)::DATE AS sales_month, record_id,
           list_filter(list_transform(string_split(coalesce(line, ''), '|'), lambda i:
               CASE WHEN regexp_full_match(string_split(i, ',')[3], '[\\x00-\\x20]*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[\\x00-\\x20]*')
                    THEN CAST(trim(string_split(i, ',')[3]) AS DOUBLE) END), lambda a: a IS NOT NULL) AS found
    FROM known
)
SELECT known_month, sales_month, count(*)::BIGINT AS n_records, sum(len(found))::BIGINT AS n_items, coalesce(sum(list_sum(found)), 0) AS total
FROM amounts GROUP BY ALL
"""
