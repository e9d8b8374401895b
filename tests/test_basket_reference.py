"""Packed-record jobs against their DuckDB reference SQL, on the regular and odd tables."""

from __future__ import annotations

import pytest

from tablekit.plans import basket, basket_sql
from tests.conftest import assert_same_rows, duck

CASES = [
    (basket.row_count, basket_sql.ROW_COUNT_SQL),
    (basket.item_count, basket_sql.ITEM_COUNT_SQL),
    (basket.items_array, basket_sql.ITEMS_ARRAY_SQL),
    (basket.items_explode, basket_sql.ITEMS_EXPLODE_SQL),
    (basket.distinct_keys, basket_sql.DISTINCT_KEYS_SQL),
    (basket.distinct_items, basket_sql.DISTINCT_ITEMS_SQL),
    (basket.count_by_key, basket_sql.COUNT_BY_KEY_SQL),
    (basket.item_validation_summary, basket_sql.ITEM_VALIDATION_SUMMARY_SQL),
    (basket.key_amount_stats, basket_sql.KEY_AMOUNT_STATS_SQL),
    (basket.account_amount_totals, basket_sql.ACCOUNT_AMOUNT_TOTALS_SQL),
    (basket.record_item_stats, basket_sql.RECORD_ITEM_STATS_SQL),
    (basket.account_totals_named, basket_sql.ACCOUNT_TOTALS_NAMED_SQL),
    (basket.source_file_quality, basket_sql.SOURCE_FILE_QUALITY_SQL),
    (basket.product_daily_totals, basket_sql.PRODUCT_DAILY_TOTALS_SQL),
    (basket.hot_product_share, basket_sql.HOT_PRODUCT_SHARE_SQL),
    (basket.item_time_formats, basket_sql.ITEM_TIME_FORMATS_SQL),
    (basket.top_products_by_amount, basket_sql.TOP_PRODUCTS_BY_AMOUNT_SQL),
    (basket.late_arrival_counts, basket_sql.LATE_ARRIVAL_COUNTS_SQL),
    (basket.late_items_by_collector, basket_sql.LATE_ITEMS_BY_COLLECTOR_SQL),
    (basket.duplicate_record_report, basket_sql.DUPLICATE_RECORD_REPORT_SQL),
    (basket.record_corrections, basket_sql.RECORD_CORRECTIONS_SQL),
    (basket.dedup_basket_lines, basket_sql.DEDUP_BASKET_LINES_SQL),
    (basket.account_cohort_retention, basket_sql.ACCOUNT_COHORT_RETENTION_SQL),
    (basket.bought_together, basket_sql.BOUGHT_TOGETHER_SQL),
    (basket.basket_upsert, basket_sql.BASKET_UPSERT_SQL),
    (basket.bad_item_quarantine, basket_sql.BAD_ITEM_QUARANTINE_SQL),
    (basket.items_by_day_table, basket_sql.ITEMS_BY_DAY_TABLE_SQL),
    (basket.packed_array_table, basket_sql.PACKED_ARRAY_TABLE_SQL),
    (basket.running_account_totals, basket_sql.RUNNING_ACCOUNT_TOTALS_SQL),
    (basket.monthly_sales_revisions, basket_sql.MONTHLY_SALES_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    got = job(spark, tables_dir).collect()
    assert_same_rows(got, duck(tables_dir, sql))


def test_clean_and_quarantine_hold_every_item_once(spark, odd):
    basket.bad_item_quarantine(spark, odd, clean_table="t_clean", quarantine_table="t_bad")
    assert_same_rows(spark.table("t_clean").collect(), duck(odd, basket_sql.CLEAN_ITEMS_SQL))
    n_items = basket.item_count(spark, odd).first()["n"]
    assert spark.table("t_clean").count() + spark.table("t_bad").count() == n_items
