"""Retention, forecasts and recommendations: hand-worked cases and held-out weeks."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tablekit.operators.buying import bought_together, cohort_retention, demand_forecast, recommend_products
from tablekit.plans import basket
from tests.conftest import duck

SCHEMA = "record_id long, account_id long, event_time timestamp, received_at timestamp, source_file string, line string"


def delivered(spark, rows):
    """Rows of (record_id, account_id, day, line), made up for the tests."""
    full = [(r, a, d and datetime(d.year, d.month, d.day, 9), datetime(2026, 7, 1, 0, n), "f", line) for n, (r, a, d, line) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def test_cohorts_count_each_account_once_a_month(spark):
    jan, feb, apr = date(2026, 1, 31), date(2026, 2, 1), date(2026, 4, 5)
    rows = [(1, 1, jan, "a"), (2, 1, jan, None), (3, 1, apr, "a"), (4, 2, jan, "a"), (5, 3, feb, "a"), (6, None, feb, "a"), (7, 4, None, "a")]
    got = {tuple(r) for r in cohort_retention(delivered(spark, rows)).collect()}
    assert got == {(date(2026, 1, 1), 0, 2, 1.0), (date(2026, 1, 1), 3, 1, 0.5), (date(2026, 2, 1), 0, 1, 1.0)}


def test_products_of_replaced_versions_are_not_bought_together(spark):
    day = date(2026, 1, 1)
    rows = [(1, 1, day, "a,t,1|b,t,1|b,t,2"), (2, 1, day, "a,t,1|c,t,1"), (2, 1, day, "a,t,1|b,t,1"), (3, 1, day, "a"), (4, 1, day, None)]
    got = {tuple(r) for r in bought_together(delivered(spark, rows), one_in=2).collect()}
    assert got == {("a", "b", 2, 2 / 3, 1.0), ("b", "a", 2, 1.0, 1.0)}


@pytest.mark.parametrize("job", [cohort_retention, bought_together, lambda d: demand_forecast(d, date(2026, 6, 3)), lambda d: recommend_products(d, date(2026, 6, 3))])
def test_no_rows_give_no_result(spark, job):
    assert job(delivered(spark, [])).collect() == []


def test_recommendations_are_the_most_bought_that_an_account_lacks(spark):
    day, later = date(2026, 1, 1), date(2026, 6, 3)
    rows = [(1, 1, day, "a|b|c"), (2, 2, day, "a|b"), (3, 3, day, "a|d|,x"), (4, 3, later, "b"), (5, 4, later, "a"), (6, None, day, "z")]
    got = sorted(tuple(r) for r in recommend_products(delivered(spark, rows), later, n=2).collect())
    assert got == [(1, 1, "d"), (2, 1, "c"), (2, 2, "d"), (3, 1, "b"), (3, 2, "c")]


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    start = date(2026, 6, 3)
    forecast = {(r["product"], r["day"]): r["forecast"] for r in basket.product_demand_forecast(spark, sf001).collect()}
    sold = duck(sf001, """
        WITH latest AS (SELECT * FROM basket_lines QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC,
            line DESC NULLS LAST, source_file DESC, account_id DESC NULLS LAST, event_time DESC NULLS LAST) = 1)
        SELECT product, day, count(*) FROM (
            SELECT split_part(unnest(string_split(line, '|')), ',', 1) AS product, event_time::DATE AS day FROM latest)
        WHERE product <> '' AND day IS NOT NULL GROUP BY ALL""")
    demand = {(product, day): n for product, day, n in sold}
    products = {product for product, day in demand if day < start}
    assert set(forecast) == {(p, start + timedelta(days=d)) for p in products for d in range(28)}
    assert min(forecast.values()) >= 0
    week_before = {(p, d): demand.get((p, d - timedelta(days=7 * ((d - start).days // 7 + 1))), 0) for p, d in forecast}
    errors = [sum((guess[k] - demand.get(k, 0)) ** 2 for k in forecast) for guess in (forecast, week_before)]
    assert errors[0] < 0.8 * errors[1]
