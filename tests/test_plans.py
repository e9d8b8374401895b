"""Plan checks and properties: what runs where, and laws between operators."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablekit.functions import packed as pk
from tablekit.operators import packed, rows
from tablekit.plans import basket, catalog


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_any_job(spark, sf001):
    jobs = [basket.items_array, basket.record_item_stats, basket.count_by_key, basket.key_amount_stats,
            basket.account_amount_totals, basket.product_daily_totals, basket.duplicate_record_report,
            basket.approx_amount_quantiles, basket.approx_distinct_products_per_account, basket.source_file_quality,
            catalog.describe_survey, catalog.approx_column_distinct]
    for job in jobs:
        plan = physical(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_per_record_results_need_no_shuffle(spark, sf001):
    lines = basket.basket_lines(spark, sf001)
    for df in (packed.record_item_stats(lines), packed.record_amount_sum(lines), packed.items_array(lines),
               packed.items_explode(lines)):
        assert "Exchange" not in physical(df)


def test_per_key_results_aggregate_before_the_shuffle(spark, sf001):
    for job in (basket.count_by_key, basket.key_amount_stats, basket.account_amount_totals,
                basket.dedup_basket_lines, basket.source_file_quality):
        plan = physical(job(spark, sf001))
        assert "partial_" in plan or "HashAggregate(keys=[" in plan.split("Exchange")[-1], job.__name__
        assert plan.count("Exchange hashpartitioning") == 1, job.__name__


def test_replication_scans_once(spark, sf001):
    plan = physical(rows.replicate(catalog.accounts(spark, sf001), 7, spread=1))
    assert plan.count("FileScan") == 1 and "Union" not in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = physical(basket.count_by_key(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan


def test_record_sums_add_up_to_product_sums(spark, sf001):
    lines = basket.basket_lines(spark, sf001)
    items = pk.items_of(F.col("line"))
    strict = lines.where((F.size(items) > 0) & F.forall(items, pk.item_is_valid))
    finite = strict.where(F.forall(items, lambda i: ~F.isnan(pk.amount_of(i)) & (F.abs(pk.amount_of(i)) < 1e308)))
    a = packed.record_amount_sum(finite).agg(F.sum("total")).first()[0]
    b = packed.sum_by_key(finite).agg(F.sum("total")).first()[0]
    assert math.isclose(a, b, rel_tol=1e-9)
    assert packed.item_count(strict).first()[0] == packed.items_parse(strict).count()


def jvm_split(text: str | None, sep: str) -> list[str]:
    """Plain-Python model of the JVM String.split on a literal separator."""
    if text is None:
        return []
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def jvm_reason(item: str) -> str | None:
    """Plain-Python model of the item rules for items without digits (never readable)."""
    if item == "":
        return "empty_item"
    return "missing_field" if len(jvm_split(item, ",")) < 3 else "bad_amount"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab|, ", max_size=12)), min_size=1, max_size=40))
def test_split_and_reasons_match_the_jvm_model(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["items"] for r in df.select("i", pk.items_of(F.col("line")).alias("items")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == jvm_split(line, "|"), line
    reasons = packed.explode_items(df.withColumnRenamed("i", "record_id")).select(
        "record_id", "pos", "item", pk.item_reason(F.col("item")).alias("reason")
    ).collect()
    assert len(reasons) == sum(len(jvm_split(line, "|")) for line in lines)
    for r in reasons:
        assert r["item"] == jvm_split(lines[r["record_id"]], "|")[r["pos"]]
        assert r["reason"] == jvm_reason(r["item"]), r["item"]
