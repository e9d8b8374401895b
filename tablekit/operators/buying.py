"""Operators on what accounts buy: retention, products bought together, demand forecasts
and recommendations.

All take delivered rows of packed records. Items without a product text are left out.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.packed import items_of, product_of
from tablekit.operators.rows import with_global_position
from tablekit.operators.versions import latest_versions
from tablekit.session import checkpoint_root


def products_of(line: Column) -> Column:
    """The product of every item of a packed record that has one, repeats included."""
    return F.filter(F.transform(items_of(line), product_of), lambda p: p != "")


def cohort_retention(records: DataFrame) -> DataFrame:
    """Per month of first purchase (``cohort_month``) and months since: accounts of the
    cohort with a row in that month, and their share of the cohort. Rows without an
    account or a basket time are left out.

    One aggregate per account holds its distinct months, so a busy account is reduced
    inside every task.
    """
    month = F.trunc("event_time", "month")
    accounts = (
        records.where("account_id is not null and event_time is not null")
        .groupBy("account_id")
        .agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
    )
    active = (
        accounts.select("cohort_month", F.explode("months").alias("month"))
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after"))
        .groupBy("cohort_month", "months_after")
        .agg(F.count("*").alias("n_active"))
    )
    # Every account is active in its first month. The window runs over one row per month.
    cohort = F.max(F.when(F.col("months_after") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("share", F.col("n_active") / cohort)


def bought_together(records: DataFrame, one_in: int = 200) -> DataFrame:
    """Ordered pairs of products that at least one in ``one_in`` baskets hold together:
    ``n_both``, ``confidence`` (of baskets with ``product``, the share that hold
    ``other``) and ``lift`` (confidence over the share of all baskets that hold it).

    A basket is the latest version of a record with any product. Both products of such a
    pair are as frequent themselves, so only frequent products are paired. There are at
    most ``one_in`` times the mean number of products in a basket of them, which bounds
    what is collected and broadcast.
    """
    latest = records.groupBy("record_id").agg(F.max(F.struct("received_at", "line"))["line"].alias("line"))
    checkpoint_root(records.sparkSession)
    baskets = latest.select(F.array_distinct(products_of(F.col("line"))).alias("products")).where("size(products) > 0").checkpoint()
    n = baskets.count()
    counts = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    frequent = counts.where(F.col("n") * one_in >= n).collect()
    known = F.broadcast(records.sparkSession.createDataFrame(frequent, counts.schema))
    both = (
        baskets.select("products", F.explode("products").alias("a"))
        .join(known.toDF("a", "n_a"), "a")
        .select("a", "n_a", F.explode(F.filter("products", lambda p: p > F.col("a"))).alias("b"))
        .join(known.toDF("b", "n_b"), "b")
        .groupBy("a", "n_a", "b", "n_b")
        .agg(F.count("*").alias("n_both"))
        .where(F.col("n_both") * one_in >= n)
    )
    orders = [
        F.struct(F.col(x).alias("product"), F.col(y).alias("other"), F.col(f"n_{x}").alias("n"), F.col(f"n_{y}").alias("n_other"))
        for x, y in ("ab", "ba")
    ]
    pairs = both.select("n_both", F.explode(F.array(*orders)).alias("pair")).select("n_both", "pair.*")
    confidence = F.col("n_both") / F.col("n")
    # The same whole numbers in both orders of a pair, and so the same lift.
    lift = F.col("n_both") * n / (F.col("n") * F.col("n_other"))
    return pairs.select("product", "other", "n_both", confidence.alias("confidence"), lift.alias("lift"))


def demand_forecast(records: DataFrame, start: date, days: int = 28, learn_days: int = 56) -> DataFrame:
    """The expected number of items of every product on each of ``days`` days from
    ``start``, for products with an item before it.

    It is the product's mean daily demand over the last ``learn_days`` days, times how
    much busier or quieter that day of the week is for all products together.
    """
    latest = latest_versions(records.select("record_id", "received_at", "line", "source_file", "account_id", "event_time"))
    sold = (
        latest.where(F.col("event_time") < F.lit(start).cast("timestamp"))
        .select(F.to_date("event_time").alias("day"), F.explode(products_of(F.col("line"))).alias("product"))
        .groupBy("product", "day")
        .agg(F.count("*").alias("n"))
    )
    recent = F.col("day") >= F.lit(start - timedelta(days=learn_days))
    level = sold.groupBy("product").agg((F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)) / learn_days).alias("level"))
    by_weekday = dict(sold.where(recent).groupBy(F.weekday("day")).agg(F.sum("n")).collect())
    total = sum(by_weekday.values())
    factors = F.array(*[F.lit(7 * by_weekday.get(d, 0) / total if total else 1.0) for d in range(7)])
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))).alias("day")
    return level.select("product", "level", ahead).select(
        "product", "day", (F.col("level") * F.get(factors, F.weekday("day"))).alias("forecast")
    )


def recommend_products(records: DataFrame, before: date, n: int = 10) -> DataFrame:
    """For every account with a product bought before ``before``, the ``n`` products that
    most accounts had bought by then and it had not, best first (ties to the least text).

    Products are numbered by popularity. An account that bought b products misses at
    least ``n`` of the first b + n numbers, so its own numbers are enough to find them.
    """
    bought = (
        records.where(F.col("account_id").isNotNull() & (F.col("event_time") < F.lit(before).cast("timestamp")))
        .select("account_id", F.explode(F.array_distinct(products_of(F.col("line")))).alias("product"))
        .distinct()
    )
    checkpoint_root(records.sparkSession)
    bought = bought.checkpoint()
    popular = bought.groupBy("product").agg(F.count("*").alias("buyers"))
    numbered = with_global_position(popular, [F.desc("buyers"), F.col("product")], "number").select("product", "number").checkpoint()
    own = bought.join(numbered, "product").groupBy("account_id").agg(F.collect_list("number").alias("own"))
    missing = F.slice(F.array_except(F.sequence(F.lit(1).cast("long"), F.size("own") + F.lit(n).cast("long")), "own"), 1, n)
    chosen = own.select("account_id", F.posexplode(missing).alias("place", "number"))
    return chosen.join(numbered, "number").select("account_id", (F.col("place") + 1).cast("int").alias("rank"), "product")
