"""Days on which the demand for a product moved to a new level."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.buying import products_of
from tablekit.operators.versions import BASKET_VERSION_ORDER, latest_versions


def best_levels(demand: np.ndarray, least: int) -> list[list[int]]:
    """For each row of ``demand`` (series by days) the first days of the levels of its
    cheapest division into levels of at least ``least`` days.

    A level costs the squared distances from its mean, plus 3 ln(days) times half the mean
    squared difference of neighbouring days. Going back from the last day, the cheapest
    division of the days from each one on follows from those of later ones. Among equal
    costs (but for rounding) fewer levels win, then an earlier change.
    """
    n, days = demand.shape
    sums = np.concatenate([np.zeros((n, 1)), np.cumsum(demand, 1, float)], 1)
    squares = np.concatenate([np.zeros((n, 1)), np.cumsum(demand.astype(float) ** 2, 1)], 1)
    penalty = 3 * math.log(days) * (np.diff(demand, axis=1).astype(float) ** 2).mean(1) / 2 if days > 1 else np.zeros(n)
    cost, levels = np.full((n, days + 1), np.inf), np.zeros((n, days + 1), int)
    change = np.full((n, days + 1), days)
    cost[:, days] = 0
    for i in range(days - min(least, days), -1, -1):
        ends = np.arange(min(i + least, days), days + 1)
        within = squares[:, ends] - squares[:, [i]] - (sums[:, ends] - sums[:, [i]]) ** 2 / (ends - i)
        total = within + penalty[:, None] + cost[:, ends]
        equal = total <= total.min(1, keepdims=True) + 1e-9 * (1 + squares[:, [days]])
        first = np.where(equal, levels[:, ends] * (days + 1) + ends, np.iinfo(np.int64).max).argmin(1)
        rows = np.arange(n)
        cost[:, i], levels[:, i], change[:, i] = total[rows, first], levels[rows, ends[first]] + 1, ends[first]
    found = []
    for row in change:
        starts = [0]
        while row[starts[-1]] < days:
            starts.append(int(row[starts[-1]]))
        found.append(starts)
    return found


def demand_levels(records: DataFrame, start: date, end: date, least: int = 7) -> DataFrame:
    """The levels of every product's daily demand from ``start`` to ``end``: product,
    first_day, last_day and mean_demand. Demand is the number of records (their latest
    version) of the day that hold the product.

    Counts by product and day are combined in every task first, so a product in a third of
    all records is as light as any other: a series of one number a day.
    """
    days = (end - start).days + 1
    latest = latest_versions(records.select("record_id", *BASKET_VERSION_ORDER))
    day = F.datediff(F.to_date("event_time"), F.lit(start))
    sold = latest.select(day.alias("day"), F.explode(F.array_distinct(products_of(F.col("line")))).alias("product"))
    counts = sold.where(F.col("day").between(0, days - 1)).groupBy("product", "day").agg(F.count("*").alias("n"))
    series = counts.groupBy("product").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("n"))
    every = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda d: F.coalesce(F.try_element_at("n", d), F.lit(0)))

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                demand = np.stack(batch["demand"])
                rows = [
                    (product, start + timedelta(a), start + timedelta(b - 1), float(own[a:b].mean()))
                    for product, own, starts in zip(batch["product"], demand, best_levels(demand, least))
                    for a, b in zip(starts, [*starts[1:], days])
                ]
                yield pd.DataFrame(rows, columns=["product", "first_day", "last_day", "mean_demand"])

    return series.select("product", every.alias("demand")).mapInPandas(divide, "product string, first_day date, last_day date, mean_demand double")
