"""Operators on packed purchase records.

Input is any DataFrame with a record id column and a packed ``line`` column (see
:mod:`tablekit.functions.packed` for the format). Per-record results use higher-order
array functions on the record itself, so they need no shuffle. Per-key results explode
items and aggregate with partial (map-side) aggregation: a product or account holding a
large share of all items is combined inside each task before anything is shuffled, so a
hot key costs one small partial row per task, not a hot task.

"Strict" operators treat a malformed item as a broken input: they raise an error naming
the first bad item they meet. The lenient operators skip or classify bad items instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.packed import (
    amount_from_fields,
    amount_of,
    count_present,
    fields_of,
    fields_valid,
    item_outcome,
    items_of,
    nan_aware_min,
    product_of,
    reason_from_fields,
    require_fields_valid,
    require_valid,
    sum_present,
    valid_amounts,
)
from tablekit.operators.rows import first_n_with_position, with_global_position

ID = "record_id"
LINE = "line"


def items_array(records: DataFrame, out: str = "product_ts_amount", id_col: str | None = ID,
                line_col: str = LINE) -> DataFrame:
    """One row per record: ``id_col`` (when given) and the array of its raw items."""
    arr = items_of(F.col(line_col)).alias(out)
    return records.select(F.col(id_col), arr) if id_col else records.select(arr)


def explode_items(records: DataFrame, keep: list[str] | None = None, line_col: str = LINE) -> DataFrame:
    """One row per item: the ``keep`` columns, ``pos`` (0-based int) and ``item``."""
    keep = [ID] if keep is None else keep
    return records.select(*[F.col(c) for c in keep], F.posexplode(items_of(F.col(line_col))).alias("pos", "item"))


def items_explode(records: DataFrame) -> DataFrame:
    """One row per item of every record: ``record_id``, ``pos``, ``item``."""
    return explode_items(records)


def _itemized(records: DataFrame, keep: list[str]) -> DataFrame:
    """Exploded items with their fields split once (``__fields``)."""
    items = explode_items(records, [c for c in keep if c != "pos"])
    return items.withColumn("__fields", fields_of(F.col("item")))


def _parsed(items: DataFrame, keep: list[str]) -> DataFrame:
    item, fields = F.col("item"), F.col("__fields")
    return items.select(
        *[F.col(c) for c in keep],
        product_of(item).alias("product"),
        F.get(fields, 1).alias("ts"),
        amount_from_fields(fields).alias("amount"),
    )


def items_parse(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Strict parse: one row per item with ``product``, ``ts`` and ``amount``.

    Every item must have three fields and a readable amount; the query fails on the
    first that does not, naming it.
    """
    keep = [ID, "pos"] if keep is None else keep
    items = _itemized(records, keep)
    return _parsed(items.where(require_fields_valid(F.col("item"), F.col("__fields"))), keep)


def valid_items(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lenient parse: the valid items only, with ``product``, ``ts`` and ``amount``."""
    keep = [ID, "pos"] if keep is None else keep
    items = _itemized(records, keep)
    return _parsed(items.where(fields_valid(F.col("__fields"))), keep)


def classified_items(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every item with its ``reason`` (NULL when valid) and parsed fields."""
    keep = [ID, "pos"] if keep is None else keep
    item, fields = F.col("item"), F.col("__fields")
    return _itemized(records, keep).select(
        *[F.col(c) for c in keep],
        item,
        reason_from_fields(item, fields).alias("reason"),
        product_of(item).alias("product"),
        F.get(fields, 1).alias("ts"),
        amount_from_fields(fields).alias("amount"),
    )


def _strict_total(items: Column) -> Column:
    amounts = F.transform(items, lambda i: F.when(require_valid(i), amount_of(i)))
    return F.aggregate(amounts, F.lit(0.0), lambda acc, x: acc + x)


def record_amount_sum(records: DataFrame) -> DataFrame:
    """Strict: per record, the sum of its item amounts, left to right, with no shuffle."""
    return records.select(F.col(ID), _strict_total(items_of(F.col(LINE))).alias("total"))


def item_count(records: DataFrame) -> DataFrame:
    """One row: ``n``, the number of items over all records (sum of per-record sizes)."""
    return records.agg(F.coalesce(F.sum(F.size(items_of(F.col(LINE)))), F.lit(0)).cast("long").alias("n"))


def distinct_keys(records: DataFrame) -> DataFrame:
    """Each distinct product (first field of any item, byte for byte) once."""
    return explode_items(records, []).select(product_of(F.col("item")).alias("product")).distinct()


def distinct_items(records: DataFrame) -> DataFrame:
    """Each distinct raw item text once."""
    return explode_items(records, []).select("item").distinct()


def count_by_key(records: DataFrame) -> DataFrame:
    """Items per product (first field), valid or not."""
    return (
        explode_items(records, [])
        .groupBy(product_of(F.col("item")).alias("product"))
        .agg(F.count(F.lit(1)).alias("n_items"))
    )


def sum_by_key(records: DataFrame) -> DataFrame:
    """Strict: total amount per product."""
    return items_parse(records, []).groupBy("product").agg(F.sum("amount").alias("total"))


def min_by_key(records: DataFrame) -> DataFrame:
    """Strict: least amount per product; a NaN amount makes the result NaN."""
    return items_parse(records, []).groupBy("product").agg(nan_aware_min(F.col("amount")).alias("min_amount"))


def max_by_key(records: DataFrame) -> DataFrame:
    """Strict: greatest amount per product (NaN sorts above every number)."""
    return items_parse(records, []).groupBy("product").agg(F.max("amount").alias("max_amount"))


def key_amount_stats(records: DataFrame) -> DataFrame:
    """Over valid items, per product in one pass: count, total, least and greatest."""
    amount = F.col("amount")
    return (
        valid_items(records, [])
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.sum(amount).alias("total"),
            nan_aware_min(amount).alias("min_amount"),
            F.max(amount).alias("max_amount"),
        )
    )


def item_validation_summary(records: DataFrame) -> DataFrame:
    """Items per validation outcome: ``valid`` or the rejection reason."""
    return (
        explode_items(records, [])
        .groupBy(item_outcome(F.col("item")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("n_items"))
    )


def _sort_order() -> list[Column]:
    return [F.col("ts"), F.col(ID), F.col("pos"), F.col("item")]


def _sortable_items(records: DataFrame) -> DataFrame:
    """Items with their time text; every item's fields are split once."""
    items = explode_items(records, [ID]).select(ID, "pos", "item", fields_of(F.col("item")).alias("__fields"))
    fields = F.col("__fields")
    checked = items.where(require_fields_valid(F.col("item"), fields))
    return checked.select(ID, "pos", "item", F.get(fields, 1).alias("ts"))


def sort_items(records: DataFrame) -> DataFrame:
    """Strict: every item with its 1-based ``position`` in the global order of its time
    text (binary UTF-8 order, so 'a10' precedes 'a2'), then record id, pos and item."""
    ranked = with_global_position(_sortable_items(records), _sort_order())
    return ranked.select("position", ID, "pos", "item")


def sorted_items_first_n(records: DataFrame, n: int = 100) -> DataFrame:
    """Strict: the first ``n`` items of :func:`sort_items`'s order, with positions."""
    top = first_n_with_position(_sortable_items(records), _sort_order(), n)
    return top.select("position", ID, "pos", "item")


def _with_valid_amounts(records: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``__items`` and ``__amounts`` (amount per item, NULL when bad), so
    each item is parsed once; later projections read the two arrays."""
    items = items_of(F.col(LINE))
    return records.select(*keep, items.alias("__items")).select(
        *keep, "__items", valid_amounts(F.col("__items")).alias("__amounts")
    )


def record_item_stats(records: DataFrame) -> DataFrame:
    """Per record, no shuffle: item count, valid count, total of valid amounts (0 when
    none, NaN when one is NaN), first and last item text (NULL when there are none)."""
    parsed = _with_valid_amounts(records, [ID, "received_at"])
    items, amounts = F.col("__items"), F.col("__amounts")
    return parsed.select(
        F.col(ID),
        F.col("received_at"),
        F.size(items).cast("int").alias("n_items"),
        count_present(amounts).cast("int").alias("n_valid"),
        sum_present(amounts).alias("total"),
        F.get(items, 0).alias("first_item"),
        F.get(items, F.size(items) - 1).alias("last_item"),
    )


def account_amount_totals(records: DataFrame) -> DataFrame:
    """Per buying account (NULL is one group): rows, valid items and their amount total.

    Each record is reduced to (valid count, total) in place, then accounts are summed
    with map-side partial aggregation, so an account holding a large share of the rows
    is pre-summed inside every task.
    """
    amounts = F.col("__amounts")
    per_row = _with_valid_amounts(records, ["account_id"]).select(
        "account_id", count_present(amounts).alias("n_valid"), sum_present(amounts).alias("total")
    )
    return per_row.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("n_valid").cast("long").alias("n_items"),
        F.sum("total").alias("total"),
    )


def product_daily_totals(records: DataFrame) -> DataFrame:
    """Over valid items, per basket day (date of ``event_time``; NULL a group) and product."""
    items = valid_items(records.withColumn("day", F.to_date("event_time")), ["day"])
    return items.groupBy("day", "product").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("amount").alias("total")
    )


def top_products_by_amount(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the greatest total of finite valid amounts, ranked 1..n
    (ties by product, binary order)."""
    finite = valid_items(records, []).where(~F.isnan("amount") & (F.abs("amount") != float("inf")))
    totals = finite.groupBy("product").agg(F.sum("amount").alias("total"))
    order = [F.col("total").desc(), F.col("product").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product", "total")


def collector_of(source_file: Column) -> Column:
    """The collector named in a landing file path ``.../<collector>-<suffix>.txt``: the
    file name up to its last ``-`` ('' when the name has none)."""
    name = F.regexp_extract(source_file, r"([^/]*)$", 1)
    return F.regexp_extract(name, r"^(.*)-[^-]*$", 1)


def late_items_by_collector(records: DataFrame, late_after: str = "24 hours") -> DataFrame:
    """Per collector and arrival day: rows, rows that came more than ``late_after``
    after their basket, and the items those late rows hold."""
    late = F.col("event_time").isNotNull() & (
        F.col("event_time") < F.col("received_at") - F.expr(f"INTERVAL {late_after}")
    )
    per_row = records.select(
        collector_of(F.col("source_file")).alias("collector"),
        F.to_date("received_at").alias("day"),
        late.alias("__late"),
        F.size(items_of(F.col(LINE))).alias("__items"),
    )
    return per_row.groupBy("collector", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("__late"), 1)).alias("n_late"),
        F.coalesce(F.sum(F.when(F.col("__late"), F.col("__items"))), F.lit(0)).cast("long").alias("n_late_items"),
    )


def late_arrival_counts(records: DataFrame, late_after: str = "24 hours") -> DataFrame:
    """Per arrival day: rows, and rows whose basket time lies more than ``late_after``
    before their arrival (rows without a basket time are never late)."""
    late = F.col("event_time").isNotNull() & (
        F.col("event_time") < F.col("received_at") - F.expr(f"INTERVAL {late_after}")
    )
    return records.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late, 1)).alias("n_late")
    )


def source_file_quality(records: DataFrame) -> DataFrame:
    """Per landing file: rows, items, and items per validation outcome.

    Each row is reduced to its counts in place (no explode), then files are summed with
    map-side partial aggregation, so a file or collector holding a large share of the
    rows is pre-summed inside every task.
    """
    outcomes = F.col("__outcomes")

    def count_of(outcome: str) -> Column:
        return F.size(F.filter(outcomes, lambda o: o == F.lit(outcome)))

    # Each item is judged once; the counts read the outcomes.
    judged = records.select("source_file", F.transform(items_of(F.col(LINE)), item_outcome).alias("__outcomes"))
    per_row = judged.select(
        "source_file",
        F.size(outcomes).alias("n_items"),
        *[count_of(o).alias(f"n_{o}") for o in ("valid", "empty_item", "missing_field", "bad_amount")],
    )
    return per_row.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(c).cast("long").alias(c) for c in ("n_items", "n_valid", "n_empty_item", "n_missing_field",
                                                    "n_bad_amount")],
    )


def hot_product_share(records: DataFrame) -> DataFrame:
    """Per basket day (date of ``event_time``; NULL a group): all items, the most frequent
    product (ties to the least product text) and its share of the day's items.

    Items are counted per (day, product), then summed per day together with the best
    (count, product) pair; both aggregate inside every task first.
    """
    counts = (
        explode_items(records.withColumn("day", F.to_date("event_time")), ["day"])
        .groupBy("day", product_of(F.col("item")).alias("product"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = F.min(F.struct((-F.col("n")).alias("minus_n"), "product"))
    return counts.groupBy("day").agg(F.sum("n").cast("long").alias("n_items"), top.alias("top")).select(
        "day",
        "n_items",
        F.col("top.product").alias("top_product"),
        (-F.col("top.minus_n")).alias("top_items"),
        (-F.col("top.minus_n") / F.col("n_items")).alias("top_share"),
    )


# Shapes of an item's time text: the standard form, the same with a 'T' separator.
STANDARD_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
T_SEPARATED_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def item_time_formats(records: DataFrame) -> DataFrame:
    """Per product, over items that have a time field: how many times are in the
    standard ``yyyy-MM-dd HH:mm:ss`` form, how many use a ``T`` separator, and how many
    are anything else (opaque tokens). Partial aggregation per product."""
    items = _itemized(records, [])
    ts = F.get(F.col("__fields"), 1)
    shaped = items.where(ts.isNotNull()).select(
        product_of(F.col("item")).alias("product"),
        ts.rlike(STANDARD_TIME).alias("__standard"),
        ts.rlike(T_SEPARATED_TIME).alias("__t"),
    )
    return shaped.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(F.col("__standard"), 1)).alias("n_standard"),
        F.count(F.when(F.col("__t"), 1)).alias("n_t_separated"),
        F.count(F.when(~F.col("__standard") & ~F.col("__t"), 1)).alias("n_other"),
    )
