"""Jobs over delivered packed purchase records (the ``basket_lines`` table).

Each function takes the session and the folder holding the tables
(``<tables_dir>/basket_lines.parquet``) and returns a DataFrame; jobs that save tables
take the target table names as keyword arguments and return the saved table read back.
Only the columns a job uses are read: Parquet column pruning keeps the scan narrow.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators import buying, levels, packed, profile, rows, sketches, statements, versions
from tablekit.plans.merge import merge_latest, read_merged
from tablekit.session import fresh_table_name
from tablekit.sources.clustering import files_by_lookup, save_clustered
from tablekit.sources.sinks import overwrite_table, write_partitioned
from tablekit.sources.tables import read_named, table_scan

BASKET_LINES = "basket_lines"


def basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered records: record_id, account_id, event_time, received_at,
    source_file, line."""
    return read_named(spark, tables_dir, BASKET_LINES)


# --- one row per record -----------------------------------------------------------------

def items_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's items as an array of raw texts (``product_ts_amount``)."""
    return packed.items_array(basket_lines(spark, tables_dir))


def items_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item: record_id, pos, item."""
    return packed.items_explode(basket_lines(spark, tables_dir))


def record_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered row: item and valid-item counts, valid total, first and last item."""
    return packed.record_item_stats(basket_lines(spark, tables_dir))


# --- whole-table counts -----------------------------------------------------------------

def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of delivered rows."""
    return profile.row_count(basket_lines(spark, tables_dir))


def item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of items over all delivered rows."""
    return packed.item_count(basket_lines(spark, tables_dir))


def item_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per validation outcome."""
    return packed.item_validation_summary(basket_lines(spark, tables_dir))


# --- per product ------------------------------------------------------------------------

def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products."""
    return packed.distinct_keys(basket_lines(spark, tables_dir))


def distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw item texts."""
    return packed.distinct_items(basket_lines(spark, tables_dir))


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items per product."""
    return packed.count_by_key(basket_lines(spark, tables_dir))


def key_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid-item count, total, least and greatest amount per product."""
    return packed.key_amount_stats(basket_lines(spark, tables_dir))


def top_products_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products with the greatest total of finite amounts."""
    return packed.top_products_by_amount(basket_lines(spark, tables_dir), 10)


def product_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid-item count and total per basket day and product."""
    return packed.product_daily_totals(basket_lines(spark, tables_dir))


def item_time_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: items whose time text is standard, 'T'-separated, or other."""
    return packed.item_time_formats(basket_lines(spark, tables_dir))


def hot_product_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per basket day: items, the most frequent product and its share of the items."""
    return packed.hot_product_share(basket_lines(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent products with their item counts."""
    return sketches.approx_top_products(basket_lines(spark, tables_dir), 10)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of finite valid amounts per product."""
    return sketches.approx_amount_quantiles(basket_lines(spark, tables_dir), (0.5, 0.95))


# --- per account ------------------------------------------------------------------------

def account_amount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, valid items and their total per buying account."""
    return packed.account_amount_totals(basket_lines(spark, tables_dir))


def account_totals_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account totals with the account master's name, region and status.

    The join runs after the totals are aggregated, so both sides hold one row per
    account and a heavy buyer cannot skew it; adaptive execution picks a broadcast when
    the measured size of a side allows. Accounts missing from the master (and the NULL
    account) keep NULL master columns.
    """
    totals = packed.account_amount_totals(basket_lines(spark, tables_dir))
    master = read_named(spark, tables_dir, "accounts").select("account_id", "account_name", "region_code", "status")
    return totals.join(master, "account_id", "left").select(
        "account_id", "account_name", "region_code", "status", "n_rows", "n_items", "total"
    )


def account_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that keep buying, by month of first purchase and months since."""
    return buying.cohort_retention(basket_lines(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that at least one in 200 baskets hold together."""
    return buying.bought_together(basket_lines(spark, tables_dir))


def product_demand_forecast(spark: SparkSession, tables_dir: str, start: date = date(2026, 6, 3)) -> DataFrame:
    """Expected items of every product on each of the 28 days from ``start``."""
    return buying.demand_forecast(basket_lines(spark, tables_dir), start)


def product_recommendations(spark: SparkSession, tables_dir: str, before: date = date(2026, 6, 3)) -> DataFrame:
    """Ten products for every account that it had not bought before ``before``."""
    return buying.recommend_products(basket_lines(spark, tables_dir), before)


def source_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, items and items per validation outcome."""
    return packed.source_file_quality(basket_lines(spark, tables_dir))


def approx_distinct_products_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products per buying account."""
    return sketches.approx_distinct_products_per_account(basket_lines(spark, tables_dir))


# --- deliveries and versions ------------------------------------------------------------

def dedup_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct delivered row once."""
    return rows.dedup_rows(basket_lines(spark, tables_dir))


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids delivered more than once, with distinct contents and arrival span."""
    return versions.duplicate_record_report(basket_lines(spark, tables_dir))


def record_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corrected record: versions, and items added, dropped, replaced and kept
    between its first and latest version."""
    return versions.record_corrections(basket_lines(spark, tables_dir))


def late_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: rows, and rows that came more than a day after their basket."""
    return packed.late_arrival_counts(basket_lines(spark, tables_dir))


def late_items_by_collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collector and arrival day: rows, late rows and the items they hold."""
    return packed.late_items_by_collector(basket_lines(spark, tables_dir))


def sample_basket_lines(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of about ``fraction`` of the delivered rows."""
    return rows.sample_rows(basket_lines(spark, tables_dir), fraction, seed)


def profile_basket_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the delivered rows themselves: ids, times, landing files, raw lines."""
    return profile.describe_columns(basket_lines(spark, tables_dir))


def profile_basket_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the valid items' product, ts and amount."""
    items = packed.valid_items(basket_lines(spark, tables_dir), [])
    return profile.describe_columns(items, ["product", "ts", "amount"])


# --- jobs that save tables --------------------------------------------------------------

def packed_array_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Save the records as a table with one array-of-items column; return it read back."""
    table = table or fresh_table_name("packed_item_arrays")
    arrays = packed.items_array(basket_lines(spark, tables_dir), id_col=None)
    overwrite_table(arrays, table)
    return table_scan(spark, table)


def items_by_day_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Save the valid items partitioned by basket day (``event_day``); return it read back."""
    table = table or fresh_table_name("basket_items_by_day")
    records = basket_lines(spark, tables_dir).withColumn("event_day", F.to_date("event_time"))
    items = packed.valid_items(records, ["record_id", "pos", "event_day"])
    write_partitioned(items.select("record_id", "pos", "product", "ts", "amount", "event_day"), table, ["event_day"])
    return table_scan(spark, table)


def split_items_by_validity(records: DataFrame, clean_table: str, quarantine_table: str) -> None:
    """Write every valid item to ``clean_table`` and every bad item, with its reason, to
    ``quarantine_table``; together they hold each item occurrence exactly once.

    The records are read once for each of the two writes, so nothing is kept in between.
    """
    items = packed.classified_items(records, ["record_id", "source_file", "pos"])
    clean = items.where(F.col("reason").isNull()).select("record_id", "pos", "product", "ts", "amount")
    bad = items.where(F.col("reason").isNotNull()).select("record_id", "source_file", "pos", "item", "reason")
    overwrite_table(clean, clean_table)
    overwrite_table(bad, quarantine_table)


def bad_item_quarantine(spark: SparkSession, tables_dir: str, clean_table: str | None = None,
                        quarantine_table: str | None = None) -> DataFrame:
    """Split items into a clean table and a quarantine; return the quarantine read back."""
    clean_table = clean_table or fresh_table_name("basket_items_clean")
    quarantine_table = quarantine_table or fresh_table_name("basket_items_quarantine")
    split_items_by_validity(basket_lines(spark, tables_dir), clean_table, quarantine_table)
    return table_scan(spark, quarantine_table)


def basket_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the delivered rows into ``table`` (a new one by default) keeping the latest
    version per record id, then merge them again, which must change nothing; return
    the table read back."""
    table = table or fresh_table_name("basket_latest")
    records = basket_lines(spark, tables_dir)
    merge_latest(spark, records, table)
    merge_latest(spark, records, table)
    return read_merged(spark, table)


# --- accounts and products over time ----------------------------------------------------

def running_account_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's purchases in order, with the total so far."""
    return statements.account_statements(basket_lines(spark, tables_dir))


def monthly_sales_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's sales as they were known at the end of every later month."""
    return statements.sales_revisions(basket_lines(spark, tables_dir))


def demand_change_points(spark: SparkSession, tables_dir: str, start: date = date(2026, 1, 1),
                         end: date = date(2026, 6, 30)) -> DataFrame:
    """The levels of every product's daily demand between two days."""
    return levels.demand_levels(basket_lines(spark, tables_dir), start, end)


def clustered_layout(spark: SparkSession, tables_dir: str, table: str | None = None, files: int = 64) -> DataFrame:
    """Save the delivered rows clustered by account and basket time, and count the files
    that a lookup of each account and each day reads."""
    table = table or fresh_table_name("basket_clustered")
    save_clustered(basket_lines(spark, tables_dir), table, "account_id", "event_time", files)
    return files_by_lookup(spark, table, {"account_id": "long", "event_time": "date"})
