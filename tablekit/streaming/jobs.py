"""Structured Streaming versions of the packed-record jobs.

Every job takes a streaming DataFrame of delivered rows (see :func:`basket_stream`), the
target table name(s) and a checkpoint folder, and returns the started query. Progress
(which files were read) and running state (aggregates, rows already seen) live in the
checkpoint folder, so a job stopped anywhere resumes where it left off; the sinks of
:mod:`tablekit.streaming.sinks` make a replayed micro-batch harmless. Use a folder on
shared storage (see :func:`tablekit.session.shared_dir`).

``available_now=True`` processes everything available in micro-batches and stops (the
batch-like way to run on a schedule); otherwise the query keeps running and triggers
every ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tablekit.functions.packed import count_present, items_of, sum_present, valid_amounts
from tablekit.operators.packed import classified_items, source_file_quality, valid_items
from tablekit.operators.versions import latest_versions
from tablekit.plans.merge import merge_latest
from tablekit.streaming.corrections import total_changes
from tablekit.streaming.sinks import append_batch, append_new_rows, merge_batch, stored_before

BASKET_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("account_id", LongType()),
        StructField("event_time", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("line", StringType()),
    ]
)


def basket_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  fmt: str = "parquet", schema: StructType = BASKET_SCHEMA) -> DataFrame:
    """Delivered rows as a stream of files under ``path`` (a folder or glob), with a
    declared schema; ``max_files_per_trigger`` bounds each micro-batch."""
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def _start(stream: DataFrame, checkpoint: str, process, output_mode: str = "append",
           available_now: bool = True, interval: str = "1 minute", name: str | None = None) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def ingest(stream: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append every delivered row to ``table``, each occurrence exactly once."""
    return _start(stream, checkpoint, lambda batch, i: append_batch(batch, i, table), **trigger)


def dedup_lines(stream: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append each distinct delivered row once (all columns equal, NULLs equal), however
    late it or its copies come.

    A copy has its original's arrival time, so ``table`` is laid out by arrival day and a
    micro-batch is compared with the stored rows of its own days only. That needs no
    running state and no watermark.
    """
    return _start(stream, checkpoint, lambda batch, i: append_new_rows(batch, i, table, "received_at"), **trigger)


def split_items(stream: DataFrame, clean_table: str, quarantine_table: str, checkpoint: str,
                **trigger) -> StreamingQuery:
    """Append valid items to ``clean_table`` and bad items, with their reason, to
    ``quarantine_table``; each item occurrence lands exactly once in one of them."""

    def process(batch: DataFrame, batch_id: int) -> None:
        items = classified_items(batch, ["record_id", "source_file", "pos"])
        clean = items.where(F.col("reason").isNull()).select("record_id", "pos", "product", "ts", "amount")
        bad = items.where(F.col("reason").isNotNull()).select("record_id", "source_file", "pos", "item", "reason")
        append_batch(clean, batch_id, clean_table)
        append_batch(bad, batch_id, quarantine_table)

    return _start(stream, checkpoint, process, **trigger)


def upsert_latest(stream: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Merge each micro-batch into ``table``, keeping the latest version per record id;
    an older version arriving later never replaces a newer one."""
    return _start(stream, checkpoint, lambda batch, i: merge_latest(batch.sparkSession, batch, table), **trigger)


def key_totals(stream: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Running count and amount total of valid items per product, kept in ``table``."""
    totals = (
        valid_items(stream, [])
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("n_items"), F.sum("amount").alias("total"))
    )
    return _start(totals, checkpoint, lambda batch, i: merge_batch(batch, i, table, "product"),
                  output_mode="update", **trigger)


def account_totals(stream: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep totals per account current while corrections replace earlier versions of a
    record; read them with :func:`tablekit.streaming.corrections.current_totals`.

    Each micro-batch appends to ``table`` how it changes the totals, and its records to
    ``<table>_versions``, from which later batches learn what they replace.
    """
    versions = f"{table}_versions"

    def process(batch: DataFrame, batch_id: int) -> None:
        append_batch(total_changes(batch, stored_before(batch, batch_id, versions)), batch_id, table)
        append_batch(latest_versions(batch), batch_id, versions)

    return _start(stream, checkpoint, process, **trigger)


def hourly_amounts(stream: DataFrame, table: str, checkpoint: str, watermark: str | None = None,
                   **trigger) -> StreamingQuery:
    """Per clock hour of basket time: rows, valid items and their amount total, kept in
    ``table`` and updated as rows arrive.

    Without ``watermark`` a late row still updates its hour, at the cost of keeping
    every hour's state. With ``watermark`` (such as ``"2 hours"``) rows whose basket
    time lies further behind the newest seen are dropped and older hours' state is
    released, which bounds the state.
    """
    rows = stream.where(F.col("event_time").isNotNull())
    if watermark:
        rows = rows.withWatermark("event_time", watermark)
    amounts = rows.select("event_time", valid_amounts(items_of(F.col("line"))).alias("__amounts"))
    per_row = amounts.select(
        "event_time",
        count_present(F.col("__amounts")).alias("n_valid"),
        sum_present(F.col("__amounts")).alias("total"),
    )
    hourly = per_row.groupBy(F.window("event_time", "1 hour").alias("window")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("n_valid").cast("long").alias("n_items"),
        F.sum("total").alias("total"),
    ).select(F.col("window.start").alias("window_start"), "n_rows", "n_items", "total")
    return _start(hourly, checkpoint, lambda batch, i: merge_batch(batch, i, table, "window_start"),
                  output_mode="update", **trigger)


def file_quality(stream: DataFrame, table: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Per landing file, rows, items and items per validation outcome, kept current in
    ``table`` as rows arrive (one state row per landing file)."""
    report = source_file_quality(stream)
    return _start(report, checkpoint, lambda batch, i: merge_batch(batch, i, table, "source_file"),
                  output_mode="update", **trigger)
