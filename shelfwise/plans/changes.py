"""Change capture jobs: write the sales change feed and read it back by batch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import date_key
from shelfwise.operators import changes
from shelfwise.plans import params
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse


def capture_batches(
    spark: SparkSession, source_dir: str, cutoffs: list[datetime], warehouse: Warehouse
) -> None:
    """Append one change batch per consecutive pair of cutoffs (batch ids from 1)."""
    s = Sources(spark, source_dir)
    for batch_id, (before, after) in enumerate(zip(cutoffs, cutoffs[1:]), start=1):
        feed = changes.sales_changes(s.staging_sales, s.staging_products, before, after, batch_id)
        warehouse.replace_partitions(feed, "sales_changes", ["batch_id"])


def _write_batches(s: Sources, wh: Warehouse, period: Column) -> DataFrame:
    """The change table with a batch for each ``period`` of load time, numbered yyyymmdd, in folders by month."""
    pairs = changes.period_pairs(s.staging_sales, s.staging_products, period)
    feed = changes.capture_changes(pairs, date_key(F.col("period")))
    month = F.make_date(F.expr("div(batch_id, 10000)").cast("int"), (F.expr("div(batch_id, 100)") % 100).cast("int"), F.lit(1))
    wh.replace_partitions(feed.withColumn("month", month), "sales_changes", ["month"])
    return wh.read("sales_changes")


def change_table_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily change batches of the sales fact as one net change per transaction and month."""
    wh = Warehouse.fresh(spark, "change_table_compaction")
    feed = _write_batches(Sources(spark, source_dir), wh, F.to_date("load_date"))
    wh.replace_partitions(changes.net_changes(feed, "month"), "sales_net_changes", ["month"])
    return wh.read("sales_net_changes").select("month", "transaction_id", "operation", *changes.VALUE_COLUMNS, "batches")


def sales_copy_from_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A second copy of the sales fact, brought up to date from monthly change batches alone.

    A copy that takes in several batches at once needs only the last row of
    each transaction; when it was last inserted comes from the same pass.
    """
    wh = Warehouse.fresh(spark, "sales_copy_from_changes")
    feed = _write_batches(Sources(spark, source_dir), wh, F.trunc("load_date", "month").cast("date"))
    last = F.max(F.struct("batch_id", (F.col("operation") != "update_before").alias("after"), "operation", "month",
                          *changes.VALUE_COLUMNS)).alias("last")
    inserted = F.max(F.when(F.col("operation") == "insert", F.col("month"))).alias("inserted_month")
    copy = feed.groupBy("transaction_id").agg(last, inserted).where("last.operation <> 'delete'").select(
        "transaction_id", *[f"last.{c}" for c in changes.VALUE_COLUMNS], "inserted_month", F.col("last.month").alias("changed_month"))
    wh.publish_snapshot(copy, "sales_copy")
    return wh.current_snapshot("sales_copy")


def sales_change_capture(
    spark: SparkSession, source_dir: str, cutoffs: list[datetime] = params.CHANGE_CUTOFFS[:2]
) -> DataFrame:
    """Compare two snapshots of the sales fact and append the change rows under batch 1."""
    wh = Warehouse.fresh(spark, "sales_change_capture")
    capture_batches(spark, source_dir, cutoffs, wh)
    return changes.read_changes(wh.read("sales_changes"))


def read_change_feed(
    spark: SparkSession,
    source_dir: str,
    from_batch: int | None = 2,
    to_batch: int | None = None,
    cutoffs: list[datetime] = params.CHANGE_CUTOFFS,
) -> DataFrame:
    """Read the accumulated change table for a batch range; only those batches' files are read."""
    wh = Warehouse.fresh(spark, "read_change_feed")
    capture_batches(spark, source_dir, cutoffs, wh)
    return changes.read_changes(wh.read("sales_changes"), from_batch, to_batch)
