"""Streaming sales loads: the fact append, invalid-value counts and hourly revenue.

Aggregating streams keep their running totals in Spark's state store and
emit only the groups a micro-batch changed (update mode).  Each micro-batch's
updates are written under its batch id, replacing any earlier attempt of the
same batch, so the update log is idempotent; the current table is the latest
update of each group.  :func:`compact_updates` folds the log so far into a
published snapshot, after which reads only touch newer batches.  No
watermark is set: every row counts however late it arrives, and the state is
bounded by the number of groups (stores x hours, load days), not by the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise import schemas
from shelfwise.functions.numeric import line_amount
from shelfwise.operators import facts
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.runner import run_available


def read_staged_sales(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Staged sale files as a stream, read with the declared schema, oldest files first."""
    reader = spark.readStream.schema(schemas.STAGING_SALES).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def start_sales_load(
    spark: SparkSession,
    landing_dir: str,
    products: DataFrame,
    warehouse: Warehouse,
    files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> StreamingQuery:
    """Append known-product staged sales to the sales fact folder as files arrive.

    A stream-static semi join keeps rows whose product is known; the Parquet
    sink's commit log plus the checkpoint give exactly-once output across
    restarts.  Runs until all available files are processed (or
    ``max_batches`` micro-batches, to simulate a stop).
    """
    staged = read_staged_sales(spark, landing_dir, files_per_trigger)
    rows = facts.load_sales(staged, products)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", warehouse.path("fact_sales_stream"))
        .option("checkpointLocation", warehouse.path("_checkpoints/fact_sales_stream"))
        .outputMode("append")
    )
    return run_available(writer, max_batches)


def read_streamed_sales(warehouse: Warehouse) -> DataFrame:
    """The sales fact written by the stream (only committed files are read)."""
    return warehouse.read("fact_sales_stream", schemas.FACT_SALES)


def _write_updates(table: str, warehouse: Warehouse):
    def write(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), table, ["batch_id"])

    return write


def latest_updates(log: DataFrame, keys: list[str]) -> DataFrame:
    """The current table of an update log: each group's row from its latest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def current_updates(warehouse: Warehouse, table: str, keys: list[str]) -> DataFrame:
    """The current table of an update log, starting from its last compaction if any.

    A compaction covers every batch up to some id; only newer batches are
    read from the log (a pruned partition filter), so reads stay bounded as
    the stream runs.
    """
    log = warehouse.read(table)
    compacted = warehouse.current_snapshot(f"{table}_compacted")
    if compacted is None:
        return latest_updates(log, keys)
    covered = compacted.agg(F.max("covers_batch")).first()[0]
    if covered is None:
        return latest_updates(log, keys)
    newer = log.where(F.col("batch_id") > covered)
    base = compacted.drop("covers_batch").withColumn("batch_id", F.lit(covered).cast(log.schema["batch_id"].dataType))
    return latest_updates(base.unionByName(newer), keys)


def compact_updates(warehouse: Warehouse, table: str, keys: list[str]) -> None:
    """Publish the current table of an update log as a snapshot covering every batch so far."""
    log = warehouse.read(table)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return
    current = current_updates(warehouse, table, keys).withColumn("covers_batch", F.lit(upto))
    warehouse.publish_snapshot(current, f"{table}_compacted")


def start_invalid_value_counts(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> StreamingQuery:
    """Running count of staged and invalid (quantity or price <= 0) rows per load day."""
    staged = read_staged_sales(spark, landing_dir, files_per_trigger)
    invalid = (F.col("quantity") <= 0) | (F.col("price") <= 0)
    counts = staged.groupBy(F.to_date("load_date").alias("load_day")).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.sum(F.when(invalid, 1).otherwise(0)).cast("bigint").alias("invalid_rows"),
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path("_checkpoints/invalid_value_counts"))
        .foreachBatch(_write_updates("invalid_value_counts", warehouse))
    )
    return run_available(writer, max_batches)


def read_invalid_value_counts(warehouse: Warehouse) -> DataFrame:
    current = current_updates(warehouse, "invalid_value_counts", ["load_day"])
    return current.select(
        "load_day", F.col("staged_rows").cast("bigint").alias("staged_rows"), "invalid_rows",
        F.when(F.col("invalid_rows") > 0, "Failed").otherwise("Success").alias("status"),
    )


def start_hourly_store_revenue(
    spark: SparkSession,
    landing_dir: str,
    products: DataFrame,
    warehouse: Warehouse,
    files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> StreamingQuery:
    """Running revenue, units and lines per store and sale hour, late rows included."""
    staged = facts.known_products(read_staged_sales(spark, landing_dir, files_per_trigger), products)
    # Store hours have no time zone, so nothing may pass through the session's.
    hour = F.expr("sale_date - make_dt_interval(0, 0, minute(sale_date), extract(SECOND FROM sale_date))")
    totals = staged.groupBy("store_id", hour.alias("hour_start")).agg(
        F.sum(line_amount()).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path("_checkpoints/hourly_store_revenue"))
        .foreachBatch(_write_updates("hourly_store_revenue", warehouse))
    )
    return run_available(writer, max_batches)


def read_hourly_store_revenue(warehouse: Warehouse) -> DataFrame:
    current = current_updates(warehouse, "hourly_store_revenue", ["store_id", "hour_start"])
    return current.select(
        "store_id",
        F.col("hour_start").cast("timestamp_ntz").alias("hour_start"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        F.col("units").cast("bigint").alias("units"),
        F.col("lines").cast("bigint").alias("lines"),
    )
