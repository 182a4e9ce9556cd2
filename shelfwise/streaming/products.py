"""Product feeds applied to the Type 2 product dimension as their files arrive.

Each micro-batch adds its rows to the rows still pending; every feed day
older than the newest day seen is complete (files arrive in load order) and
is applied, in date order, to the last published snapshot.  The newest day
stays pending until a later day shows up, so a feed split across files or
across a restart is applied once, whole.  A batch's state (snapshot, pending
rows, applied-through day) is written under its batch id and published with
a pointer row, so a replayed batch recomputes from the previous state and a
re-delivered feed (dated on or before the applied day) changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise import schemas
from shelfwise.operators import dimensions as dims
from shelfwise.operators.cleansing import cleanse_categories
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.runner import run_available

KEY, TRACKED = dims.PRODUCT_KEY, dims.PRODUCT_TRACKED


class FeedState:
    """The published state of the streamed dimension inside a warehouse."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark = spark
        self.wh = warehouse

    def latest(self, before_batch: int | None = None):
        """(batch_id, applied_through) of the last published state, or None."""
        if not self.wh.exists("product_stream_state/published"):
            return None
        log = self.wh.read("product_stream_state/published")
        if before_batch is not None:
            log = log.where(F.col("batch_id") < before_batch)
        row = log.orderBy(F.col("batch_id").desc()).first()
        return None if row is None else (row["batch_id"], row["applied_through"])

    def dimension(self, batch_id: int) -> DataFrame:
        return self.wh.read(f"product_stream_state/batch={batch_id}/dimension", schemas.DIM_PRODUCT)

    def pending(self, batch_id: int) -> DataFrame:
        return self.wh.read(f"product_stream_state/batch={batch_id}/pending", schemas.STAGING_PRODUCTS)

    def publish(self, batch_id: int, dimension: DataFrame, pending: DataFrame, applied_through) -> None:
        base = f"product_stream_state/batch={batch_id}"
        dimension.write.mode("overwrite").parquet(self.wh.path(f"{base}/dimension"))
        pending.write.mode("overwrite").parquet(self.wh.path(f"{base}/pending"))
        pointer = self.spark.createDataFrame(
            [(batch_id, applied_through)], "batch_id long, applied_through date"
        )
        self.wh.append(pointer, "product_stream_state/published")


def _apply_batch(state: FeedState):
    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times below; keep it (memory, spilling to
        # disk) for the length of this call -- a lost block is recomputed.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _apply(state, batch, batch_id)
        finally:
            batch.unpersist()

    return apply


def _apply(state: FeedState, batch: DataFrame, batch_id: int) -> None:
    """Fold one micro-batch into the published state (see the module docstring)."""
    previous = state.latest(before_batch=batch_id)
    if previous is None:
        dimension, pending, applied = None, None, None
    else:
        prev_id, applied = previous
        dimension, pending = state.dimension(prev_id), state.pending(prev_id)
    rows = cleanse_categories(batch.select(*schemas.STAGING_PRODUCTS.fieldNames()))
    if pending is not None:
        rows = pending.unionByName(rows)
    day = F.to_date("load_date")
    if applied is not None:
        rows = rows.where(day > F.lit(applied))
    newest = rows.agg(F.max(day).alias("d")).first()["d"]
    if newest is None:
        if dimension is None:
            dimension = state.spark.createDataFrame([], schemas.DIM_PRODUCT)
        state.publish(batch_id, dimension, rows, applied)
        return
    complete = rows.where(day < F.lit(newest))
    still_pending = rows.where(day == F.lit(newest))
    if complete.isEmpty():
        next_dim = dimension if dimension is not None else state.spark.createDataFrame([], schemas.DIM_PRODUCT)
        next_applied = applied
    else:
        feeds = dims.reduce_feed(complete, KEY, TRACKED)
        next_dim = dims.apply_feeds(feeds, KEY, TRACKED, dim=dimension).select(*schemas.DIM_PRODUCT.fieldNames())
        next_applied = complete.agg(F.max(day)).first()[0]
    state.publish(batch_id, next_dim, still_pending, next_applied)


def start_product_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    warehouse: Warehouse,
    files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> StreamingQuery:
    """Apply arriving product feed files to the streamed product dimension."""
    reader = spark.readStream.schema(schemas.STAGING_PRODUCTS).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    staged = reader.parquet(landing_dir)
    state = FeedState(spark, warehouse)
    writer = (
        staged.writeStream.option("checkpointLocation", warehouse.path("_checkpoints/product_feed_stream"))
        .foreachBatch(_apply_batch(state))
    )
    return run_available(writer, max_batches)


def current_product_dimension(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The dimension as of every file consumed: the published snapshot plus the pending feed."""
    state = FeedState(spark, warehouse)
    latest = state.latest()
    if latest is None:
        return spark.createDataFrame([], schemas.DIM_PRODUCT)
    batch_id, applied = latest
    dimension, pending = state.dimension(batch_id), state.pending(batch_id)
    feeds = dims.reduce_feed(pending, KEY, TRACKED)
    return dims.apply_feeds(feeds, KEY, TRACKED, dim=dimension, applied_through=applied).select(
        *schemas.DIM_PRODUCT.fieldNames()
    )
