"""Sales held in the stream until their product is known, however long that takes.

Each micro-batch brings new sales and new product records.  It writes three
tables under its batch id: products seen for the first time, sales that still
lack theirs, and fact rows.  The fact gets the batch's sales of known products
and every held sale of a product that this batch is the first to bring; as a
product is new only once, a held sale is released only once and nothing has to
be taken off a list.  A batch that is run again writes the same rows again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise import schemas
from shelfwise.operators import facts
from shelfwise.sources.warehouse import Warehouse
from shelfwise.streaming.runner import run_available
from shelfwise.streaming.sales import read_staged_sales

KNOWN, HELD, FACT = "waiting/known_products", "waiting/held_sales", "waiting/fact_sales"


def _earlier(wh: Warehouse, table: str, schema: str, batch_id: int) -> DataFrame:
    """What batches before this one wrote."""
    if not wh.exists(table):
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.schema(f"{schema}, batch_id long").parquet(wh.path(table)).where(
        F.col("batch_id") < batch_id).drop("batch_id")


def _apply(wh: Warehouse, batch: DataFrame, batch_id: int) -> None:
    staged = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.STAGING_SALES)
    known = _earlier(wh, KNOWN, "product_id long, first_load timestamp_ntz", batch_id)
    arrived = batch.where("sale IS NULL AND product.product_id IS NOT NULL").groupBy("product.product_id").agg(
        F.min("product.load_date").alias("first_load"))
    wh.replace_partition(arrived.join(known, "product_id", "left_anti"), KNOWN, "batch_id", str(batch_id))
    arrived = _earlier(wh, KNOWN, "product_id long, first_load timestamp_ntz", batch_id + 1).join(known, "product_id", "left_anti")

    sales = batch.where("sale IS NOT NULL").select("sale.*")
    known = known.unionByName(arrived)
    held = _earlier(wh, HELD, staged, batch_id)
    wh.replace_partition(sales.join(known, "product_id", "left_anti").select(*held.columns), HELD, "batch_id", str(batch_id))
    entering = sales.join(known, "product_id").unionByName(held.join(arrived, "product_id"))
    entering = entering.withColumns({
        "waited": F.col("first_load") > F.col("load_date"), "entered_at": F.greatest("first_load", "load_date")})
    wh.replace_partition(facts.conform_sales(entering, keep=["waited", "entered_at"]), FACT, "batch_id", str(batch_id))


def start_waiting_sales_load(
    spark: SparkSession,
    sales_dir: str,
    products_dir: str,
    warehouse: Warehouse,
    files_per_trigger: int | None = None,
    max_batches: int | None = None,
) -> StreamingQuery:
    """Load arriving sales, each once its product has a record; sales without a product id are held for good."""
    sales = read_staged_sales(spark, sales_dir, files_per_trigger)
    reader = spark.readStream.schema(schemas.STAGING_PRODUCTS).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    record = F.struct("product_id", "load_date")
    both = sales.select(F.struct(*sales.columns).alias("sale")).unionByName(
        reader.parquet(products_dir).select(record.alias("product")), allowMissingColumns=True)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)  # read several times within this call
        try:
            _apply(warehouse, batch, batch_id)
        finally:
            batch.unpersist()

    writer = both.writeStream.option("checkpointLocation", warehouse.path("_checkpoints/waiting_sales")).foreachBatch(apply)
    return run_available(writer, max_batches)


def read_waiting_sales_fact(warehouse: Warehouse) -> DataFrame:
    """The fact rows so far, with whether a sale ``waited`` for its product and when it ``entered_at``."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.FACT_SALES)
    return _earlier(warehouse, FACT, f"{columns}, waited boolean, entered_at timestamp_ntz", 2**62)
