"""The warehouse's history, night by night, in one set of standing tables.

A night is a calendar date on which rows were staged.  One run takes in one or
more nights on top of what earlier runs left, so a warehouse that is behind
catches up in a few runs, with the same rows as night after night.

* Sales and stock counts of a product without a record are held back and enter
  on the night that brings the record.  Held rows are written once and read
  again only by runs that bring new products.
* All tables are written run by run (:mod:`shelfwise.sources.runs`): nights that
  are done are never taken in again, and a run that failed starts over without
  lost or doubled rows.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, time, timedelta
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import dates as D
from shelfwise.operators import audit, cleansing, dimensions as dims, facts
from shelfwise.operators.joins import bounded_broadcast
from shelfwise.plans import params
from shelfwise.sources.runs import Runs, run_key
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse

REPORT = (
    "run_date date, staged_sales long, new_sales long, fact_sales long, held_sales long, new_stock_counts long, "
    "new_product_versions long, new_supplier_versions long"
)


def night() -> Column:
    return F.to_date("load_date").alias("night")


def warehouse_history_replay(spark: SparkSession, source_dir: str, nights_per_run: int = params.NIGHTS_PER_RUN) -> DataFrame:
    """Everything staged, taken in night by night from an empty warehouse: what each night added."""
    return catch_up(spark, source_dir, Warehouse.fresh(spark, "warehouse_history_replay"), nights_per_run)


def catch_up(
    spark: SparkSession, source_dir: str, warehouse: Warehouse, nights_per_run: int = params.NIGHTS_PER_RUN, until: date | None = None
) -> DataFrame:
    """Take in all nights up to ``until`` that ``warehouse`` lacks; one row for each night it then holds."""
    s = Sources(spark, source_dir)
    staged = [s.staging_sales, s.staging_products, s.staging_suppliers, s.staging_inventory]
    days = reduce(DataFrame.union, [rows.select(night()).distinct() for rows in staged]).distinct()
    done = Runs(warehouse).finished().agg(F.max("as_of")).first()[0] or datetime.min
    missing = sorted(n for (n,) in days.collect()  # bounded by the calendar
                     if n and n > done.date() and (until is None or n <= until))
    for start in range(0, len(missing), nights_per_run):
        take_in(s, warehouse, missing[start : start + nights_per_run])
    if not Runs(warehouse).names():
        return spark.createDataFrame([], REPORT)
    return Runs(warehouse).read("nights").drop("run")


def take_in(s: Sources, wh: Warehouse, nights: list[date]) -> None:
    """One run over ``nights``, which follow those that the warehouse holds."""
    earlier, as_of = Runs(wh), datetime.combine(nights[-1], time())
    runs = Runs(wh, current=run_key(as_of))
    this_run = F.col("run").cast("string") == runs.current

    def of_run(rows: DataFrame) -> DataFrame:
        return rows.where((F.col("load_date") >= D.date_literal(nights[0])) & (F.col("load_date") < D.date_literal(nights[-1] + timedelta(days=1))))

    def refreshed(rows: DataFrame, name: str, key: str, tracked: list[str]) -> Counter:
        """Work a run's feeds into the dimension; the number of new versions of each night."""
        runs.add(of_run(rows), f"{name}_feeds")
        feeds = runs.read(f"{name}_feeds")
        touched = feeds.where(this_run)
        if touched.isEmpty():
            return Counter()
        before = wh.current_snapshot(f"dim_{name}", notes=earlier.names())
        wh.publish_snapshot(dims.refreshed_members(before, feeds.drop("run"), touched.drop("run"), key, tracked), f"dim_{name}", note=runs.current)
        return Counter(dict(wh.current_snapshot(f"dim_{name}", notes=[runs.current]).groupBy("effective_date").count().collect()))

    products = refreshed(cleansing.cleanse_categories(s.staging_products), "product", dims.PRODUCT_KEY, dims.PRODUCT_TRACKED)
    suppliers = refreshed(s.staging_suppliers, "supplier", dims.SUPPLIER_KEY, dims.SUPPLIER_TRACKED)
    known = runs.read("product_feeds").where("product_id IS NOT NULL").groupBy("product_id").agg(F.min(night()).alias("known_on"))

    def entering(rows: DataFrame, name: str) -> DataFrame:
        """The run's rows and those held back until now, with the night they enter; rows still to be held back are written."""
        rows = of_run(rows).withColumn("night", night())
        if earlier.names() and products:
            arrived = known.where(F.col("known_on") >= D.date_literal(nights[0]))
            rows = rows.unionByName(earlier.read(f"held_{name}").drop("run").join(arrived, "product_id", "left_semi"))
        rows = rows.join(known, "product_id", "left")
        runs.add(rows.where("known_on IS NULL AND product_id IS NOT NULL").drop("known_on"), f"held_{name}")
        return rows.withColumn("entered", F.when(F.col("known_on").isNotNull(), F.greatest("night", "known_on"))).drop("known_on")

    sales = entering(s.staging_sales, "sales")
    first = sales.where("entered IS NOT NULL").groupBy("transaction_id").agg(F.min(F.struct("entered", *facts.LATEST)).alias("sale"))
    first = first.select("transaction_id", "sale.*")
    if earlier.names():
        # Of all earlier sales, only the ids that come again cross a shuffle.
        again = earlier.read("fact_sales").select("transaction_id").join(
            bounded_broadcast(first.select("transaction_id"), facts.WINDOW_ID_LIMIT), "transaction_id", "left_semi")
        first = first.join(again, "transaction_id", "left_anti")
    runs.add(facts.conform_sales(first, keep=["entered"]), "fact_sales")

    counts = entering(s.staging_inventory, "counts").where("entered IS NOT NULL")
    runs.add(counts.select("inventory_id", "product_id", "store_id", F.to_date("inventory_date").alias("date"),
                           F.col("quantity").alias("quantity_on_hand"), "entered"), "fact_inventory")

    def by_night(table: str) -> Counter:
        return Counter(dict(wh.read(table).where(this_run).groupBy("entered").count().collect()))

    new_sales, new_counts, staged, released = by_night("fact_sales"), by_night("fact_inventory"), Counter(), Counter()
    for taken_in, entered, rows in sales.groupBy("night", "entered").count().collect():  # bounded by the calendar
        released[entered] += rows
        if taken_in >= nights[0]:
            staged[taken_in] += rows
    loaded, held = 0, 0
    if earlier.names():
        last = earlier.read("nights").orderBy(F.desc("run_date")).first()
        loaded, held = last.fact_sales, last.held_sales
    in_fact = list(accumulate((new_sales[n] for n in nights), initial=loaded))[1:]
    held_back = list(accumulate((staged[n] - released[n] for n in nights), initial=held))[1:]
    spark = wh.spark
    runs.add(spark.createDataFrame(
        [(n, staged[n], new_sales[n], total, waiting, new_counts[n], products[n], suppliers[n])
         for n, total, waiting in zip(nights, in_fact, held_back, strict=True)], REPORT), "nights")
    loads = {"sales": new_sales, "inventory": new_counts, "products": products, "suppliers": suppliers}
    now = datetime.now()
    runs.add(audit.audit_rows(spark, [
        (f"load_{name}_nightly", now, now, "Success", rows[n], datetime.combine(n, time())) for n in nights for name, rows in loads.items()
    ]), "etl_audit")
    runs.finish(spark.createDataFrame([(runs.current, as_of)], "run string, as_of timestamp_ntz"))
