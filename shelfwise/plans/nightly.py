"""The nightly run: every warehouse step in order, incremental and restartable.

Each run handles what was loaded since the previous completed run: staged
sales with a load time in (previous run, as_of], and product and supplier
feed rows loaded in that window.  Steps run in this order: stage, check raw
data, cleanse, refresh dimensions, load facts, capture changes, rebuild
reports, record quality metrics.

* Every step writes under the run's own name, so repeating a step never
  duplicates rows, and readers follow the list of finished runs
  (:mod:`shelfwise.sources.runs`).  A night that fails and is never resumed
  shows in no fact, dimension or report; the next one takes in its rows.
* Each finished step appends a row to the run's step log; a restarted run
  skips the steps the log shows as done, so a failure part-way costs only
  the failed step and those after it.
* Dimensions are refreshed by replaying the full feed history of just the
  members the run's feeds touch (bounded by the number of feeds per member)
  and keeping every other member's rows from the last published snapshot.
* Changes are found against the latest copy of each transaction, kept in
  blocks of ids, of which a night reads only those its sales fall in.
* A first night takes in all history, so its large tables are written as its
  tasks have them; later nights gather their few rows into few files.
* Reports are rebuilt from a daily per-product series, itself rewritten only
  for the months that received new sales.  The trend resumes from the last
  selling days carried past the month before, so no older day is read.

Two consecutive runs leave the same facts, dimensions and reports as one run
at the later time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import dates as D
from shelfwise.operators import audit, changes, cleansing, dimensions as dims, facts, reports
from shelfwise.plans import params
from shelfwise.plans.quality import measure_all
from shelfwise.sources import staging
from shelfwise.sources.runs import Runs, run_key
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse

STEP_LOG = "run_steps"
LAST_STEP = "record_metrics"


class StepFailed(RuntimeError):
    """Raised when a step fails; the run can be restarted from that step."""


def previous_run(wh: Warehouse, as_of: datetime) -> datetime | None:
    """as_of of the latest finished run before ``as_of`` in this warehouse, if any."""
    return Runs(wh).finished().where(F.col("as_of") < D.ts_literal(as_of)).agg(F.max("as_of")).first()[0]


def _steps(
    spark: SparkSession, s: Sources, wh: Warehouse, as_of: datetime, previous: datetime | None
) -> list[tuple[str, Callable[[], int]]]:
    key = run_key(as_of)
    runs = Runs(wh, current=key)
    visible = runs.names()
    this_run = F.col("run") == key
    run_day = as_of.date()
    gather = previous is not None

    def window(df: DataFrame) -> DataFrame:
        return facts.loaded_between(df, previous, as_of)

    products_so_far = facts.loaded_between(s.staging_products, None, as_of)

    def staged() -> DataFrame:
        return wh.read("staging_sales").where(this_run).drop("run")

    def waiting() -> DataFrame:
        """Rows that earlier nights set aside for want of a product record."""
        if previous is None:
            return staged().where("false")
        return wh.read("quarantine_sales").where(F.col("run") == run_key(previous)).drop("run")

    def to_load() -> DataFrame:
        return staged().unionByName(waiting())

    def stage() -> int:
        rows = window(staging.stage_rows(s.staging_sales, schemas.STAGING_SALES, as_of))
        runs.add(rows, "staging_sales", gather)
        return 1

    def check() -> int:
        rows = staged()
        logged = audit.audit_rejected_sales(rows, products_so_far, as_of).unionByName(
            audit.audit_missing_references(rows, products_so_far, as_of)
        ).unionByName(audit.audit_invalid_values(rows, as_of))
        wh.replace_partition(logged, "etl_audit", "run", f"{key}-check")
        runs.add(facts.orphan_sales(to_load(), products_so_far), "quarantine_sales")
        return 3

    def cleanse() -> int:
        products = cleansing.cleanse_categories(window(s.staging_products))
        runs.add(products, "clean_products")
        runs.add(window(s.staging_suppliers), "staged_suppliers")
        return 2

    def refresh_dimensions() -> int:
        products = runs.read("clean_products").drop("run")
        touched = wh.read("clean_products").where(this_run)
        current = wh.current_snapshot("dim_product", schemas.DIM_PRODUCT, visible)
        wh.publish_snapshot(
            dims.refreshed_members(current, products, touched, dims.PRODUCT_KEY, dims.PRODUCT_TRACKED), "dim_product",
            note=key,
        )
        suppliers = runs.read("staged_suppliers").drop("run")
        touched = wh.read("staged_suppliers").where(this_run)
        current = wh.current_snapshot("dim_supplier", schemas.DIM_SUPPLIER, visible)
        wh.publish_snapshot(
            dims.refreshed_members(current, suppliers, touched, dims.SUPPLIER_KEY, dims.SUPPLIER_TRACKED), "dim_supplier",
            note=key,
        )
        existing = wh.current_snapshot("dim_date", schemas.DIM_DATE, visible)
        counts = s.staging_inventory.where(_counts_in_window(previous, run_day))
        added = dims.build_date_dim(["sale_date", "inventory_date"], [staged(), counts], existing=existing)
        wh.publish_snapshot(added if existing is None else existing.unionByName(added), "dim_date", note=key)
        return 3

    def load_facts() -> int:
        fact = facts.conform_sales(facts.known_products(to_load(), products_so_far))
        audit.run_audited(
            spark, "usp_LoadSalesData", fact,
            write=lambda df: runs.add(df, "fact_sales", gather),
            log=lambda df: wh.replace_partition(df, "etl_audit", "run", f"{key}-load"),
            as_of=as_of,
        )
        counts = s.staging_inventory.where(_counts_in_window(previous, run_day))
        if previous is not None:  # earlier counts whose product record has only now arrived
            earlier = s.staging_inventory.where(F.col("load_date") <= D.date_literal(previous.date()))
            products_before = facts.loaded_between(s.staging_products, None, previous)
            arrived = facts.unknown_products(window(s.staging_products), products_before)
            counts = counts.unionByName(facts.known_products(earlier, arrived))
        stock = facts.known_products(counts, products_so_far).join(
            s.product_catalog.select("product_id", "reorder_level"), on="product_id", how="left"
        ).select(
            "inventory_id", "product_id", "store_id", F.to_date("inventory_date").alias("date"),
            F.col("quantity").alias("quantity_on_hand"), "reorder_level",
        )
        runs.add(stock, "fact_inventory", gather)
        return 2

    def capture() -> int:
        # A waiting sale is in the copies as it is, and changes nothing until its product has a record.
        batch = staged().unionByName(facts.known_products(waiting(), products_so_far).select(*staged().columns))
        blocks = batch.select(changes.block_of(F.col("transaction_id"))).where("block IS NOT NULL").distinct()
        copies = None if previous is None else Runs(wh, run_key(previous)).latest("sales_copies", blocks)
        runs.add(changes.touched_copies(batch, products_so_far, copies), "touched_sales", gather)
        touched = wh.read("touched_sales").where(this_run)
        feed = changes.capture_changes(changes.images(touched), int(as_of.strftime("%Y%m%d%H%M%S")))
        runs.add(feed, "sales_changes", gather)
        runs.rewrite(changes.current_copies(touched, copies), "sales_copies", "block", blocks, gather=gather)
        return 2

    def rebuild_reports() -> int:
        sold_in = wh.read("fact_sales").where(this_run).select(F.trunc("sale_date", "month")).distinct()
        months = sorted(m for (m,) in sold_in.collect() if m)  # bounded by the calendar
        if not months:
            return 0
        since = months[0]
        touched = spark.createDataFrame([(m,) for m in months], "month date")
        month = F.trunc("date", "month").cast("date").alias("month")
        fact = runs.read("fact_sales").drop("run").where(F.col("sale_date") >= D.date_literal(since))
        daily = fact.groupBy("product_id", F.col("sale_date").alias("date")).agg(
            F.sum("total_amount").cast("decimal(20,2)").alias("daily_sales"),
            F.sum("quantity").cast("bigint").alias("units"),
        ).select("*", month).join(F.broadcast(touched), "month", "left_semi")
        runs.rewrite(daily, "daily_product_sales", "month", touched, gather=gather)

        later = runs.latest("daily_product_sales").where(F.col("month") >= D.date_literal(since))
        onward = [since]
        while (following := _next_month(onward[-1])) <= max(run_day, months[-1]):
            onward.append(following)
        carried = _carried_before(runs, spark, since)
        all_later = spark.createDataFrame([(m,) for m in onward], "month date")
        trend = reports.continued_trend(later, carried, since).select("*", month)
        runs.rewrite(trend, "fact_sales_trend", "month", all_later, gather=gather)
        runs.rewrite(reports.carried_days(later, carried, onward), "trend_carried", "month", all_later, gather=gather)
        monthly = later.join(F.broadcast(touched), "month", "left_semi").groupBy("month").agg(
            F.year(F.first("month")).alias("year"), F.month(F.first("month")).alias("month_of_year"),
            F.sum("daily_sales").cast("decimal(20,2)").alias("revenue"),
            F.sum("units").cast("bigint").alias("total_units_sold"),
        )
        runs.rewrite(monthly, "monthly_report", "month", touched)
        summary = reports.daily_sales_summary(fact).select("*", month).join(F.broadcast(touched), "month", "left_semi")
        runs.rewrite(summary, "fact_daily_sales_summary", "month", touched, gather=gather)
        return 5

    def record_metrics() -> int:
        rows = measure_all(s, as_of).withColumn("source_system", F.lit(params.SOURCE_SYSTEM)).distinct()
        runs.add(rows, "quality_metrics")
        return 14

    return [
        ("stage", stage),
        ("check", check),
        ("cleanse", cleanse),
        ("refresh_dimensions", refresh_dimensions),
        ("load_facts", load_facts),
        ("capture_changes", capture),
        ("rebuild_reports", rebuild_reports),
        (LAST_STEP, record_metrics),
    ]


def _next_month(month: date) -> date:
    return (month + timedelta(days=32)).replace(day=1)


def _carried_before(runs: Runs, spark: SparkSession, since: date) -> DataFrame:
    """The last selling days of each product before the month ``since``, as carried past the month before."""
    if not runs.wh.exists("trend_carried/parts") or not (before := [
        m for (m,) in runs.parts("trend_carried").select("month").collect() if m < since
    ]):
        return spark.createDataFrame([], "product_id long, days array<struct<date date, daily_sales decimal(20,2)>>")
    last = spark.createDataFrame([(max(before),)], "month date")
    return runs.latest("trend_carried", last).select("product_id", "days")


def _counts_in_window(previous: datetime | None, run_day: date):
    """Stock counts received after the previous run's day, up to the run's day (load_date is a day)."""
    cond = F.col("load_date") <= D.date_literal(run_day)
    if previous is not None:
        cond = cond & (F.col("load_date") > D.date_literal(previous.date()))
    return cond


def _done_steps(wh: Warehouse, as_of: datetime) -> set[str]:
    if not wh.exists(STEP_LOG):
        return set()
    log = wh.read(STEP_LOG).where((F.col("status") == "Success") & (F.col("as_of") == D.ts_literal(as_of)))
    return {r["step"] for r in log.select("step").collect()}


def run_nightly(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    as_of: datetime = params.RUN_AS_OF,
    fail_at: str | None = None,
) -> DataFrame:
    """Run (or resume) the night of ``as_of`` into ``warehouse``; returns the step log.

    A night that is finished, or that a later one has taken in, is left as it
    is.  ``fail_at`` makes the named step fail before it writes, to exercise a
    restart.
    """
    s = Sources(spark, source_dir)
    runs = Runs(warehouse)
    if runs.finished().where(F.col("as_of") >= D.ts_literal(as_of)).count():
        return warehouse.read(STEP_LOG)  # done, or taken in by a later night
    previous = previous_run(warehouse, as_of)
    done = _done_steps(warehouse, as_of)
    for name, step in _steps(spark, s, warehouse, as_of, previous):
        if name in done:
            continue
        started, cause = datetime.now(), None
        try:
            if name == fail_at:
                raise StepFailed(f"step {name} failed")
            outputs = step()
            status = "Success"
        except Exception as error:
            outputs, status, cause = 0, "Failed", error
        log = spark.createDataFrame(
            [(name, started, datetime.now(), status, outputs, as_of)],
            "step string, start_time timestamp_ntz, end_time timestamp_ntz, status string, outputs long, "
            "as_of timestamp_ntz",
        )
        warehouse.append(log, STEP_LOG)
        if status != "Success":
            raise StepFailed(f"step {name} failed; restart the run to resume from it") from cause
    runs.finish(spark.createDataFrame([(run_key(as_of), as_of)], "run string, as_of timestamp_ntz"))
    return warehouse.read(STEP_LOG)


def daily_warehouse_run(spark: SparkSession, source_dir: str, as_of: datetime = params.RUN_AS_OF) -> DataFrame:
    """Two nights into a fresh warehouse: the night before ``as_of``, then ``as_of``.

    The second night's first attempt fails at the reports step and the
    restart resumes there.  Returns the step log of all attempts.
    """
    wh = Warehouse.fresh(spark, "daily_warehouse_run")
    run_nightly(spark, source_dir, wh, as_of - timedelta(days=1))
    try:
        run_nightly(spark, source_dir, wh, as_of, fail_at="rebuild_reports")
    except StepFailed:
        pass
    return run_nightly(spark, source_dir, wh, as_of)
