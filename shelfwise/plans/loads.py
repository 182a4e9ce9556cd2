"""Fact loads and staging jobs: audited, incremental, replayed and re-run loads."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import dates as D
from shelfwise.functions.text import mask_email
from shelfwise.operators import audit, cleansing, dimensions as dims, facts
from shelfwise.operators.joins import bounded_broadcast
from shelfwise.operators.keys import assign_surrogate_keys, number_unseen
from shelfwise.plans import params
from shelfwise.plans.dimensions import product_versions, supplier_versions
from shelfwise.sources import staging
from shelfwise.sources.runs import Runs
from shelfwise.sources.tables import Sources, table_path
from shelfwise.sources.warehouse import Warehouse


def audited_sales_load(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = params.RUN_AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load known-product staged sales into the sales fact and log one audit row.

    The row count is observed on the write; on failure a 'Failed' row with 0
    rows is logged, the fact stays as it was, and the error propagates.
    """
    s = Sources(spark, source_dir)
    wh = warehouse or Warehouse.fresh(spark, "audited_sales_load")
    rows = facts.load_sales(s.staging_sales, s.staging_products)
    audit.run_audited(
        spark, "usp_LoadSalesData", rows,
        write=lambda df: wh.append(df, "fact_sales"),
        log=lambda df: wh.append(df, "etl_audit"),
        as_of=as_of,
    )
    return wh.read("fact_sales", schemas.FACT_SALES)


def conform_sales_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged sale cast to the sales fact's types; overflow fails the job."""
    return facts.conform_sales(Sources(spark, source_dir).staging_sales)


def _last_successful_run(audit_log: DataFrame, job_name: str, before: datetime) -> datetime | None:
    """Greatest as_of of the job's successful runs before ``before`` (a single scalar)."""
    row = (
        audit_log.where(
            (F.col("job_name") == job_name) & (F.col("status") == "Success") & (F.col("as_of") < D.ts_literal(before))
        )
        .agg(F.max("as_of").alias("last"))
        .first()
    )
    return row["last"] if row else None


def incremental_sales_load(
    spark: SparkSession,
    source_dir: str,
    job_name: str = params.SALES_JOB,
    as_of: datetime = params.INCREMENTAL_AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load sales staged since the job's last successful run and not yet loaded.

    The run's rows are written under a partition named by ``as_of``, so a
    retry of the same run replaces its own output instead of adding rows; the
    audit row carries ``as_of`` and the rows written.
    """
    s = Sources(spark, source_dir)
    wh = warehouse or Warehouse.fresh(spark, "incremental_sales_load")
    last = _last_successful_run(s.etl_audit, job_name, as_of)
    rows = facts.incremental_sales(s.staging_sales, s.staging_products, last, as_of)
    batch = F.lit(as_of.strftime("%Y%m%dT%H%M%S")).alias("run")
    audit.run_audited(
        spark, job_name, rows.select("*", batch),
        write=lambda df: wh.replace_partitions(df, "fact_sales", ["run"]),
        log=lambda df: wh.append(df, "etl_audit"),
        as_of=as_of,
    )
    return wh.read("fact_sales").where(F.col("run") == as_of.strftime("%Y%m%dT%H%M%S")).select(*facts.FACT_COLUMNS)


def incremental_load_replay(
    spark: SparkSession, source_dir: str, job_name: str = params.SALES_JOB
) -> DataFrame:
    """Replay the incremental load for every successful run of the audit log, in one job.

    Each staged row belongs to the run whose window (previous as_of, as_of]
    holds its load time.  Windows are joined by calendar day -- each window
    is expanded to the days it touches, a table bounded by the calendar --
    so the range lookup is an equi-join plus a residual check.  Loading
    run by run keeps, per transaction, its earliest-loaded known copy, which
    is what one deduplicated load selects; rows are stored by month of their
    run (with the run's as_of on every row) and every run gets an audit row.
    """
    s = Sources(spark, source_dir)
    runs = (
        s.etl_audit.where((F.col("job_name") == job_name) & (F.col("status") == "Success"))
        .select("as_of").distinct()
    )
    # One row per run: the list of runs is bounded by the calendar, not by the data,
    # so ordering it in a single window partition is cheap.
    bounds = runs.select(
        F.col("as_of").alias("run_as_of"),
        F.lag("as_of").over(Window.orderBy("as_of")).alias("previous_as_of"),
    )
    first_run = runs.agg(F.min("as_of")).first()[0]
    staged = facts.known_products(s.staging_sales, s.staging_products)
    if first_run is None:
        located = staged.where(F.lit(False)).withColumn("run_as_of", F.lit(None).cast("timestamp_ntz"))
    else:
        # The first run has no lower bound: everything staged up to it is its window.
        opening = facts.loaded_between(staged, None, first_run).withColumn("run_as_of", D.ts_literal(first_run))
        windows = bounded_broadcast(bounds.where(F.col("previous_as_of").isNotNull()).select(
            "run_as_of", "previous_as_of",
            F.explode(F.sequence(F.to_date("previous_as_of"), F.to_date("run_as_of"))).alias("load_day"),
        ))
        later = (
            staged.where(F.col("load_date") > D.ts_literal(first_run))
            .withColumn("load_day", F.to_date("load_date"))
            .join(windows, on="load_day", how="inner")
            .where((F.col("load_date") <= F.col("run_as_of")) & (F.col("load_date") > F.col("previous_as_of")))
            .select(*staged.columns, "run_as_of")
        )
        located = opening.unionByName(later)
    first = facts.earliest_copy(located)
    fact = facts.conform_sales(first, keep=["run_as_of"]).withColumnRenamed("run_as_of", "loaded_as_of")
    wh = Warehouse.fresh(spark, "incremental_load_replay")
    by_month = fact.withColumn("load_month", F.trunc(F.to_date("loaded_as_of"), "month"))
    wh.append(by_month, "fact_sales", partition_by=["load_month"])
    written = wh.read("fact_sales")
    per_run = written.groupBy("loaded_as_of").agg(F.count(F.lit(1)).alias("n"))
    audit_rows = runs.join(per_run, runs["as_of"] == per_run["loaded_as_of"], "left").select(
        F.lit(job_name).alias("job_name"),
        F.col("as_of").alias("start_time"),
        F.col("as_of").alias("end_time"),
        F.lit("Success").alias("status"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows_affected"),
        F.col("as_of"),
    )
    wh.append(audit_rows, "etl_audit")
    return written.select(*facts.FACT_COLUMNS, F.col("loaded_as_of").cast("timestamp_ntz"))


def sales_load_with_failed_runs(
    spark: SparkSession, source_dir: str, job_name: str = params.SALES_JOB
) -> DataFrame:
    """Replay every run of the sales load, failed ones too, and report what each wrote and what readers then saw.

    A run writes each known-product transaction staged by its ``as_of`` that
    readers can't see yet, and readers see it once a run succeeds.  Which runs
    write a transaction depends only on the first ``as_of`` that takes it in,
    so that is worked out for each such moment, not for each sale.  All rows
    go to one fact, under the run that wrote them; readers follow the list of
    finished runs.
    """
    s = Sources(spark, source_dir)
    log = s.etl_audit.where(F.col("job_name") == job_name).select("audit_id", "start_time", "as_of", "status").orderBy(
        "start_time", "audit_id").collect()  # one row a run, bounded by the calendar
    moments = sorted({run.as_of for run in log})
    writes = []
    for moment in moments:
        for run in log:
            if run.as_of >= moment:
                writes.append((moment, str(run.audit_id), run.as_of))
                if run.status == "Success":
                    break
    # The first moment takes in everything before it; later ones are looked up by day.
    spans = [(until, after, day) for after, until in zip([None, *moments], moments)
             for day in (_days(after, until) if after else [None])]
    wh = Warehouse.fresh(spark, "sales_load_with_failed_runs")
    first = facts.earliest_copy(facts.known_products(s.staging_sales, s.staging_products))
    later = F.col("load_date") > D.ts_literal(moments[0] if moments else datetime.max)
    windows = spark.createDataFrame(spans, "taken_in timestamp_ntz, after timestamp_ntz, day date")
    taken = first.withColumn("load_day", F.when(later, F.to_date("load_date"))).join(
        F.broadcast(windows), F.col("load_day").eqNullSafe(F.col("day")))
    taken = taken.where((F.col("load_date") <= F.col("taken_in")) & (F.col("after").isNull() | (F.col("load_date") > F.col("after"))))
    runs = spark.createDataFrame(writes, "taken_in timestamp_ntz, run string, run_as_of timestamp_ntz")
    fact = facts.conform_sales(taken.join(F.broadcast(runs), "taken_in"), keep=["run", "run_as_of"])
    wh.append(fact.withColumn("load_month", F.trunc("run_as_of", "month").cast("date")).drop("run_as_of"),
              "fact_sales", partition_by=["load_month"])
    seen = Runs(wh)
    done = [(str(run.audit_id), run.as_of) for run in log if run.status == "Success"]
    seen.finish(spark.createDataFrame(done, "run string, as_of timestamp_ntz"))

    written = dict(wh.read("fact_sales").groupBy("run").count().collect())
    shown = dict(seen.read("fact_sales").groupBy("run").count().collect())
    report, visible = [], 0
    for run in log:
        visible += shown.get(str(run.audit_id), 0)
        report.append((run.audit_id, run.as_of, run.status, written.get(str(run.audit_id), 0), visible))
    wh.append(spark.createDataFrame(
        report, "audit_id long, as_of timestamp_ntz, status string, written_rows long, visible_rows long"), "etl_audit")
    return wh.read("etl_audit")


def _days(after: datetime, until: datetime) -> list[date]:
    return [after.date() + timedelta(days=k) for k in range((until.date() - after.date()).days + 1)]


def quarantined_sales_release(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales that came before any record of their product: held back that day, loaded on the day the record came."""
    s = Sources(spark, source_dir)
    known_on = s.staging_products.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.min(F.to_date("load_date")).alias("known_on"))
    loaded_on = F.to_date("load_date")
    sales = s.staging_sales.join(known_on, "product_id", "left")
    held = sales.where(F.coalesce(F.col("known_on") > loaded_on, F.lit(True))).select(
        *s.staging_sales.columns, loaded_on.alias("quarantined_on"), F.col("known_on").alias("released_on"))
    wh = Warehouse.fresh(spark, "quarantined_sales_release")
    wh.replace_partitions(held.withColumn("month", F.trunc("quarantined_on", "month")), "quarantine_sales", ["month"])
    entered = F.trunc(F.greatest("known_on", loaded_on), "month").alias("month")
    fact = facts.conform_sales(sales.where("known_on IS NOT NULL").select("*", entered), keep=["month"])
    wh.replace_partitions(fact, "fact_sales", ["month"])
    return wh.read("quarantine_sales").drop("month")


def sales_mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analysts' sales table: each transaction once, with the details that applied on its date.

    Laid out so that filters on date, product or store skip files.  The sales
    are picked once and written, as they are read again to find the layout.
    The long names of products join last, so that they are moved only once.
    """
    s = Sources(spark, source_dir)
    wh = Warehouse.fresh(spark, "sales_mart_build")
    sales = facts.known_products(facts.latest_copy(s.staging_sales, order=facts.LATEST), s.staging_products)
    wh.append(sales.withColumn("day", F.to_date("sale_date")).drop("sale_date", "load_date"), "latest_sales")
    sales = wh.read("latest_sales")
    products = product_versions(s.staging_products).drop("version", "is_current")
    suppliers = supplier_versions(s.staging_suppliers).select("supplier_id", "supplier_name", "effective_date", "expiration_date")
    days = dims.with_valid_version(sales.select("product_id", "day").distinct(), products, "product_id")
    days = dims.with_valid_version(days, suppliers, "supplier_id").join(s.category_master, "category", "left")
    customers = s.dim_customer.select("customer_id", mask_email(F.col("email")).alias("masked_email"))
    mart = sales.join(customers, "customer_id", "left").join(days, ["product_id", "day"], "left").join(s.dim_store, "store_id", "left")
    wh.write_interleaved(mart.select(
        "transaction_id", F.col("day").alias("sale_date"), "product_id", "product_name", "category", "department", "supplier_id",
        "supplier_name", "store_id", "store_name", "location", "customer_id", "masked_email", "quantity",
        (F.col("price") * F.col("quantity")).cast("decimal(20,2)").alias("total_amount"),
    ), "sales_mart", ["sale_date", "product_id", "store_id"], like=sales.withColumnRenamed("day", "sale_date"))
    return wh.read("sales_mart")


def inventory_load(
    spark: SparkSession, source_dir: str, run_date: date = params.INVENTORY_RUN_DATE
) -> DataFrame:
    """Stock counts received on the run date, with reorder levels, appended to the stock fact."""
    s = Sources(spark, source_dir)
    rows = facts.load_inventory(s.staging_inventory, s.staging_products, s.product_catalog, run_date)
    wh = Warehouse.fresh(spark, "inventory_load")
    wh.append(rows, "fact_inventory", partition_by=["date"])
    return wh.read("fact_inventory").select(*schemas.FACT_INVENTORY.fieldNames())


def assign_sales_keys(spark: SparkSession, source_dir: str, start: int = params.KEY_START) -> DataFrame:
    """Sales fact rows with dense surrogate keys continuing from ``start``."""
    s = Sources(spark, source_dir)
    fact = facts.load_sales(s.staging_sales, s.staging_products)
    # Key order; the product id last only settles ties between rows that differ in nothing else.
    order = [F.col(c).asc_nulls_first()
             for c in ["sale_date", "transaction_id", "quantity", "total_amount", "store_id", "product_id"]]
    keyed = assign_surrogate_keys(fact, "sales_key", order, start)
    return keyed.select("sales_key", *facts.FACT_COLUMNS)


def star_schema_load(spark: SparkSession, source_dir: str, until: list[date | None] = params.KEYED_UNTIL) -> DataFrame:
    """The sales fact with lasting keys, each sale linked to the product and supplier versions of its date.

    Each load takes in what was staged before one of the dates ``until``, or
    with None all there is, and numbers only sales and versions that have no key yet.  Sales get their keys
    by the month that first brought both a copy of the sale and a record of
    that copy's product.
    """
    s = Sources(spark, source_dir)
    wh = Warehouse.fresh(spark, "star_schema_load")
    first_seen = s.staging_products.where("product_id IS NOT NULL").groupBy("product_id").agg(F.min("load_date").alias("first_load"))
    copies = s.staging_sales.where("transaction_id IS NOT NULL").join(first_seen, "product_id")
    entered = F.trunc(F.min(F.greatest("load_date", "first_load")), "month").cast("date").alias("entered")
    order = ["load_date", "price", "quantity", "sale_date", "product_id", "store_id"]
    sales = copies.groupBy("transaction_id").agg(entered, F.max(F.struct(*order)).alias("sale"))
    wh.append(sales.select("transaction_id", "entered", "sale.*"), "latest_sales")
    sales = wh.read("latest_sales")

    versions = {"product": product_versions(s.staging_products), "supplier": supplier_versions(s.staging_suppliers)}
    for end in until:
        def staged(column: str) -> Column:
            return F.lit(True) if end is None else F.col(column) < D.date_literal(end)

        keys = number_unseen(wh, "sales_keys", sales.where(staged("entered")).select("transaction_id", "entered"), "sales_key",
                             ["transaction_id"], ["entered", "transaction_id"])
        for name, rows in versions.items():
            number_unseen(wh, f"{name}_keys", rows.where(staged("effective_date")), f"{name}_key",
                          [f"{name}_id", "effective_date"], ["effective_date", f"{name}_id"])

    # Sales of a product on one day share their versions, so these are looked up
    # for each product and day, however many sales there are.
    links = sales.select("product_id", F.to_date("sale_date").alias("day")).distinct()
    for name, version in versions.items():
        keyed = version.join(wh.current_snapshot(f"{name}_keys"), [f"{name}_id", "effective_date"])
        columns = [f"{name}_id", f"{name}_key", "effective_date", "expiration_date", *(["supplier_id"] if name == "product" else [])]
        links = dims.with_valid_version(links, keyed.select(*columns), f"{name}_id")
    links = links.select("product_id", "day", "product_key", "supplier_key")
    fact = sales.withColumn("day", F.to_date("sale_date")).join(keys.select("sales_key", "transaction_id"), "transaction_id").join(links, ["product_id", "day"], "left")
    wh.append(fact.select(
        "sales_key", "transaction_id", D.date_key(F.col("day")).alias("date_key"), "product_key", "supplier_key", "store_id",
        "quantity", (F.col("price") * F.col("quantity")).cast("decimal(20,2)").alias("total_amount")), "fact_sales")
    return wh.read("fact_sales")


def stage_sales_rows(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = params.RUN_AS_OF,
    delivered: str | None = None,
) -> DataFrame:
    """Land a delivered sales file in staging under the declared schema.

    A missing load stamp becomes ``as_of``; rows are appended to a staging
    folder partitioned by load day.  A file that lacks a declared column, or
    holds values its declared type can't, fails the load.
    """
    path = delivered or table_path(source_dir, "staging_sales")
    rows = spark.read.parquet(path)
    missing = set(schemas.STAGING_SALES.fieldNames()) - set(rows.columns)
    if missing:
        raise ValueError(f"the delivery lacks the columns {', '.join(sorted(missing))}")
    stamped = staging.stage_rows(rows, schemas.STAGING_SALES, as_of)
    wh = Warehouse.fresh(spark, "stage_sales_rows")
    wh.append(stamped.withColumn("load_day", F.to_date("load_date")), "staging_sales", partition_by=["load_day"])
    return wh.read("staging_sales").select(*schemas.STAGING_SALES.fieldNames())


def sales_load_day_rerun(
    spark: SparkSession, source_dir: str, load_day: date = params.RERUN_LOAD_DAY, runs: int = 2
) -> DataFrame:
    """Re-run the sales load of one load day; each run replaces only that day's partition.

    The fact already holds the neighbouring days; the day's load then runs
    ``runs`` times, as repeated retries would, each logging an audit row.
    Afterwards the day holds exactly one load's rows and the other days are
    untouched.
    """
    s = Sources(spark, source_dir)
    wh = Warehouse.fresh(spark, "sales_load_day_rerun")
    known = facts.known_products(s.staging_sales, s.staging_products)

    def rows_for(day: date) -> DataFrame:
        lo, hi = day, day + timedelta(days=1)
        picked = known.where(
            (F.col("load_date") >= D.ts_literal(datetime(lo.year, lo.month, lo.day)))
            & (F.col("load_date") < D.ts_literal(datetime(hi.year, hi.month, hi.day)))
        )
        return facts.conform_sales(picked)

    neighbours = [load_day - timedelta(days=1), load_day + timedelta(days=1)]
    for day in neighbours:
        wh.replace_partition(rows_for(day), "fact_sales", "load_day", day)
    for _ in range(runs):
        audit.run_audited(
            spark, "sales_load_day_rerun", rows_for(load_day),
            write=lambda df: wh.replace_partition(df, "fact_sales", "load_day", load_day),
            log=lambda df: wh.append(df, "etl_audit"),
            as_of=datetime(load_day.year, load_day.month, load_day.day),
        )
    return wh.read("fact_sales").where(F.col("load_day") == D.date_literal(load_day)).select(*facts.FACT_COLUMNS)


def deduplicated_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per transaction: its most recently loaded copy, unchanged."""
    return facts.latest_copy(Sources(spark, source_dir).staging_sales)


def repair_negative_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged sales with negative quantities and prices replaced by their absolute values."""
    return cleansing.repair_negatives(Sources(spark, source_dir).staging_sales)


def category_synonym_cleanse(
    spark: SparkSession, source_dir: str, run_date: date = params.CLEANSE_RUN_DATE
) -> DataFrame:
    """Known category synonyms mapped to standard names on rows loaded on the run date."""
    return cleansing.standardize_by_synonym(Sources(spark, source_dir).staging_products, run_date=run_date)


def category_pattern_cleanse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories standardised by suffix patterns on every staged product row."""
    return cleansing.standardize_by_pattern(Sources(spark, source_dir).staging_products)
