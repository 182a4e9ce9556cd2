"""Quality measurements of one run, the metric log and the dashboard.

Rules over the same table run in one pass: all sales checks share a single
scan of the staged sales, reduced to line counts per product and price before
one join to a per-product lookup (known product, list price), which a single
check that needs neither does without; product, catalog, customer, audit and dimension checks each scan
their table once.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import quality as Q
from shelfwise.operators.cleansing import cleanse_categories
from shelfwise.operators.dimensions import PRODUCT_TRACKED, replay_feeds
from shelfwise.plans import params
from shelfwise.sources.runs import Runs
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse


def current_products(staged_products: DataFrame) -> DataFrame:
    """Current rows of the product dimension rebuilt from every feed."""
    versions = replay_feeds(cleanse_categories(staged_products), "product_id", PRODUCT_TRACKED)
    return versions.where(F.col("is_current"))


def measure_all(
    s: Sources,
    as_of: datetime,
    period: tuple[date, date] = (params.PERIOD_START, params.PERIOD_END),
    job_name: str = params.SALES_JOB,
    only: str | None = None,
) -> DataFrame:
    """All fourteen measurements (or just the one named ``only``), one pass per table."""
    lookup = Q.sales_lookup(s.staging_products, s.product_catalog) if only is None or only in Q.LOOKED_UP else None
    groups = [
        (lambda: s.staging_products, Q.product_rules()),
        (lambda: Q.sales_flags(s.staging_sales, *period, lookup), Q.sales_rules()),
        (lambda: s.product_catalog, Q.catalog_rules()),
        (lambda: Q.flag_postal(s.dim_customer, s.postal_codes), Q.customer_rules()),
        (lambda: Q.load_days(s.etl_audit, job_name), Q.audit_rules()),
        (lambda: Q.flag_categories(current_products(s.staging_products), s.category_master), Q.dimension_rules()),
    ]
    result = None
    for table, rules in groups:
        if only is not None:
            rules = Q.rule_named(rules, only)
        if not rules:
            continue
        part = Q.measure(table(), rules, as_of)
        result = part if result is None else result.unionByName(part)
    return result


def _metric(name: str):
    def job(spark: SparkSession, source_dir: str, as_of: datetime = params.RUN_AS_OF) -> DataFrame:
        return measure_all(Sources(spark, source_dir), as_of, only=name).select(*Q.METRIC_COLUMNS)

    job.__doc__ = f"The '{name}' quality measurement as one metric row."
    return job


metric_product_completeness = _metric("Product Completeness")
metric_sales_validity = _metric("Sales Validity")
metric_name_completeness = _metric("Product Name Completeness")
metric_quantity_completeness = _metric("Sales Quantity Completeness")
metric_reference_validity = _metric("Valid ProductID References")
metric_positive_quantity = _metric("Positive Sales Quantities")
metric_unique_codes = _metric("Unique Product Codes")
metric_duplicate_emails = _metric("Duplicate Customer Records")
metric_price_consistency = _metric("Price Consistency")
metric_date_range = _metric("Date Range Consistency")
metric_on_time_loads = _metric("On-Time Daily Loads")
metric_freshness = _metric("Data Freshness")
metric_postal_accuracy = _metric("Customer Address Accuracy")
metric_category_accuracy = _metric("Product Category Accuracy")


def quality_metrics_load(
    spark: SparkSession,
    source_dir: str,
    as_of: datetime = params.RUN_AS_OF,
    source_system: str = params.SOURCE_SYSTEM,
) -> DataFrame:
    """Compute the fourteen measurements, date them, and append them to the metric log."""
    s = Sources(spark, source_dir)
    rows = measure_all(s, as_of).withColumn("source_system", F.lit(source_system)).select(
        "metric_date", "metric_category", "metric_name", "metric_value", "threshold_value", "status",
        "source_system", "records_tested", "invalid_records",
    ).distinct()
    wh = Warehouse.fresh(spark, "quality_metrics_load")
    wh.append(rows, "quality_metrics")
    return wh.read("quality_metrics")


def supplied_metrics_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Add measurements that other systems deliver to the metric log; those that it cannot hold go to quarantine.

    The log lies in folders by month, sorted by category, status and date.  A
    load rewrites only the months it has measurements of, and one that is
    already there is not added again.
    """
    wh = warehouse or Warehouse.fresh(spark, "supplied_metrics_load")
    delivered = Q.with_status(Sources(spark, source_dir).quality_metrics).drop("metric_id")
    fits = F.col("metric_value").isNotNull()
    for column, most in Q.LONGEST_TEXT.items():
        fits = fits & F.coalesce(F.char_length(column) <= most, F.lit(True))
    key = F.date_format(F.max("metric_date"), "yyyyMMdd'T'HHmmss")
    load = Runs(wh, f"{delivered.agg(key).first()[0]}-{len(Runs(wh).names()):06}")
    load.add(delivered.where(~fits).distinct(), "rejected_metrics")

    accepted = delivered.where(fits).select(*Q.LOG_COLUMNS).withColumn("month", F.trunc("metric_date", "month").cast("date"))
    months = accepted.select("month").distinct()
    if wh.exists("metric_log/parts"):
        accepted = accepted.unionByName(load.latest("metric_log", months).select(*accepted.columns))
    load.rewrite(accepted.distinct(), "metric_log", "month", months, sort_by=["metric_category", "status", "metric_date"])
    load.finish(spark.createDataFrame([(load.current, None)], "run string, as_of timestamp_ntz"))
    return Runs(wh).latest("metric_log").select(*Q.LOG_COLUMNS)


def metric_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass or fail status of every recorded measurement."""
    metrics = Sources(spark, source_dir).quality_metrics
    return Q.with_status(metrics).select("metric_id", "status")


def quality_dashboard(spark: SparkSession, source_dir: str, as_of: datetime = params.RUN_AS_OF) -> DataFrame:
    """Last seven days of measurements with status and error %, failures first per category."""
    return Q.quality_dashboard(Sources(spark, source_dir).quality_metrics, as_of)


def quality_incidents(
    spark: SparkSession, source_dir: str, lower_is_better: tuple[str, ...] = params.LOWER_IS_BETTER
) -> DataFrame:
    """When each quality metric began to fail, for how long, and when it recovered."""
    return Q.incidents(Sources(spark, source_dir).quality_metrics, list(lower_is_better))
