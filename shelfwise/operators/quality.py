"""Quality measurements: a rule mechanism, the built-in checks and the dashboard.

A rule is a pair of aggregate expressions (records tested, records valid)
over one table.  :func:`measure` evaluates every rule of a table in a single
``agg`` -- one scan however many checks there are -- and turns the totals into
one metric row per rule.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import dates as D
from shelfwise.functions.numeric import percent_of, ratio_half_up
from shelfwise.functions.quality import metric_status
from shelfwise.operators.joins import bounded_broadcast, key_set

METRIC_COLUMNS = [
    "metric_date", "metric_category", "metric_name", "metric_value", "threshold_value", "status",
    "records_tested", "invalid_records",
]


LOG_COLUMNS = [
    "metric_date", "metric_category", "metric_name", "metric_value", "threshold_value", "status", "source_system",
    "table_name", "column_name", "check_description", "records_tested", "invalid_records",
]
#: Characters that the metric log holds of each text.
LONGEST_TEXT = {
    "metric_category": 50, "source_system": 50, "metric_name": 100, "table_name": 128, "column_name": 128, "check_description": 255,
}


@dataclass
class Rule:
    """One quality check: aggregate expressions for tested and valid record counts.

    ``rate_of`` selects whether the metric value is the share of valid
    records (default) or of invalid ones (a defect rate such as duplicates).
    """

    category: str
    name: str
    threshold: Decimal | None
    tested: Column
    valid: Column
    rate_of: str = "valid"
    table_name: str | None = None
    column_name: str | None = None
    description: str | None = None


def measure(df: DataFrame, rules: list[Rule], as_of: datetime) -> DataFrame:
    """Evaluate all ``rules`` over ``df`` in one aggregation; one metric row per rule."""
    aggs = []
    for i, rule in enumerate(rules):
        aggs += [rule.tested.cast("bigint").alias(f"_t{i}"), rule.valid.cast("bigint").alias(f"_v{i}")]
    totals = df.agg(*aggs)
    entries = []
    for i, rule in enumerate(rules):
        tested, valid = F.col(f"_t{i}"), F.col(f"_v{i}")
        invalid = tested - valid
        value = percent_of(valid if rule.rate_of == "valid" else invalid, tested)
        threshold = F.lit(rule.threshold).cast("decimal(10,4)")
        entries.append(
            F.struct(
                D.ts_literal(as_of).alias("metric_date"),
                F.lit(rule.category).alias("metric_category"),
                F.lit(rule.name).alias("metric_name"),
                value.alias("metric_value"),
                threshold.alias("threshold_value"),
                metric_status(value, threshold).alias("status"),
                tested.alias("records_tested"),
                invalid.alias("invalid_records"),
                F.lit(rule.table_name).cast("string").alias("table_name"),
                F.lit(rule.column_name).cast("string").alias("column_name"),
                F.lit(rule.description).cast("string").alias("check_description"),
            )
        )
    return totals.select(F.inline(F.array(*entries)))


def _all() -> Column:
    return F.count(F.lit(1))


# ------------------------------------------------------------ product rules
def product_rules() -> list[Rule]:
    named = F.count("product_name")
    return [
        Rule("Completeness", "Product Completeness", None, _all(), named,
             table_name="staging_products", column_name="product_name",
             description="Product records that come with a name"),
        Rule("Completeness", "Product Name Completeness", Decimal("99.50"), _all(), named,
             table_name="staging_products", column_name="product_name",
             description="Product records that come with a name"),
    ]


# -------------------------------------------------------------- sales rules
def sales_lookup(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per product id: whether a product record has it, and its list price.

    Both inputs have at most one row per id after reduction, so joining this
    to the sales never multiplies lines, and sales cross one shuffle only.
    """
    known = key_set(products, "product_id").withColumn("known_product", F.lit(True))
    prices = catalog.select("product_id", "list_price").where(F.col("product_id").isNotNull())
    return known.join(prices, on="product_id", how="full_outer")


def sales_flags(
    sales: DataFrame,
    period_start: date | str,
    period_end: date | str,
    lookup: DataFrame | None = None,
    max_lag_hours: int = 1,
) -> DataFrame:
    """Staged sales reduced to line counts: all ``lines``, and those that pass each check of the line itself.

    Lines are counted per price, and with a ``lookup`` (see
    :func:`sales_lookup`) per product and price.  Only these counts are joined
    to it, so a hot product reaches the join as a handful of partial counts.
    """
    q = F.col("quantity")
    flags = {
        "quantity_present": q.isNotNull(),
        "quantity_positive": q > 0,
        "in_period": F.to_date("sale_date").between(D.date_literal(period_start), D.date_literal(period_end)),
        "fresh": F.col("load_date") <= D.plus_hours(F.col("sale_date"), max_lag_hours),
    }
    counted = sales.groupBy(*(["price"] if lookup is None else ["product_id", "price"])).agg(
        F.count(F.lit(1)).alias("lines"), *[F.count_if(flag).alias(name) for name, flag in flags.items()])
    return counted if lookup is None else counted.join(lookup, on="product_id", how="left")


#: Checks that ask the product records or the catalog.
LOOKED_UP = {"Valid ProductID References", "Price Consistency"}


def sales_rules() -> list[Rule]:
    """Rules over :func:`sales_flags` rows, each a sum of line counts."""

    def lines(count: str, where: Column | None = None) -> Column:
        return F.coalesce(F.sum(F.col(count) if where is None else F.when(where, F.col(count))), F.lit(0))

    tested = lines("lines")
    return [
        Rule("Validity", "Sales Validity", None, tested, lines("quantity_positive", F.col("price") > 0),
             table_name="staging_sales", column_name="quantity",
             description="Sale lines that sell at least one unit at a price above zero"),
        Rule("Completeness", "Sales Quantity Completeness", Decimal("99.90"), tested, lines("quantity_present"),
             table_name="staging_sales", column_name="quantity",
             description="Sale lines that say how many units were sold"),
        Rule("Validity", "Valid ProductID References", Decimal("99.00"), tested, lines("lines", F.col("known_product")),
             table_name="staging_sales", column_name="product_id",
             description="Sale lines whose product appears in some product feed"),
        Rule("Validity", "Positive Sales Quantities", Decimal("99.80"), tested, lines("quantity_positive"),
             table_name="staging_sales", column_name="quantity",
             description="Sale lines that are neither returns nor empty"),
        Rule("Consistency", "Price Consistency", Decimal("99.00"), tested,
             lines("lines", F.col("price") == F.col("list_price")),
             table_name="staging_sales", column_name="price",
             description="Sale lines charged exactly at list price"),
        Rule("Consistency", "Date Range Consistency", Decimal("100.00"), tested, lines("in_period"),
             table_name="staging_sales", column_name="sale_date",
             description="Sale lines dated between the first and last day of trading"),
        Rule("Timeliness", "Data Freshness", Decimal("99.50"), tested, lines("fresh"),
             table_name="staging_sales", column_name="load_date",
             description="Sale lines that reached staging no later than an hour after the sale"),
    ]


# ----------------------------------------------------------- other tables
def catalog_rules() -> list[Rule]:
    return [
        Rule("Uniqueness", "Unique Product Codes", Decimal("100.00"), _all(), F.count_distinct("product_code"),
             table_name="product_catalog", column_name="product_code",
             description="Distinct codes for each product in the catalog; shared and missing codes count against it"),
    ]


def flag_postal(customers: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Add ``valid_postal``: exact string match with the valid-code list (a bounded lookup)."""
    valid = bounded_broadcast(key_set(postal_codes, "postal_code").withColumn("valid_postal", F.lit(True)))
    return customers.join(valid, on="postal_code", how="left")


def customer_rules() -> list[Rule]:
    emails = F.count("email")
    return [
        Rule("Uniqueness", "Duplicate Customer Records", Decimal("0.50"), emails, F.count_distinct("email"),
             rate_of="invalid", table_name="dim_customer", column_name="email",
             description="Customer emails that someone else has registered before"),
        Rule("Accuracy", "Customer Address Accuracy", Decimal("90.00"), _all(),
             F.count_if(F.coalesce(F.col("valid_postal"), F.lit(False))),
             table_name="dim_customer", column_name="postal_code",
             description="Customers whose postal code exists"),
    ]


def load_days(audit: DataFrame, job_name: str, deadline_hour: int = 6) -> DataFrame:
    """Per calendar day of ``as_of`` of a job: whether a successful run ended by the deadline."""
    day = F.to_date("as_of")
    deadline = D.plus_hours(day.cast("timestamp_ntz"), deadline_hour)
    on_time = (F.col("status") == "Success") & (F.col("end_time") <= deadline)
    return (
        audit.where(F.col("job_name") == job_name)
        .groupBy(day.alias("load_day"))
        .agg(F.bool_or(F.coalesce(on_time, F.lit(False))).alias("on_time"))
    )


def audit_rules() -> list[Rule]:
    return [
        Rule("Timeliness", "On-Time Daily Loads", Decimal("98.00"), _all(), F.count_if(F.col("on_time")),
             table_name="etl_audit", column_name="end_time",
             description="Days on which sales were loaded before the shops open"),
    ]


def flag_categories(current_products: DataFrame, master: DataFrame) -> DataFrame:
    approved = bounded_broadcast(key_set(master, "category").withColumn("approved", F.lit(True)))
    return current_products.join(approved, on="category", how="left")


def dimension_rules() -> list[Rule]:
    return [
        Rule("Accuracy", "Product Category Accuracy", Decimal("95.00"), _all(),
             F.count_if(F.coalesce(F.col("approved"), F.lit(False))),
             table_name="dim_product", column_name="category",
             description="Products filed under an approved category today"),
    ]


def rule_named(rules: list[Rule], name: str) -> list[Rule]:
    return [r for r in rules if r.name == name]


# --------------------------------------------------------------- dashboard
def with_status(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("status", metric_status(F.col("metric_value"), F.col("threshold_value")))


def quality_dashboard(metrics: DataFrame, as_of: datetime, days: int = 7) -> DataFrame:
    """Recent measurements with status and error %, failures first per category, newest first."""
    since = as_of - timedelta(days=days)
    recent = with_status(metrics.where(F.col("metric_date") >= D.ts_literal(since)))
    error = ratio_half_up(F.col("invalid_records"), F.col("records_tested"), 2, factor=100).cast("decimal(5,2)")
    shown = recent.select(
        "metric_date", "metric_category", "metric_name", "metric_value", "threshold_value", "status",
        "source_system", "table_name", "column_name", "check_description", "records_tested", "invalid_records",
        error.alias("error_percentage"),
    )
    failed_first = F.when(F.col("status") == "Failed", 0).otherwise(1)
    return shown.orderBy(F.col("metric_category").asc(), failed_first, F.col("metric_date").desc())


def incidents(metrics: DataFrame, lower_is_better: list[str]) -> DataFrame:
    """Unbroken stretches of failed measurements of each metric, and when it recovered."""
    value, threshold = F.col("metric_value"), F.col("threshold_value")
    wrong = F.when(F.col("metric_name").isin(lower_is_better), value > threshold).otherwise(value < threshold)
    failed = threshold.isNotNull() & F.coalesce(wrong, F.lit(True))
    measured = metrics.groupBy("metric_name", "metric_date").agg(F.bool_or(failed).alias("failed"))
    in_order = Window.partitionBy("metric_name").orderBy("metric_date")  # one row a measurement: bounded by the calendar
    stretches = measured.select("*", F.count_if(~F.col("failed")).over(in_order).alias("stretch"),
                                F.lead("metric_date").over(in_order).alias("next")).where("failed")
    return stretches.groupBy("metric_name", "stretch").agg(
        F.min("metric_date").alias("first_failed"), F.max("metric_date").alias("last_failed"),
        F.count(F.lit(1)).alias("failed_measurements"), F.max_by("next", "metric_date").alias("recovered_at")).drop("stretch")
