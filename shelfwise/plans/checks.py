"""Data checks on staged rows: audit counts, key checks, profiles and load reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import audit, constraints, facts, reports
from shelfwise.plans import params
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse

AUDIT_COLUMNS = ["job_name", "start_time", "end_time", "status", "rows_affected"]


def _logged(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Append audit rows to a fresh audit log and return them as stored."""
    wh = Warehouse.fresh(spark, job)
    wh.append(rows, "etl_audit")
    return wh.read("etl_audit").select(*AUDIT_COLUMNS)


def audit_rejected_sales(spark: SparkSession, source_dir: str, as_of: datetime = params.RUN_AS_OF) -> DataFrame:
    """Log one 'Failed' audit row counting staged sales with an unknown product."""
    s = Sources(spark, source_dir)
    return _logged(spark, audit.audit_rejected_sales(s.staging_sales, s.staging_products, as_of), "audit_rejected")


def audit_missing_references(spark: SparkSession, source_dir: str, as_of: datetime = params.RUN_AS_OF) -> DataFrame:
    """Log one 'Warning' audit row counting staged sales citing a missing product."""
    s = Sources(spark, source_dir)
    rows = audit.audit_missing_references(s.staging_sales, s.staging_products, as_of)
    return _logged(spark, rows, "audit_missing_references")


def audit_invalid_values(spark: SparkSession, source_dir: str, as_of: datetime = params.RUN_AS_OF) -> DataFrame:
    """Log one audit row counting sales with zero or negative quantity or price."""
    s = Sources(spark, source_dir)
    return _logged(spark, audit.audit_invalid_values(s.staging_sales, as_of), "audit_invalid_values")


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole staged sale rows that cannot load (NULL or unknown product), written to quarantine."""
    s = Sources(spark, source_dir)
    wh = Warehouse.fresh(spark, "orphan_sales")
    orphans = facts.orphan_sales(s.staging_sales, s.staging_products)
    by_month = orphans.withColumn("load_month", F.trunc(F.to_date("load_date"), "month"))
    wh.append(by_month, "quarantine_sales", partition_by=["load_month"])
    return wh.read("quarantine_sales").select(*facts.STAGED_SALE_COLUMNS)


def product_completeness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: staged products with a missing name, a missing category, and all rows."""
    products = Sources(spark, source_dir).staging_products
    return constraints.profile_completeness(
        products, {"missing_product_names": "product_name", "missing_categories": "category"}
    )


def duplicate_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key check: transaction ids that are NULL or repeated, with row counts."""
    return constraints.check_primary_key(Sources(spark, source_dir).staging_sales, ["transaction_id"])


def orphan_product_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key check: sale product ids with no product record, with citing row counts."""
    s = Sources(spark, source_dir)
    return constraints.check_foreign_key(s.staging_sales, s.staging_products, "product_id")


def column_rule_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products against the declared column rules, one row per column."""
    products = Sources(spark, source_dir).staging_products
    return constraints.check_columns(products, schemas.STAGING_PRODUCT_RULES)


def late_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day: staged rows, rows over an hour / a day late, early rows, oldest sale date."""
    return reports.late_load_report(Sources(spark, source_dir).staging_sales)


def staging_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day: accepted, unknown-product and NULL-product staged sales."""
    s = Sources(spark, source_dir)
    return reports.staging_reconciliation(s.staging_sales, s.staging_products)


def audit_job_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job and month: runs, failures, late runs and rows written by successful runs."""
    return audit.job_summary(Sources(spark, source_dir).etl_audit)


def resent_transaction_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions staged more than once with disagreeing copies, and the latest copy's values."""
    return reports.resent_transaction_corrections(Sources(spark, source_dir).staging_sales)


def duplicate_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails shared by several customers once case and surrounding spaces are ignored."""
    return reports.duplicate_customer_emails(Sources(spark, source_dir).dim_customer)
