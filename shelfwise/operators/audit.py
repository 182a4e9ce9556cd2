"""Job audit: one log row per job run or data check."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import dates as D
from shelfwise.operators.facts import unknown_products


def audit_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Audit rows from plain values: (job_name, start, end, status, rows_affected, as_of)."""
    return spark.createDataFrame(rows, schemas.AUDIT_ROW)


def count_check(
    df: DataFrame, job_name: str, as_of: datetime, condition: Column | None, status: Column | str
) -> DataFrame:
    """One audit row counting rows of ``df`` matching ``condition``; exactly one row even on empty input.

    ``status`` is a constant or an expression of the count column ``rows_affected``.
    """
    counted = df.agg((F.count_if(condition) if condition is not None else F.count(F.lit(1))).alias("rows_affected"))
    status_col = F.lit(status) if isinstance(status, str) else status
    stamp = D.ts_literal(as_of)
    return counted.select(
        F.lit(job_name).alias("job_name"),
        stamp.alias("start_time"),
        stamp.alias("end_time"),
        status_col.alias("status"),
        F.col("rows_affected").cast("bigint").alias("rows_affected"),
        stamp.alias("as_of"),
    )


def audit_rejected_sales(staged: DataFrame, products: DataFrame, as_of: datetime) -> DataFrame:
    """Count of sales with an unknown (non-NULL) product; always logged as Failed."""
    return count_check(unknown_products(staged, products), "Sales ETL - Invalid Data", as_of, None, "Failed")


def audit_missing_references(staged: DataFrame, products: DataFrame, as_of: datetime) -> DataFrame:
    """The same count as a data-quality warning (Warning even when 0)."""
    return count_check(
        unknown_products(staged, products), "Data Quality - Missing Product References", as_of, None, "Warning"
    )


def audit_invalid_values(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Rows with quantity <= 0 or price <= 0; Failed if any, else Success."""
    cond = (F.col("quantity") <= 0) | (F.col("price") <= 0)
    status = F.when(F.col("rows_affected") > 0, "Failed").otherwise("Success")
    return count_check(staged, "Data Quality - Invalid Values", as_of, cond, status)


def run_audited(
    spark: SparkSession,
    job_name: str,
    df: DataFrame,
    write: Callable[[DataFrame], None],
    log: Callable[[DataFrame], None],
    as_of: datetime,
    clock: Callable[[], datetime] = datetime.now,
) -> int:
    """Run ``write(df)`` and log one audit row with the rows written.

    The row count is observed on the write itself (no second pass).  On error
    a 'Failed' row with 0 rows is logged and the error re-raised; Spark's
    output committer leaves the target unchanged when the write job fails.
    """
    start = clock()
    observation = Observation(f"{job_name}-rows")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    try:
        write(observed)
        rows = int(observation.get["rows"])
    except Exception:
        log(audit_rows(spark, [(job_name, start, clock(), "Failed", 0, as_of)]))
        raise
    log(audit_rows(spark, [(job_name, start, clock(), "Success", rows, as_of)]))
    return rows


def job_summary(audit: DataFrame, deadline_hour: int = 6) -> DataFrame:
    """Per job and month of ``as_of``: runs, failures, late runs and rows written by successes."""
    deadline = D.plus_hours(F.to_date("as_of").cast("timestamp_ntz"), deadline_hour)
    return audit.groupBy(
        "job_name", F.year("as_of").alias("year"), F.month("as_of").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "Failed").alias("failures"),
        F.count_if(F.col("end_time") > deadline).alias("late_runs"),
        F.coalesce(F.sum(F.when(F.col("status") == "Success", F.col("rows_affected"))), F.lit(0))
        .cast("bigint")
        .alias("rows_written"),
    )
