"""Approximate and sampled statistics over the sales lines.

Each estimate is a mergeable sketch computed with partial aggregation: every
task summarises its rows into a fixed-size state and only the states cross
the shuffle, so memory per group stays bounded however many lines it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.numeric import line_amount


def approx_distinct_customers(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL customers per store and month."""
    day = F.to_date("sale_date")
    return sales.groupBy("store_id", F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.approx_count_distinct("customer_id", relative_error).cast("double").alias("approx_customers")
    )


def approx_amount_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of line amounts per store (rank error <= n/accuracy)."""
    amounts = sales.select("store_id", line_amount().alias("amount")).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = amounts.groupBy("store_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select(
        "store_id",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def frequent_items(counts: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of all lines, with their line counts and shares.

    ``counts`` has the ``lines`` of each value.  The total comes from the same counts table as a scalar
    subquery, so no row is collected to the driver.
    """
    total = counts.agg(F.sum("lines").alias("n")).scalar()
    frequent = counts.where(F.col("lines") >= F.lit(min_share) * total)
    return frequent.select(
        column,
        F.col("lines").cast("double").alias("approx_lines"),
        (F.col("lines") / total).cast("double").alias("share"),
    )


def sampled_validity(sales: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Validity % (quantity > 0 and price > 0) estimated from a Bernoulli sample, with a 95% margin."""
    sample = sales.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sample.agg(
        F.count(F.lit(1)).alias("sample_rows"),
        F.count_if((F.col("quantity") > 0) & (F.col("price") > 0)).alias("valid_rows"),
    )
    n = F.col("sample_rows")
    estimate = F.when(n > 0, F.col("valid_rows") * 100.0 / n)
    margin = F.when(n > 0, F.lit(1.96) * F.sqrt(estimate * (100.0 - estimate) / n))
    return counts.select("sample_rows", "valid_rows", estimate.alias("estimate"), margin.alias("margin"))

