"""Approximate and sampled statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import approx, facts
from shelfwise.plans import params
from shelfwise.sources.tables import Sources


def _known(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources(spark, source_dir)
    return facts.known_products(s.staging_sales, s.staging_products)


def approx_distinct_customers_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct loyalty customers per store and month (HyperLogLog++, 1% target error)."""
    return approx.approx_distinct_customers(_known(spark, source_dir))


def approx_sale_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per store."""
    return approx.approx_amount_quantiles(_known(spark, source_dir))


def approx_frequent_products(
    spark: SparkSession, source_dir: str, min_share: float = params.FREQUENT_SHARE
) -> DataFrame:
    """Products holding at least ``min_share`` of sale lines, with line counts and shares."""
    s = Sources(spark, source_dir)
    counts = s.staging_sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return approx.frequent_items(facts.known_products(counts, s.staging_products), "product_id", min_share)


def sampled_sales_validity(
    spark: SparkSession, source_dir: str, fraction: float = params.SAMPLE_RATE
) -> DataFrame:
    """Sales validity % estimated from a uniform row sample, with its 95% margin of error."""
    return approx.sampled_validity(Sources(spark, source_dir).staging_sales, fraction)
