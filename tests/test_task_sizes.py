"""Reports on many products: no task sorts raw lines or groups more of them than it can hold."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from shelfwise import schemas
from shelfwise.operators import facts, joins, reports
from shelfwise.plans.dimensions import product_versions


@pytest.fixture(scope="module")
def tables(spark):
    start = datetime(2025, 1, 1, 9)
    sales = [(i, i % 9 or None, start + timedelta(days=i % 80), i % 5 - 1, Decimal(i % 7) / 4, i % 3, None, start)
             for i in range(600)]
    feeds = [(p, f"name {p}", "Toys", p % 3 + month, start + timedelta(days=31 * month))
             for p in range(1, 7) for month in range(3)]
    return (spark.createDataFrame(sales, schemas.STAGING_SALES),
            spark.createDataFrame(feeds, schemas.STAGING_PRODUCTS),
            spark.createDataFrame([(p, f"code {p}", Decimal("0.50"), 1) for p in range(1, 5)], schemas.PRODUCT_CATALOG),
            spark.createDataFrame([(1, "One", "Here")], schemas.DIM_STORE))


REPORTS = {
    "supplier_scorecard": lambda s, p, c, _: reports.supplier_scorecard(s, product_versions(p), c, p),
    "supplier_revenue": lambda s, p, *_: reports.supplier_revenue_point_in_time(s, product_versions(p), p),
    "monthly_report": lambda s, p, *_: reports.monthly_report(facts.conform_sales(s), p),
    "store_revenue": lambda s, p, _, stores: reports.store_monthly_revenue(s, stores, p),
    "weekend_share": lambda s, p, *_: reports.weekend_sales_share(s, p),
    "category_revenue": lambda s, p, *_: reports.category_monthly_revenue(s, product_versions(p).where("is_current"), p),
    "daily_sales": lambda s, p, *_: reports.daily_product_sales(facts.conform_sales(s), p),
}


@pytest.mark.parametrize("name", REPORTS)
def test_lines_are_not_sorted_to_find_their_product(spark, tables, monkeypatch, name):
    expected = rows_of(REPORTS[name](*tables))
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = REPORTS[name](*tables)
        assert "SortMergeJoin" not in report._jdf.queryExecution().executedPlan().toString()
        assert rows_of(report) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("report", [reports.daily_product_sales, reports.sales_trend, reports.daily_sales_summary])
def test_daily_groups_are_dealt_to_more_tasks_as_lines_grow(tables, monkeypatch, report):
    fact = facts.conform_sales(tables[0])
    expected = rows_of(report(fact, products=tables[1]))
    monkeypatch.setattr(joins, "TASK_ROWS", 20)
    dealt = report(fact, products=tables[1])
    assert rows_of(dealt) == expected
    assert dealt.select(F.spark_partition_id()).distinct().count() > 4


def daily_averages(fact, products):
    return reports.moving_averages(reports.daily_product_sales(fact, products))


def daily_growth(fact, products):
    return reports.sales_growth(reports.daily_product_sales(fact, products))


@pytest.mark.parametrize("report", [
    reports.daily_product_sales, reports.daily_sales_summary, reports.sales_trend, daily_averages, daily_growth,
])
def test_lines_are_dealt_out_once(spark, tables, monkeypatch, report):
    fact = facts.conform_sales(tables[0])
    expected = rows_of(report(fact, products=tables[1]))
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    monkeypatch.setattr(joins, "TASK_ROWS", 20)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dealt = report(fact, products=tables[1])
        plan = dealt._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the lines and the products' ids
        assert rows_of(dealt) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
