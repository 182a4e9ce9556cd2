"""Physical plans stay JVM-side and never pair rows blindly."""

from __future__ import annotations

import pytest

from helpers import data_dir, job

BATCH_JOBS = [
    "monthly_report", "sales_trend_load", "daily_summary_load", "store_monthly_revenue", "category_monthly_revenue",
    "supplier_revenue_point_in_time", "weekend_sales_share", "top_products_by_month", "price_deviation_report",
    "customer_purchase_summary", "deduplicated_sales", "resent_transaction_corrections", "staging_reconciliation",
    "late_load_report", "orphan_product_references", "metric_price_consistency", "metric_reference_validity",
    "metric_category_accuracy", "metric_postal_accuracy", "metric_on_time_loads", "product_dimension_refresh",
    "supplier_dimension_refresh", "expire_changed_products", "new_product_versions", "products_as_of_date",
    "sales_change_capture", "approx_sale_amount_quantiles", "approx_frequent_products", "days_of_stock_cover",
    "stock_below_reorder", "duplicate_customer_emails", "trend_rows_to_refresh", "date_dimension_load",
    "supplier_scorecard", "dead_stock_report", "store_stock_position",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_blind_pairing(spark, name):
    plan = plan_text(job(name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scans_read_only_needed_columns(spark, capsys):
    df = job("monthly_report")(spark, data_dir("sf0.001"))
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    sales_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "sale_date" in line]
    assert sales_schema and "customer_id" not in sales_schema[0] and "load_date" not in sales_schema[0]


def test_date_filter_reaches_the_scan(spark, capsys):
    df = job("trend_rows_to_refresh")(spark, data_dir("sf0.001"))
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "load_date" in line]
    assert pushed


def test_catalog_lists_runnable_jobs():
    from shelfwise.plans.catalog import jobs

    catalog = jobs()
    assert "monthly_report" in catalog and "daily_warehouse_run" in catalog
    assert "capture_batches" not in catalog and "run_nightly" not in catalog
