"""Golden tests on the classic five-sale, four-product sample and twelve sample metric rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from helpers import rows_of
from shelfwise import schemas
from shelfwise.operators import audit, cleansing, constraints, dimensions as dims, facts, quality, reports

D = Decimal
AS_OF = datetime(2023, 10, 5, 6, 0)

# Sample sales: transaction, product, sale day, quantity, price, store, customer.
SALES = [
    (1, 101, "2023-10-01", 2, "25.50", 1, 500),
    (2, 102, "2023-10-01", 1, "45.00", 1, 501),
    (3, 101, "2023-10-02", 3, "25.50", 2, 502),
    (4, 103, "2023-10-03", 1, "30.00", 1, 503),
    (5, 102, "2023-10-04", 2, "45.00", 3, 504),
]
# Sample products: id, name, category, supplier.
PRODUCTS = [
    (101, "Laptop", "Electronics", 1),
    (102, "Smartphone", "Electronics", 1),
    (103, "Desk Chair", "Furniture", 2),
    (104, "Coffee Mug", "Kitchen", 3),
]


@pytest.fixture(scope="module")
def sample(spark):
    sales = spark.createDataFrame(
        [(t, p, datetime.fromisoformat(d), q, D(pr), st, c, AS_OF) for t, p, d, q, pr, st, c in SALES],
        schemas.STAGING_SALES,
    )
    products = spark.createDataFrame([(*r, AS_OF) for r in PRODUCTS], schemas.STAGING_PRODUCTS)
    return sales, products


def test_monthly_report(sample):
    sales, products = sample
    fact = facts.load_sales(sales, products)
    assert [r.total_amount for r in fact.orderBy("transaction_id").collect()] == [
        D("51.00"), D("45.00"), D("76.50"), D("30.00"), D("90.00")]
    assert rows_of(reports.monthly_report(fact)) == [(2023, 10, D("292.50"), 9)]


def test_date_dimension(sample):
    sales, _ = sample
    inventory = sales.sparkSession.createDataFrame([], schemas.STAGING_INVENTORY)
    got = dims.build_date_dim(["sale_date", "inventory_date"], [sales, inventory]).orderBy("date_key").collect()
    assert [r.date_key for r in got] == [20231001, 20231002, 20231003, 20231004]
    assert [r.day_of_week for r in got] == [1, 2, 3, 4]
    assert {r.quarter for r in got} == {4}
    assert [r.is_weekend for r in got] == [True, False, False, False]


def test_checks_on_clean_sample(sample):
    sales, products = sample
    counts = [audit.audit_rejected_sales(sales, products, AS_OF).first(),
              audit.audit_missing_references(sales, products, AS_OF).first(),
              audit.audit_invalid_values(sales, AS_OF).first()]
    assert [(r.rows_affected, r.status) for r in counts] == [(0, "Failed"), (0, "Warning"), (0, "Success")]
    assert facts.orphan_sales(sales, products).count() == 0
    profile = constraints.profile_completeness(
        products, {"missing_product_names": "product_name", "missing_categories": "category"}).first()
    assert tuple(profile) == (0, 0, 4)
    metrics = {r.metric_name: (r.metric_value, r.status) for r in quality.measure(
        products, quality.product_rules(), AS_OF).collect()}
    assert metrics["Product Completeness"] == (D("100.0000"), "N/A")
    catalog = sales.sparkSession.createDataFrame([], schemas.PRODUCT_CATALOG)
    flagged = quality.sales_flags(sales, date(2023, 1, 1), date(2023, 12, 31), quality.sales_lookup(products, catalog))
    validity = quality.measure(flagged, quality.rule_named(quality.sales_rules(), "Sales Validity"), AS_OF).first()
    assert (validity.metric_value, validity.status) == (D("100.0000"), "N/A")


def test_cleansing_changes_nothing(sample):
    sales, products = sample
    assert rows_of(cleansing.standardize_by_synonym(products, run_date=AS_OF.date())) == rows_of(products)
    assert rows_of(cleansing.standardize_by_pattern(products)) == rows_of(products)
    assert rows_of(cleansing.repair_negatives(sales)) == rows_of(sales)


def test_sales_trend(sample):
    sales, products = sample
    trend = reports.sales_trend(facts.load_sales(sales, products))
    got = rows_of(trend.select("product_id", "date", "moving_avg_7_day", "moving_avg_30_day", "sales_growth_rate"))
    assert got == rows_of(sales.sparkSession.createDataFrame([
        (101, date(2023, 10, 1), D("51.00"), D("51.00"), None),
        (101, date(2023, 10, 2), D("63.75"), D("63.75"), D("0.5000")),
        (102, date(2023, 10, 1), D("45.00"), D("45.00"), None),
        (102, date(2023, 10, 4), D("67.50"), D("67.50"), D("1.0000")),
        (103, date(2023, 10, 3), D("30.00"), D("30.00"), None),
    ], "product_id long, date date, a decimal(10,2), b decimal(10,2), g decimal(10,4)"))


# Sample metric rows: value, threshold, records tested, invalid records, expected status and error %.
METRICS = [
    ("99.82", "99.50", 12547, 23, "Passed", "0.18"),
    ("100.00", "99.90", 458721, 0, "Passed", "0.00"),
    ("98.67", "99.00", 458721, 6124, "Failed", "1.34"),
    ("99.95", "99.80", 458721, 225, "Passed", "0.05"),
    ("100.00", "100.00", 12458, 0, "Passed", "0.00"),
    ("0.15", "0.50", 87542, 132, "Failed", "0.15"),
    ("99.40", "99.00", 458721, 2752, "Passed", "0.60"),
    ("100.00", "100.00", 458721, 0, "Passed", "0.00"),
    ("95.50", "98.00", 30, 1, "Failed", "3.33"),
    ("99.90", "99.50", 458721, 458, "Passed", "0.10"),
    ("92.30", "90.00", 87542, 6754, "Passed", "7.72"),
    ("97.80", "95.00", 12458, 277, "Passed", "2.22"),
]


def test_metric_status_and_error_percentage(spark):
    rows = [
        (i, datetime(2023, 10, 4, 6), "Category", f"Metric {i}", D(v), D(t), "System", None, None, None, n, bad)
        for i, (v, t, n, bad, _, _) in enumerate(METRICS)
    ]
    metrics = spark.createDataFrame(rows, schemas.QUALITY_METRICS)
    shown = quality.quality_dashboard(metrics, AS_OF).collect()
    got = {r.metric_name: (r.status, r.error_percentage) for r in shown}
    for i, (_, _, _, _, status, error) in enumerate(METRICS):
        assert got[f"Metric {i}"] == (status, D(error))
    assert [r.status for r in shown[:3]] == ["Failed", "Failed", "Failed"]
