"""The shared work folder and the warehouse's storage helpers."""

from __future__ import annotations

from shelfwise import session
from shelfwise.sources.warehouse import Warehouse


def test_shared_dir_follows_the_session(spark):
    folder = session.shared_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = session.new_run_dir(spark, "job"), session.new_run_dir(spark, "job")
    assert first != second and first.startswith(folder) and second.startswith(folder)


def test_settings_applied(spark):
    session.configure(spark)
    for key, value in session.SESSION_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_warehouse_exists_and_partition_replace(spark):
    wh = Warehouse.fresh(spark, "test_storage")
    assert not wh.exists("t")
    wh.append(spark.range(4).selectExpr("id", "id % 2 as part"), "t", partition_by=["part"])
    assert wh.exists("t")
    wh.replace_partitions(spark.range(10, 13).selectExpr("id", "1 as part"), "t", ["part"])
    got = sorted((r.id, r.part) for r in wh.read("t").collect())
    assert got == [(0, 0), (2, 0), (10, 1), (11, 1), (12, 1)]


def test_hourly_revenue_keeps_store_hours_in_any_time_zone(spark):
    from datetime import datetime
    from decimal import Decimal

    from shelfwise import schemas
    from shelfwise.sources.warehouse import Warehouse
    from shelfwise.streaming import sales

    wh = Warehouse.fresh(spark, "test_hours")
    times = [datetime(2025, 3, 30, 2, 15, 7, 500), datetime(2025, 3, 30, 2, 59, 59, 999999), datetime(2025, 3, 30, 3, 0)]
    rows = [(k, 1, t, 1, Decimal("2.00"), 1, None, t) for k, t in enumerate(times)]
    spark.createDataFrame(rows, schemas.STAGING_SALES).write.parquet(wh.path("landing"))
    products = spark.createDataFrame([(1, "Mug", "Kitchen", 1, times[0])], schemas.STAGING_PRODUCTS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off
    try:
        sales.start_hourly_store_revenue(spark, wh.path("landing"), products, wh)
        got = {(r.hour_start, r.lines) for r in sales.read_hourly_store_revenue(wh).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {(datetime(2025, 3, 30, 2), 2), (datetime(2025, 3, 30, 3), 1)}
