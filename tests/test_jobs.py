"""Jobs that write: failure handling, retries, partition replacement, pruning and snapshots."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, rows_of
from shelfwise import schemas
from shelfwise.operators import audit, changes as change_ops, demand, dimensions as dims, facts
from shelfwise.operators.keys import number_unseen
from shelfwise.plans import changes, checks, dimensions, history, loads, nightly, quality, reports
from shelfwise.sources.runs import Runs, run_key
from shelfwise.sources.warehouse import Warehouse

SMALL = "sf0.001"


def test_failed_audited_write_logs_and_leaves_table(spark):
    wh = Warehouse.fresh(spark, "test_failed_write")
    good = spark.createDataFrame([(1, 1, 1, date(2025, 1, 1), Decimal("1.00"), 1)], schemas.FACT_SALES)
    audit.run_audited(spark, "job", good, lambda df: wh.append(df, "fact"), lambda df: wh.append(df, "audit"),
                      datetime(2025, 1, 1))
    # A row whose amount overflows decimal(10,2): the write must fail as a whole.
    staged = spark.createDataFrame(
        [(2, 1, datetime(2025, 1, 2), 5, Decimal("99999999.00"), 1, None, datetime(2025, 1, 2))],
        schemas.STAGING_SALES,
    )
    with pytest.raises(Exception):
        audit.run_audited(spark, "job", facts.conform_sales(staged), lambda df: wh.append(df, "fact"),
                          lambda df: wh.append(df, "audit"), datetime(2025, 1, 2))
    assert wh.read("fact").count() == 1
    log = sorted((r.status, r.rows_affected) for r in wh.read("audit").collect())
    assert log == [("Failed", 0), ("Success", 1)]


def test_incremental_retry_adds_nothing(spark):
    wh = Warehouse.fresh(spark, "test_incremental")
    first = loads.incremental_sales_load(spark, data_dir("sf0.01"), warehouse=wh).count()
    loads.incremental_sales_load(spark, data_dir("sf0.01"), warehouse=wh)
    assert wh.read("fact_sales").count() == first > 0
    assert [r.rows_affected for r in wh.read("etl_audit").collect()] == [first, first]


def test_incremental_replay_equals_one_deduplicated_load(spark):
    replay = loads.incremental_load_replay(spark, data_dir(SMALL))
    assert replay.groupBy("transaction_id").count().where("count > 1").count() == 0
    s = spark.read.parquet(f"{data_dir(SMALL)}/staging_sales.parquet")
    p = spark.read.parquet(f"{data_dir(SMALL)}/staging_products.parquet")
    audit_log = spark.read.parquet(f"{data_dir(SMALL)}/etl_audit.parquet")
    last = audit_log.where("job_name = 'load_sales_daily' and status = 'Success'").agg(F.max("as_of")).first()[0]
    once = facts.conform_sales(facts.earliest_copy(facts.loaded_between(facts.known_products(s, p), None, last)))
    assert rows_of(replay.drop("loaded_as_of")) == rows_of(once)


def test_day_rerun_replaces_only_its_day(spark):
    got = loads.sales_load_day_rerun(spark, data_dir(SMALL), runs=3)
    s = spark.read.parquet(f"{data_dir(SMALL)}/staging_sales.parquet")
    p = spark.read.parquet(f"{data_dir(SMALL)}/staging_products.parquet")
    day = facts.load_sales(s.where(F.to_date("load_date") == F.lit("2025-03-10").cast("date")), p)
    assert rows_of(got) == rows_of(day)


def _scan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_clustered_summary_prunes_by_date(spark, capsys):
    summary = reports.clustered_summary_write(spark, data_dir(SMALL))
    one_day = summary.where(F.col("date") == F.lit("2025-06-01").cast("date"))
    plan = _scan_text(one_day, capsys)
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and "2025-06-01" in partition_filters[0]
    assert one_day.count() == summary.where("date = date'2025-06-01'").count() > 0


def test_change_feed_reads_only_requested_batches(spark, capsys):
    feed = changes.read_change_feed(spark, data_dir(SMALL), from_batch=2)
    assert {r.batch_id for r in feed.select("batch_id").distinct().collect()} <= {2}
    plan = _scan_text(feed, capsys)
    partition_filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and "batch_id" in partition_filters[0]


def test_product_refresh_matches_brute_force_and_is_idempotent(spark):
    staged = spark.read.schema(schemas.STAGING_PRODUCTS).parquet(f"{data_dir('odd')}/staging_products.parquet")
    from shelfwise.operators.cleansing import cleanse_categories

    clean = cleanse_categories(staged)
    versions = dims.replay_feeds(clean, "product_id", dims.PRODUCT_TRACKED)
    # Brute force: replay feed by feed on the driver over the small table.
    rows = clean.withColumn("d", F.to_date("load_date")).collect()
    by_key = {}
    for r in rows:
        key = (r.product_id, r.d)
        packed = (r.load_date, r.product_name, r.category, r.supplier_id)
        order = tuple((v is not None, v) for v in packed)
        if key not in by_key or order > by_key[key][0]:
            by_key[key] = (order, packed)
    expected, current = [], {}
    for (pid, d), (_, (_, name, cat, sup)) in sorted(by_key.items()):
        vals = (name, cat, sup)
        if pid not in current:
            current[pid] = [1, d, vals, None, pid]
            expected.append(current[pid])
        else:
            cur = current[pid]
            if any(a is not None and b is not None and a != b for a, b in zip(cur[2], vals)):
                cur[3] = d
                current[pid] = [cur[0] + 1, d, vals, None, pid]
                expected.append(current[pid])
    want = sorted(((pid_of(v), v[0], *v[2], v[1], v[3]) for v in expected), key=repr)
    got = sorted(((r.product_id, r.version, r.product_name, r.category, r.supplier_id, r.effective_date,
                   r.expiration_date) for r in versions.collect()), key=repr)
    assert got == want and versions.where("is_current").count() == len(current)
    again = dims.apply_feeds(dims.reduce_feed(clean, "product_id", dims.PRODUCT_TRACKED), "product_id",
                             dims.PRODUCT_TRACKED, dim=versions,
                             applied_through=clean.agg(F.max(F.to_date("load_date"))).first()[0])
    assert rows_of(again) == rows_of(versions)


def pid_of(version: list) -> int:
    return version[4]


def test_published_snapshot_is_readable(spark):
    refreshed = dimensions.product_dimension_refresh(spark, data_dir(SMALL))
    assert refreshed.groupBy("product_id", "version").count().where("count > 1").count() == 0
    assert refreshed.where("is_current").groupBy("product_id").count().where("count > 1").count() == 0


def test_stage_rows_stamps_missing_load_time(spark):
    staged = loads.stage_sales_rows(spark, data_dir("odd"))
    assert staged.where("load_date is null").count() == 0
    assert staged.count() == spark.read.parquet(f"{data_dir('odd')}/staging_sales.parquet").count()


def test_stage_rows_refuses_a_delivery_without_a_column(spark, tmp_path):
    sales = spark.read.parquet(f"{data_dir(SMALL)}/staging_sales.parquet")
    sales.drop("quantity").write.parquet(str(tmp_path / "delivered"))
    with pytest.raises(ValueError, match="quantity"):
        loads.stage_sales_rows(spark, data_dir(SMALL), delivered=str(tmp_path / "delivered"))


def test_writing_jobs_return_no_rows_for_a_day_without_data(spark, tmp_path):
    for name in ["staging_sales", "staging_products", "staging_inventory", "product_catalog", "etl_audit"]:
        rows = spark.read.parquet(f"{data_dir(SMALL)}/{name}.parquet")
        rows.where("false").write.parquet(str(tmp_path / f"{name}.parquet"))
    for run in [loads.audited_sales_load, loads.incremental_sales_load, loads.inventory_load, reports.daily_summary_load,
                reports.sales_trend_load, changes.sales_change_capture, checks.orphan_sales]:
        full, none = run(spark, data_dir(SMALL)), run(spark, str(tmp_path))
        assert none.columns == full.columns
        assert none.collect() == []


def test_rerun_without_rows_clears_its_day(spark):
    wh = Warehouse.fresh(spark, "test_clear_day")
    rows = spark.createDataFrame([(1,), (2,)], "id int")
    for day in (date(2025, 1, 1), date(2025, 1, 2)):
        wh.replace_partition(rows, "fact", "load_day", day)
    wh.replace_partition(rows.where("false"), "fact", "load_day", date(2025, 1, 1))
    assert rows_of(wh.read("fact")) == [(1, date(2025, 1, 2)), (2, date(2025, 1, 2))]


def test_latest_publication_wins(spark):
    wh = Warehouse.fresh(spark, "test_publish")
    assert wh.current_snapshot("dim") is None
    wh.publish_snapshot(spark.range(3), "dim")
    wh.publish_snapshot(spark.range(5), "dim")
    assert wh.current_snapshot("dim").count() == 5
    assert [r.seq for r in wh.published("dim").orderBy("seq").collect()] == [1, 2]


REPORTS = ["daily_product_sales", "fact_sales_trend", "trend_carried", "monthly_report", "fact_daily_sales_summary"]


def seen_by_readers(wh, last_night) -> dict[str, list]:
    """All that readers see of a warehouse: facts, waiting sales, reports, copies, dimensions and replayed changes."""
    runs = Runs(wh)
    seen = {name: rows_of(runs.read(name).drop("run")) for name in ["fact_sales", "fact_inventory"]}
    waiting = runs.read("quarantine_sales")  # each night lists all sales that still wait
    seen["quarantine_sales"] = rows_of(waiting.where(waiting.run == run_key(last_night)).drop("run"))
    seen |= {name: rows_of(runs.latest(name)) for name in [*REPORTS, "sales_copies"]}
    for name in ["dim_product", "dim_supplier", "dim_date"]:
        seen[name] = rows_of(wh.current_snapshot(name, notes=runs.names()))
    copy = None
    for (batch,) in runs.read("sales_changes").select("batch_id").distinct().orderBy("batch_id").collect():
        feed = runs.read("sales_changes").where(F.col("batch_id") == batch).drop("run")
        copy = change_ops.apply_changes(copy if copy is not None else feed.where("false").select("transaction_id", *change_ops.VALUE_COLUMNS), feed)
    seen["replayed changes"] = rows_of(copy)
    return seen


@pytest.mark.parametrize("folder", [SMALL, "odd"])
def test_nights_equal_one_also_after_failed_and_abandoned_ones(spark, folder):
    # The product feed of 1 June comes in between, so sales wait for their product.
    first, abandoned, last = datetime(2025, 5, 31, 6, 0), datetime(2025, 6, 20, 6, 0), datetime(2025, 7, 1, 6, 0)
    stepwise = Warehouse.fresh(spark, "test_three_nights")
    nightly.run_nightly(spark, data_dir(folder), stepwise, first)
    before = seen_by_readers(stepwise, first)
    with pytest.raises(nightly.StepFailed):
        nightly.run_nightly(spark, data_dir(folder), stepwise, abandoned, fail_at="record_metrics")
    assert seen_by_readers(stepwise, first) == before
    with pytest.raises(nightly.StepFailed):
        nightly.run_nightly(spark, data_dir(folder), stepwise, last, fail_at="load_facts")
    nightly.run_nightly(spark, data_dir(folder), stepwise, last)
    steps = stepwise.read("run_steps").count()
    nightly.run_nightly(spark, data_dir(folder), stepwise, abandoned)  # too late: its sales are in
    assert stepwise.read("run_steps").count() == steps
    once = Warehouse.fresh(spark, "test_one_night")
    nightly.run_nightly(spark, data_dir(folder), once, last)
    expected = seen_by_readers(once, last)
    for name, rows in seen_by_readers(stepwise, last).items():
        if name == "trend_carried":  # one night carries past every month, several past those they touched
            rows = [r for r in rows if r in expected[name]]
            expected[name] = [r for r in expected[name] if r in rows]
        assert rows == expected[name], name


def test_a_night_leaves_copies_of_sales_that_still_wait_alone(spark, monkeypatch):
    monkeypatch.setattr(change_ops, "BLOCK", 500)
    last = datetime(2025, 7, 1, 6, 0)  # no product record comes in that night
    wh = Warehouse.fresh(spark, "test_waiting_sales")
    for night in (last - timedelta(days=1), last):
        nightly.run_nightly(spark, data_dir(SMALL), wh, night)

    def blocks(table):
        rows = wh.read(table).where(F.col("run") == run_key(last))
        return rows.select(change_ops.block_of(F.col("transaction_id"))).where("block IS NOT NULL").distinct()

    assert blocks("quarantine_sales").join(blocks("staging_sales"), "block", "left_anti").count() > 0
    rewritten = wh.read("sales_copies/parts").where(F.col("run") == run_key(last)).select("block")
    assert rows_of(rewritten) == rows_of(blocks("staging_sales"))


def test_dashboard_order(spark):
    from shelfwise.plans import quality as quality_jobs

    rows = quality_jobs.quality_dashboard(spark, data_dir("sf0.01")).collect()
    assert rows
    keys = [(r.metric_category, 0 if r.status == "Failed" else 1, -r.metric_date.timestamp()) for r in rows]
    assert keys == sorted(keys)
    assert all(r.metric_date >= datetime(2025, 6, 24, 6, 0) for r in rows)


def test_trend_refresh_from_a_date_keeps_the_table(spark):
    wh = Warehouse.fresh(spark, "test_trend_refresh")
    full = rows_of(reports.sales_trend_load(spark, data_dir(SMALL), warehouse=wh))
    refreshed = reports.sales_trend_load(spark, data_dir(SMALL), warehouse=wh, changed_since=date(2025, 6, 14))
    assert rows_of(refreshed) == full


@pytest.mark.parametrize("late", [date(2024, 9, 1), date(2024, 1, 1)])
def test_late_feed_mends_history_as_if_on_time(spark, late):
    staged = spark.read.schema(schemas.STAGING_PRODUCTS).parquet(f"{data_dir('odd')}/staging_products.parquet")
    full = rows_of(dimensions.product_versions(staged))
    without = set(rows_of(dimensions.product_versions(staged.where(F.to_date("load_date") != F.lit(late)))))
    changed = {r[0] for r in set(full) ^ without}
    got = rows_of(dimensions.late_product_feed_merge(spark, data_dir("odd"), late=late))
    assert got == [r for r in full if r[0] in changed] != []


def test_metrics_supplied_twice_are_logged_once(spark):
    wh = Warehouse.fresh(spark, "test_metric_log")
    once = rows_of(quality.supplied_metrics_load(spark, data_dir("odd"), warehouse=wh))
    assert rows_of(quality.supplied_metrics_load(spark, data_dir("odd"), warehouse=wh)) == once


def test_keys_last_across_loads(spark):
    wh = Warehouse.fresh(spark, "test_keys")
    keys = number_unseen(wh, "keys", spark.createDataFrame([(3,), (1,)], "id long"), "key", ["id"], ["id"])
    assert rows_of(keys) == [(1, 1), (2, 3)]
    for _ in range(2):
        keys = number_unseen(wh, "keys", spark.createDataFrame([(2,), (3,), (0,)], "id long"), "key", ["id"], ["id"])
        assert rows_of(keys) == [(1, 1), (2, 3), (3, 0), (4, 2)]


def test_interleaved_layout_lets_any_filter_skip_files(spark):
    wh = Warehouse.fresh(spark, "test_interleaved")
    rows = spark.range(20_000).select(
        F.date_add(F.lit("2025-01-01").cast("date"), (F.rand(1) * 300).cast("int")).alias("day"),
        F.when(F.rand(2) < 0.3, 7).otherwise((F.rand(3) * 5000).cast("int")).alias("product"),
        F.when(F.rand(4) > 0.01, (F.rand(5) * 60).cast("long")).alias("store"))
    wh.write_interleaved(rows, "fact", ["day", "product", "store"], files=64)
    fact = wh.read("fact")
    assert rows_of(fact) == rows_of(rows)
    files = fact.groupBy(F.input_file_name()).agg(*[F.struct(F.min(c), F.max(c)).alias(c) for c in fact.columns]).collect()
    assert len(files) > 40
    for column, value in {"day": date(2025, 4, 1), "product": 2500, "store": 20}.items():
        assert sum(r[column][0] <= value <= r[column][1] for r in files) < 0.6 * len(files), column
    wh.write_interleaved(rows.where("false"), "empty", ["day"])
    assert wh.read("empty").collect() == []


def test_history_night_by_night_with_a_failure_equals_one_run(spark, monkeypatch):
    source, until = data_dir(SMALL), date(2024, 1, 9)
    once = rows_of(history.catch_up(spark, source, Warehouse.fresh(spark, "test_history"), until=until))
    wh = Warehouse.fresh(spark, "test_history")
    history.catch_up(spark, source, wh, nights_per_run=2, until=date(2024, 1, 4))
    with monkeypatch.context() as broken:
        broken.setattr(audit, "audit_rows", lambda *_: 1 / 0)  # after facts and dimensions are written
        with pytest.raises(ZeroDivisionError):
            history.catch_up(spark, source, wh, nights_per_run=3, until=until)
    wh = Warehouse(spark, wh.root)  # a new process knows the folder only
    assert rows_of(history.catch_up(spark, source, wh, nights_per_run=1, until=until)) == once

    def held():
        return {name: Runs(wh).read(name).count() for name in ["fact_sales", "fact_inventory", "held_sales", "product_feeds", "etl_audit"]}

    before = held()
    assert before["etl_audit"] == 4 * len(once)
    assert before["fact_sales"] == max(row[3] for row in once)
    assert rows_of(history.catch_up(spark, source, wh, until=until)) == once
    assert held() == before


def test_forecast_ignores_later_sales_and_beats_last_month(spark):
    s = spark.read.parquet(f"{data_dir('sf0.01')}/staging_sales.parquet")
    p = spark.read.parquet(f"{data_dir('sf0.01')}/staging_products.parquet")
    month = date(2025, 6, 1)
    rows = demand.demand_forecast(s, p, month).collect()
    error = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert error <= 0.95 * sum(abs(r.last_month_units - r.actual_units) for r in rows)
    assert error <= 0.95 * sum(abs(r.actual_units) for r in rows)
    # Every later sale goes, and a copy of each earlier one is moved past the month's start.
    past = s.where("sale_date < DATE '2025-06-01'")
    moved = past.withColumn("sale_date", F.lit(datetime(2025, 6, 9))).withColumn("load_date", F.lit(datetime(2025, 8, 1)))
    kept = past.unionByName(moved.where("transaction_id % 2 = 0"))
    other = {r.product_id: r.forecast_units for r in demand.demand_forecast(kept, p, month).collect()}
    forecast = {r.product_id: r.forecast_units for r in rows}
    assert other and all(forecast[k] == v for k, v in other.items())
