"""Edge cases of the operators on small rows built here (including odd rows)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from shelfwise import schemas
from shelfwise.functions.numeric import ratio_half_up
from shelfwise.operators import audit, changes, cleansing, constraints, dimensions as dims, facts, quality, reports
from shelfwise.operators.keys import assign_surrogate_keys

D = Decimal
AS_OF = datetime(2025, 7, 1, 6, 0)


def sales(spark, rows):
    return spark.createDataFrame(rows, schemas.STAGING_SALES)


def products(spark, rows):
    return spark.createDataFrame(rows, schemas.STAGING_PRODUCTS)


def sale(tid, pid, day, qty, price, store=1, cust=None, load=None):
    sold = datetime.fromisoformat(day) if isinstance(day, str) else day
    return (tid, pid, sold, qty, None if price is None else D(price), store, cust, load or sold)


# ------------------------------------------------------------------ numerics
def test_ratio_half_up_is_exact_and_symmetric(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (5, 3), (0, 4), (7, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [D("0.13"), D("-0.13"), D("1.67"), D("0.00"), None, None]


def test_line_amount_overflow_fails(spark):
    df = sales(spark, [sale(1, 1, "2025-01-01", 2, "99999999.00")])
    with pytest.raises(Exception):
        facts.conform_sales(df).collect()


# ------------------------------------------------------------------ cleansing
def test_pattern_rules_match_suffixes_only(spark):
    df = products(spark, [(i, "n", c, 1, datetime(2025, 1, 1)) for i, c in
                          enumerate(["Headphone", "lap", "Laptops", None, "Cell Phone ", "Office furn"])])
    got = [r.category for r in cleansing.standardize_by_pattern(df).orderBy("product_id").collect()]
    assert got == ["SmartPhone", "Laptop", "Laptops", None, "Cell Phone ", "Furniture"]


def test_synonyms_apply_on_run_date_only(spark):
    df = products(spark, [
        (1, "a", "Furn", 1, datetime(2025, 6, 1, 9, 30)),
        (2, "b", "Furn", 1, datetime(2025, 5, 31, 9, 30)),
        (3, "c", " electronic ", 1, datetime(2025, 6, 1, 5, 0)),
        (4, "d", "KitchenWare  ", 1, datetime(2025, 6, 1, 5, 0)),
    ])
    got = [r.category for r in cleansing.standardize_by_synonym(df, run_date=date(2025, 6, 1))
           .orderBy("product_id").collect()]
    assert got == ["Furniture", "Furn", " electronic ", "Kitchen"]


def test_repair_negatives_keeps_zero_and_null(spark):
    df = sales(spark, [sale(1, 1, "2025-01-01", -2, "-3.50"), sale(2, 1, "2025-01-01", 0, "1.00"),
                       sale(3, 1, "2025-01-01", None, None)])
    got = [(r.quantity, r.price) for r in cleansing.repair_negatives(df).orderBy("transaction_id").collect()]
    assert got == [(2, D("3.50")), (0, D("1.00")), (None, None)]


# ------------------------------------------------------------------ loads
def test_null_and_unknown_products(spark):
    s = sales(spark, [sale(1, 10, "2025-01-01", 1, "1.00"), sale(2, None, "2025-01-01", 1, "1.00"),
                      sale(3, 99, "2025-01-01", 1, "1.00"), sale(3, 99, "2025-01-01", 1, "1.00")])
    p = products(spark, [(10, "x", "c", 1, datetime(2025, 1, 1))])
    assert [r.transaction_id for r in facts.load_sales(s, p).collect()] == [1]
    assert sorted(r.transaction_id for r in facts.orphan_sales(s, p).collect()) == [2, 3, 3]
    counted = audit.audit_rejected_sales(s, p, AS_OF).first()
    assert (counted.rows_affected, counted.status) == (2, "Failed")


def test_empty_dimension_rejects_everything(spark):
    s = sales(spark, [sale(1, 10, "2025-01-01", 1, "1.00"), sale(2, None, "2025-01-01", 1, "1.00")])
    p = products(spark, [])
    assert facts.load_sales(s, p).count() == 0
    assert facts.orphan_sales(s, p).count() == 2
    assert audit.audit_invalid_values(sales(spark, []), AS_OF).first().status == "Success"


def test_invalid_values_and_validity_disagree_on_null(spark):
    s = sales(spark, [sale(1, 1, "2025-01-01", -2, "5.00"), sale(2, 1, "2025-01-01", 0, "5.00"),
                      sale(3, 1, "2025-01-01", None, "5.00")])
    assert audit.audit_invalid_values(s, AS_OF).first().rows_affected == 2
    p = products(spark, [(1, "x", "c", 1, datetime(2025, 1, 1))])
    cat = spark.createDataFrame([], schemas.PRODUCT_CATALOG)
    flagged = quality.sales_flags(s, date(2024, 1, 1), date(2025, 6, 30), quality.sales_lookup(p, cat))
    metric = quality.measure(flagged, quality.rule_named(quality.sales_rules(), "Sales Validity"), AS_OF).first()
    assert metric.metric_value == D("0.0000") and metric.status == "N/A"


def test_metrics_on_empty_input(spark):
    m = quality.measure(products(spark, []), quality.product_rules(), AS_OF).collect()
    assert [(r.metric_value, r.status, r.records_tested) for r in m] == [(None, "N/A", 0), (None, "Failed", 0)]


def test_incremental_load_takes_first_copy_and_skips_loaded(spark):
    s = sales(spark, [
        sale(1, 1, "2025-06-10", 1, "2.00", load=datetime(2025, 6, 10, 6)),
        sale(1, 1, "2025-06-10", 2, "2.00", load=datetime(2025, 6, 14, 7)),
        sale(2, 1, "2025-06-14", 3, "2.00", load=datetime(2025, 6, 14, 7)),
        sale(2, 1, "2025-06-14", 5, "1.00", load=datetime(2025, 6, 14, 9)),
        sale(3, 1, "2025-06-14", None, "1.00", load=datetime(2025, 6, 14, 8)),
        sale(3, 1, "2025-06-14", 4, "1.00", load=datetime(2025, 6, 14, 8)),
    ])
    p = products(spark, [(1, "x", "c", 1, datetime(2025, 1, 1))])
    got = rows_of(facts.incremental_sales(s, p, datetime(2025, 6, 14, 5), datetime(2025, 6, 15, 5)))
    assert got == [(2, 1, 1, date(2025, 6, 14), D("6"), 3), (3, 1, 1, date(2025, 6, 14), None, None)]
    everything = facts.incremental_sales(s, p, None, datetime(2025, 6, 15, 5))
    assert everything.count() == 3


def test_latest_copy_ties(spark):
    s = sales(spark, [
        sale(1, 1, "2025-01-01", 1, "2.00", load=datetime(2025, 1, 2)),
        sale(1, 1, "2025-01-01", 3, "2.00", load=datetime(2025, 1, 2)),
        sale(1, 1, "2025-01-01", 9, None, load=datetime(2025, 1, 2)),
    ])
    assert facts.latest_copy(s).first().quantity == 3


# -------------------------------------------------------------- dimensions
def _feed(spark, rows):
    return products(spark, [(pid, name, cat, sup, datetime.fromisoformat(ts)) for pid, name, cat, sup, ts in rows])


def test_scd2_versions_and_rerun(spark):
    staged = _feed(spark, [
        (1, "Mug", "Kitchen", 1, "2025-01-01 05:00"),
        (1, "Mug", "Kitchen", 2, "2025-02-01 05:00"),   # supplier-only change
        (1, "Cup", "Kitchen", 2, "2025-03-01 05:00"),
        (1, "Cup", "Kitchen", 3, "2025-04-01 05:00"),
        (2, None, "Kitchen", 1, "2025-01-01 05:00"),
        (2, "Bowl", "Kitchen", 1, "2025-02-01 05:00"),  # NULL -> value is no change by default
        (3, "Old", "A", 1, "2025-01-01 05:00"),
        (3, "New", "A", 1, "2025-01-01 05:10"),          # conflicting rows: the later load wins
    ])
    versions = dims.replay_feeds(staged, "product_id", dims.PRODUCT_TRACKED).orderBy("product_id", "version")
    got = [(r.product_id, r.version, r.product_name, r.supplier_id, r.effective_date, r.expiration_date,
            r.is_current) for r in versions.collect()]
    assert got == [
        (1, 1, "Mug", 1, date(2025, 1, 1), date(2025, 2, 1), False),
        (1, 2, "Mug", 2, date(2025, 2, 1), date(2025, 3, 1), False),
        (1, 3, "Cup", 2, date(2025, 3, 1), date(2025, 4, 1), False),
        (1, 4, "Cup", 3, date(2025, 4, 1), None, True),
        (2, 1, None, 1, date(2025, 1, 1), None, True),
        (3, 1, "New", 1, date(2025, 1, 1), None, True),
    ]
    safe = dims.replay_feeds(staged, "product_id", dims.PRODUCT_TRACKED, null_safe=True)
    assert safe.where("product_id = 2").count() == 2
    last = dims.reduce_feed(staged.where("load_date >= '2025-04-01'"), "product_id", dims.PRODUCT_TRACKED)
    again = dims.apply_feeds(last, "product_id", dims.PRODUCT_TRACKED, dim=versions)
    assert rows_of(again) == rows_of(versions)
    skipped = dims.apply_feeds(last, "product_id", dims.PRODUCT_TRACKED, dim=versions, applied_through="2025-04-01")
    assert rows_of(skipped) == rows_of(versions)


def test_scd2_single_feed_steps_agree_with_apply(spark):
    staged = _feed(spark, [
        (1, "Mug", "Kitchen", 1, "2025-01-01 05:00"),
        (2, "Pan", "Kitchen", 1, "2025-01-01 05:00"),
        (1, "Mug", "Kitchen", 2, "2025-02-01 05:00"),
        (2, "Pan", "Kitchen", 1, "2025-02-01 05:00"),
        (4, "Jar", "Kitchen", 1, "2025-02-01 05:00"),
    ])
    dim = dims.replay_feeds(staged, "product_id", dims.PRODUCT_TRACKED, before=date(2025, 2, 1))
    feed = dims.feed_on(staged, "product_id", dims.PRODUCT_TRACKED, date(2025, 2, 1))
    expired = dims.expire_changed(dim, feed, "product_id", dims.PRODUCT_TRACKED, date(2025, 2, 1))
    new = dims.new_versions(dim, feed, "product_id", dims.PRODUCT_TRACKED, date(2025, 2, 1))
    members = dims.new_members(dim, feed, "product_id", dims.PRODUCT_TRACKED, date(2025, 2, 1))
    assert [r.product_id for r in expired.collect()] == [1]
    assert [(r.product_id, r.version) for r in new.collect()] == [(1, 2)]
    assert [r.product_id for r in members.collect()] == [4]
    untouched = dim.join(expired.select("product_id", "version"), ["product_id", "version"], "left_anti")
    stepwise = untouched.unionByName(expired).unionByName(new).unionByName(members)
    full = dims.replay_feeds(staged, "product_id", dims.PRODUCT_TRACKED)
    assert rows_of(stepwise.select(*full.columns)) == rows_of(full)


def test_point_in_time_is_half_open(spark):
    staged = _feed(spark, [(1, "A", "c", 1, "2025-01-01 05:00"), (1, "B", "c", 1, "2025-02-01 05:00")])
    versions = dims.replay_feeds(staged, "product_id", dims.PRODUCT_TRACKED)
    assert dims.valid_on(versions, "2025-02-01").first().product_name == "B"
    assert dims.valid_on(versions, "2025-01-31").first().product_name == "A"
    assert dims.valid_on(versions, "2024-12-31").count() == 0


def test_date_dimension(spark):
    s = sales(spark, [sale(1, 1, "2023-10-01 10:00", 1, "1.00"), sale(2, 1, "2023-10-04 10:00", 1, "1.00")])
    inv = spark.createDataFrame([(1, 1, 1, datetime(2023, 10, 4, 22), 5, None)], schemas.STAGING_INVENTORY)
    got = dims.build_date_dim(["sale_date", "inventory_date"], [s, inv]).orderBy("date").collect()
    assert [(r.date_key, r.day_of_week, r.day_name, r.month_name, r.quarter, r.is_weekend) for r in got] == [
        (20231001, 1, "Sunday", "October", 4, True), (20231004, 4, "Wednesday", "October", 4, False)]
    existing = dims.build_date_dim(["sale_date"], [s.where("transaction_id = 1")])
    assert dims.build_date_dim(["sale_date"], [s], existing=existing).count() == 1


# ------------------------------------------------------------------ reports
def test_trend_gaps_zero_and_tiny_values(spark):
    fact = spark.createDataFrame([
        (1, 1, 1, date(2025, 1, 1), D("0.01"), 1),
        (2, 1, 1, date(2025, 1, 2), D("0.02"), 1),
        (3, 1, 1, date(2025, 1, 12), D("0.00"), 1),
        (4, 1, 1, date(2025, 1, 13), D("5.00"), 1),
    ], schemas.FACT_SALES)
    got = [(r.moving_avg_7_day, r.sales_growth_rate) for r in reports.sales_trend(fact).orderBy("date").collect()]
    assert got == [(D("0.01"), None), (D("0.02"), D("1.0000")), (D("0.01"), D("-1.0000")), (D("1.26"), None)]


def test_summary_since_midnight_rule():
    assert reports.first_day_on_or_after(datetime(2025, 6, 30, 0, 0), 1) == date(2025, 6, 29)
    assert reports.first_day_on_or_after(datetime(2025, 6, 30, 6, 0), 1) == date(2025, 6, 30)


def test_summary_average_price(spark):
    fact = spark.createDataFrame([
        (1, 1, 1, date(2025, 6, 28), D("10.00"), 3),
        (2, 1, None, date(2025, 6, 28), D("5.00"), 0),
    ], schemas.FACT_SALES)
    got = rows_of(reports.daily_sales_summary(fact).select("store_id", "average_unit_price", "day_of_week",
                                                           "is_weekend"))
    assert got == [(1, D("3.33"), "Saturday", True), (None, None, "Saturday", True)]


def test_mask_email(spark):
    # Addresses made up for the test.
    df = spark.createDataFrame([("ann@example.org",), (None,), ("",), (" Émile@x.org",)], "email string")
    from shelfwise.functions.text import mask_email

    got = [r[0] for r in df.select(mask_email(F.col("email"))).collect()]
    assert got == ["aXXX@XXXX.com", None, "XXX@XXXX.com", " XXX@XXXX.com"]


# ------------------------------------------------------------------ checks
def test_key_and_column_checks(spark):
    s = sales(spark, [sale(1, 1, "2025-01-01", 1, "1.00"), sale(1, 1, "2025-01-01", 1, "1.00"),
                      sale(None, 5, "2025-01-01", 1, "1.00"), sale(2, 5, "2025-01-01", 1, "1.00")])
    assert rows_of(constraints.check_primary_key(s, ["transaction_id"])) == [(1, 2), (None, 1)]
    p = products(spark, [(1, "x" * 101, "c" * 50, None, datetime(2025, 1, 1))])
    assert rows_of(constraints.check_foreign_key(s, p, "product_id")) == [(5, 2)]
    checked = {r.column_name: (r.null_violations, r.length_violations)
               for r in constraints.check_columns(p, schemas.STAGING_PRODUCT_RULES).collect()}
    assert checked["product_name"] == (0, 1) and checked["category"] == (0, 0)
    assert constraints.check_columns(products(spark, []), schemas.STAGING_PRODUCT_RULES).count() == 5


# ------------------------------------------------------------------ changes
def test_change_feed_replays_to_after_snapshot(spark):
    s = sales(spark, [
        sale(1, 1, "2025-05-01", 1, "1.00", load=datetime(2025, 5, 1)),
        sale(2, 1, "2025-05-01", 1, "1.00", load=datetime(2025, 5, 1)),
        sale(2, 1, "2025-05-01", None, "1.00", load=datetime(2025, 6, 2)),
        sale(3, 1, "2025-06-03", 1, "1.00", load=datetime(2025, 6, 3)),
        sale(4, 7, "2025-05-01", 1, "1.00", load=datetime(2025, 5, 1)),
        sale(4, 1, "2025-05-01", 1, "1.00", load=datetime(2025, 6, 5)),
    ])
    p = products(spark, [(1, "x", "c", 1, datetime(2025, 1, 1))])
    b, a = datetime(2025, 6, 1), datetime(2025, 7, 1)
    feed = changes.sales_changes(s, p, b, a, 1)
    ops = sorted((r.transaction_id, r.operation) for r in feed.collect())
    assert ops == [(2, "update_after"), (2, "update_before"), (3, "insert"), (4, "insert")]
    pairs = changes.snapshot_pair(s, p, b, a)
    before = pairs.where("before is not null").select("transaction_id", "before.*")
    after = pairs.where("after is not null").select("transaction_id", "after.*")
    assert rows_of(changes.apply_changes(before, feed)) == rows_of(after)


# ------------------------------------------------------------------ keys
def test_surrogate_keys_are_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b")).repartition(7)
    keyed = assign_surrogate_keys(df, "k", [F.col("a"), F.col("b")], start=1000)
    got = keyed.orderBy("k").collect()
    assert [r.k for r in got] == list(range(1001, 2001))
    assert [(r.a, r.b) for r in got] == sorted((r.a, r.b) for r in df.collect())


def test_top_k_per_group_equals_single_window(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), F.col("id").alias("item"), ((F.col("id") * 7919) % 1000).alias("score")
    )
    order = [F.col("score").desc(), F.col("item").asc()]
    got = reports.top_k_per_group(df, ["g"], order, 10, "item", buckets=16)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 10")
    assert rows_of(got.select("g", "item", "score", "rank")) == rows_of(want.select("g", "item", "score", "rank"))


def test_conform_fills_defaults_and_fails_on_bad_values(spark):
    from shelfwise.sources.staging import conform, stage_rows

    raw = spark.createDataFrame([("7", "12.345", None)], "transaction_id string, price string, load_date timestamp_ntz")
    staged = stage_rows(raw, schemas.STAGING_SALES, AS_OF).first()
    assert staged.transaction_id == 7 and staged.price == D("12.35") and staged.load_date == AS_OF
    assert staged.product_id is None
    defaults = {"quantity": F.lit(1)}
    assert conform(raw, schemas.STAGING_SALES, defaults).first().quantity == 1
    bad = spark.createDataFrame([("x7",)], "transaction_id string")
    with pytest.raises(Exception):
        conform(bad, schemas.STAGING_SALES).collect()


def test_profile_completeness_counts_nulls_only(spark):
    df = products(spark, [(1, None, "", 1, datetime(2025, 1, 1)), (2, " ", None, 1, datetime(2025, 1, 1))])
    row = constraints.profile_completeness(df, {"missing_names": "product_name", "missing_categories": "category"})
    assert tuple(row.first()) == (1, 1, 2)
    empty = constraints.profile_completeness(products(spark, []), {"missing_names": "product_name"})
    assert tuple(empty.first()) == (0, 0)


def test_sales_metrics_on_empty_input(spark):
    cat = spark.createDataFrame([], schemas.PRODUCT_CATALOG)
    lookup = quality.sales_lookup(products(spark, []), cat)
    flagged = quality.sales_flags(sales(spark, []), date(2024, 1, 1), date(2025, 6, 30), lookup)
    rows = quality.measure(flagged, quality.sales_rules(), AS_OF).collect()
    assert len(rows) == 7
    assert all(r.records_tested == 0 and r.invalid_records == 0 and r.metric_value is None for r in rows)
    assert {r.status for r in rows} == {"N/A", "Failed"}


def test_stock_load_one_row_per_count_with_versioned_product(spark):
    staged = products(spark, [(1, "Mug", "Kitchen", 1, datetime(2025, 1, 1)),
                              (1, "Cup", "Kitchen", 1, datetime(2025, 2, 1)),
                              (1, "Cup", "Kitchen", 1, datetime(2025, 2, 1))])
    counts = spark.createDataFrame([(10, 1, 5, datetime(2025, 6, 14, 22), 7, date(2025, 6, 15)),
                                    (11, 9, 5, datetime(2025, 6, 14, 22), 3, date(2025, 6, 15))],
                                   schemas.STAGING_INVENTORY)
    catalog = spark.createDataFrame([(1, "C1", D("2.00"), 12)], schemas.PRODUCT_CATALOG)
    got = facts.load_inventory(counts, staged, catalog, date(2025, 6, 15)).collect()
    assert [(r.inventory_id, r.quantity_on_hand, r.reorder_level) for r in got] == [(10, 7, 12)]


def test_audit_clock_read_before_and_after_the_write(spark):
    ticks = iter([datetime(2025, 1, 1, 5, 0), datetime(2025, 1, 1, 5, 7)])
    logged = []
    rows = spark.range(3)
    written = audit.run_audited(spark, "job", rows, write=lambda df: df.write.format("noop").mode("overwrite").save(),
                                log=logged.append, as_of=AS_OF, clock=lambda: next(ticks))
    entry = logged[0].first()
    assert written == 3 and entry.rows_affected == 3 and entry.status == "Success"
    assert (entry.start_time, entry.end_time, entry.as_of) == (datetime(2025, 1, 1, 5, 0), datetime(2025, 1, 1, 5, 7),
                                                              AS_OF)


def test_duplicate_emails_ignore_case_and_surrounding_white_space(spark):
    # Addresses made up for the test.
    customers = spark.createDataFrame(
        [(1, "a", "Ann@Example.org", None), (2, "b", "\tann@example.org ", None), (3, "c", "ann @example.org", None),
         (4, "d", "  ", None), (5, "e", None, None), (6, "f", "", None)],
        schemas.DIM_CUSTOMER,
    )
    got = rows_of(reports.duplicate_customer_emails(customers))
    assert got == [("ann@example.org", 2, (1, 2))]


def test_category_rules_from_a_table(spark):
    rules = [("phone", True, "Phones"), ("headphone", True, "Audio"), ("phone", False, "Telephones"), ("tv", False, "Screens"), (None, True, "x")]
    rules += [(f"made up {k}", k % 2 == 0, f"Group {k}") for k in range(2000)]
    cases = {"Phone  ": "Telephones", "Smart Phone": "Phones", "my HEADPHONE": "Audio", "tv": "Screens", "old tv": "old tv",
             "": "", None: None, "very made up 10": "Group 10", "very made up 11": "very made up 11"}
    rows = spark.createDataFrame([(k, c, "clash") for k, c in enumerate(cases)] * 2, "id int, category string, standard_name string")
    got = cleansing.standardize_by_rules(rows, spark.createDataFrame(rules, "spelling string, is_suffix boolean, standard string"))
    assert got.columns == rows.columns
    assert sorted((r.id, r.category) for r in got.collect()) == sorted(list(enumerate(cases.values())) * 2)
