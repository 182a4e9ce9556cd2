"""Property tests on generated small inputs (values made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import rows_of
from shelfwise import schemas
from shelfwise.operators import changes, dimensions as dims, facts

NAMES = st.sampled_from([None, "Mug", "Cup", "mug", "Mug "])
CATS = st.sampled_from([None, "Kitchen", "Home"])
SUPPLIERS = st.sampled_from([None, 1, 2])
FEED_ROW = st.tuples(st.integers(1, 4), st.integers(0, 5), st.integers(0, 2), NAMES, CATS, SUPPLIERS)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def model_versions(rows, null_safe=False):
    """Plain-Python Type 2 replay: one row per product and day, applied in day order."""
    picked = {}
    for pid, day, minute, name, cat, sup in rows:
        load = datetime(2025, 1, 1) + timedelta(days=day, minutes=minute)
        packed = (load, name, cat, sup)
        order = tuple((v is not None, v) for v in packed)
        key = (pid, day)
        if key not in picked or order > picked[key][0]:
            picked[key] = (order, packed)
    versions, current = [], {}
    for (pid, day), (_, (load, name, cat, sup)) in sorted(picked.items()):
        vals, d = (name, cat, sup), load.date()
        if pid not in current:
            current[pid] = [pid, 1, vals, d, None]
            versions.append(current[pid])
            continue
        old = current[pid][2]
        if null_safe:
            changed = old != vals
        else:
            changed = any(a is not None and b is not None and a != b for a, b in zip(old, vals))
        if changed:
            current[pid][4] = d
            current[pid] = [pid, current[pid][1] + 1, vals, d, None]
            versions.append(current[pid])
    return sorted(((v[0], v[1], *v[2], v[3], v[4], v[4] is None) for v in versions), key=repr)


def feed_frame(spark, rows):
    data = [(pid, name, cat, sup, datetime(2025, 1, 1) + timedelta(days=day, minutes=minute))
            for pid, day, minute, name, cat, sup in rows]
    return spark.createDataFrame(data, schemas.STAGING_PRODUCTS)


@SETTINGS
@given(rows=st.lists(FEED_ROW, min_size=1, max_size=14), null_safe=st.booleans())
def test_type2_fold_matches_model(spark, rows, null_safe):
    versions = dims.replay_feeds(feed_frame(spark, rows), "product_id", dims.PRODUCT_TRACKED, null_safe=null_safe)
    got = rows_of(versions.select("product_id", "version", *dims.PRODUCT_TRACKED, "effective_date",
                                  "expiration_date", "is_current"))
    assert got == model_versions(rows, null_safe)
    per_key = {}
    for r in got:
        per_key.setdefault(r[0], []).append(r)
    for history in per_key.values():
        assert sum(1 for r in history if r[-1]) == 1
        ordered = sorted(history, key=lambda r: r[1])
        for earlier, later in zip(ordered, ordered[1:]):
            assert earlier[-2] == later[-3]


@SETTINGS
@given(rows=st.lists(FEED_ROW, min_size=1, max_size=14), split=st.integers(1, 5))
def test_feeds_applied_in_two_steps_equal_one_replay(spark, rows, split):
    frame = feed_frame(spark, rows)
    cut = date(2025, 1, 1) + timedelta(days=split)
    first = dims.replay_feeds(frame, "product_id", dims.PRODUCT_TRACKED, before=cut)
    later = dims.reduce_feed(frame.where(frame.load_date >= datetime(cut.year, cut.month, cut.day)),
                             "product_id", dims.PRODUCT_TRACKED)
    stepped = dims.apply_feeds(later, "product_id", dims.PRODUCT_TRACKED, dim=first)
    whole = dims.replay_feeds(frame, "product_id", dims.PRODUCT_TRACKED)
    assert rows_of(stepped.select(*whole.columns)) == rows_of(whole)


SALE_ROW = st.tuples(
    st.integers(1, 6),                              # transaction id
    st.sampled_from([None, 1, 2, 9]),               # product (9 is unknown)
    st.integers(0, 60),                             # load day offset
    st.sampled_from([None, -1, 0, 1, 3]),           # quantity
    st.sampled_from([None, "1.00", "2.50"]),        # price
)


def sales_frame(spark, rows):
    data = []
    for tid, pid, day, qty, price in rows:
        when = datetime(2025, 5, 1) + timedelta(days=day)
        data.append((tid, pid, when, qty, None if price is None else Decimal(price), 1, None, when))
    return spark.createDataFrame(data, schemas.STAGING_SALES)


@SETTINGS
@given(rows=st.lists(SALE_ROW, min_size=0, max_size=12))
def test_accepted_plus_orphans_is_everything(spark, rows):
    staged = sales_frame(spark, rows)
    products = spark.createDataFrame([(1, "a", "c", 1, datetime(2025, 1, 1)), (2, "b", "c", 1, datetime(2025, 1, 1))],
                                     schemas.STAGING_PRODUCTS)
    assert facts.known_products(staged, products).count() + facts.orphan_sales(staged, products).count() == len(rows)


@SETTINGS
@given(rows=st.lists(SALE_ROW, min_size=0, max_size=12))
def test_change_feed_replays_to_after(spark, rows):
    staged = sales_frame(spark, rows)
    products = spark.createDataFrame([(1, "a", "c", 1, datetime(2025, 1, 1)), (2, "b", "c", 1, datetime(2025, 1, 1))],
                                     schemas.STAGING_PRODUCTS)
    before, after = datetime(2025, 6, 1), datetime(2025, 7, 1)
    pairs = changes.snapshot_pair(staged, products, before, after)
    feed = changes.capture_changes(pairs, 1)
    old = pairs.where("before is not null").select("transaction_id", "before.*")
    new = pairs.where("after is not null").select("transaction_id", "after.*")
    assert rows_of(changes.apply_changes(old, feed)) == rows_of(new)
