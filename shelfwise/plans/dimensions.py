"""Dimension jobs: first loads, Type 2 refreshes, single-feed steps, point-in-time views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.functions import dates as D
from shelfwise.operators import dimensions as dims
from shelfwise.operators.cleansing import cleanse_categories
from shelfwise.plans import params
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse

PRODUCT_COLUMNS = schemas.DIM_PRODUCT.fieldNames()
SUPPLIER_COLUMNS = schemas.DIM_SUPPLIER.fieldNames()


def initial_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load: the distinct staged product records, values as staged."""
    return dims.initial_product_dim(Sources(spark, source_dir).staging_products)


def add_history_columns(spark: SparkSession, source_dir: str, run_date: date = params.FIRST_LOAD_DATE) -> DataFrame:
    """The first-load dimension of the run date's feed, extended with history and reorder columns."""
    products = Sources(spark, source_dir).staging_products
    first = products.where(F.to_date("load_date") == D.date_literal(run_date))
    extended = dims.add_history_columns(dims.initial_product_dim(first), run_date)
    return extended.select(
        "product_id", "product_name", "category", "supplier_id",
        "version", "effective_date", "expiration_date", "is_current", "reorder_level",
    )


def product_versions(staged_products: DataFrame, before: date | None = None) -> DataFrame:
    """All product versions from replaying the (cleansed) feeds, optionally only those before a day."""
    return dims.replay_feeds(cleanse_categories(staged_products), dims.PRODUCT_KEY, dims.PRODUCT_TRACKED,
                             before=before).select(*PRODUCT_COLUMNS)


def supplier_versions(staged_suppliers: DataFrame, before: date | None = None) -> DataFrame:
    return dims.replay_feeds(staged_suppliers, dims.SUPPLIER_KEY, dims.SUPPLIER_TRACKED,
                             before=before).select(*SUPPLIER_COLUMNS)


def _published(spark: SparkSession, name: str, snapshot: DataFrame) -> DataFrame:
    wh = Warehouse.fresh(spark, name)
    wh.publish_snapshot(snapshot, name)
    return wh.current_snapshot(name)


def product_dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every monthly product feed, cleansed and applied in order as Type 2 history.

    The finished snapshot is written, then published; the result is the
    published snapshot read back.
    """
    snapshot = product_versions(Sources(spark, source_dir).staging_products)
    return _published(spark, "dim_product", snapshot).select(*PRODUCT_COLUMNS)


def late_product_feed_merge(spark: SparkSession, source_dir: str, late: date = params.LATE_FEED_DATE) -> DataFrame:
    """Work in the product feed of one day after all others; the versions, as mended, of every product it changes."""
    feeds = cleanse_categories(Sources(spark, source_dir).staging_products)
    is_late = F.to_date("load_date") == D.date_literal(late)
    wh = Warehouse.fresh(spark, "late_product_feed_merge")
    wh.append(feeds.where(~is_late), "product_feeds")
    wh.publish_snapshot(product_versions(wh.read("product_feeds")), "dim_product")
    before = wh.current_snapshot("dim_product")

    arrived = feeds.where(is_late)
    wh.append(arrived, "product_feeds")
    wh.publish_snapshot(
        dims.refreshed_members(before, wh.read("product_feeds"), arrived, dims.PRODUCT_KEY, dims.PRODUCT_TRACKED), "dim_product")
    touched = arrived.select("product_id").distinct()
    after = wh.current_snapshot("dim_product").join(touched, "product_id", "left_semi").select(*PRODUCT_COLUMNS)
    return dims.changed_members(before.join(touched, "product_id", "left_semi"), after, "product_id")


def supplier_dimension_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quarterly supplier feed applied in order as Type 2 history."""
    snapshot = supplier_versions(Sources(spark, source_dir).staging_suppliers)
    return _published(spark, "dim_supplier", snapshot).select(*SUPPLIER_COLUMNS)


def _product_step(spark: SparkSession, source_dir: str, run_date: date):
    products = cleanse_categories(Sources(spark, source_dir).staging_products)
    dim = dims.replay_feeds(products, dims.PRODUCT_KEY, dims.PRODUCT_TRACKED, before=run_date)
    feed = dims.feed_on(products, dims.PRODUCT_KEY, dims.PRODUCT_TRACKED, run_date)
    return dim, feed


def _supplier_step(spark: SparkSession, source_dir: str, run_date: date):
    suppliers = Sources(spark, source_dir).staging_suppliers
    dim = dims.replay_feeds(suppliers, dims.SUPPLIER_KEY, dims.SUPPLIER_TRACKED, before=run_date)
    feed = dims.feed_on(suppliers, dims.SUPPLIER_KEY, dims.SUPPLIER_TRACKED, run_date)
    return dim, feed


def expire_changed_products(spark: SparkSession, source_dir: str, run_date: date = params.PRODUCT_RUN_DATE) -> DataFrame:
    """Current product rows closed on the run date because the feed changed them."""
    dim, feed = _product_step(spark, source_dir, run_date)
    return dims.expire_changed(dim, feed, dims.PRODUCT_KEY, dims.PRODUCT_TRACKED, run_date).select(*PRODUCT_COLUMNS)


def new_product_versions(spark: SparkSession, source_dir: str, run_date: date = params.PRODUCT_RUN_DATE) -> DataFrame:
    """The next version of every product the run's feed changed."""
    dim, feed = _product_step(spark, source_dir, run_date)
    return dims.new_versions(dim, feed, dims.PRODUCT_KEY, dims.PRODUCT_TRACKED, run_date).select(*PRODUCT_COLUMNS)


def new_products(spark: SparkSession, source_dir: str, run_date: date = params.PRODUCT_RUN_DATE) -> DataFrame:
    """First versions of feed products the dimension has never seen."""
    dim, feed = _product_step(spark, source_dir, run_date)
    return dims.new_members(dim, feed, dims.PRODUCT_KEY, dims.PRODUCT_TRACKED, run_date).select(*PRODUCT_COLUMNS)


def new_suppliers(spark: SparkSession, source_dir: str, run_date: date = params.SUPPLIER_RUN_DATE) -> DataFrame:
    """First versions of feed suppliers the dimension has never seen."""
    dim, feed = _supplier_step(spark, source_dir, run_date)
    return dims.new_members(dim, feed, dims.SUPPLIER_KEY, dims.SUPPLIER_TRACKED, run_date).select(*SUPPLIER_COLUMNS)


def expire_changed_suppliers(spark: SparkSession, source_dir: str, run_date: date = params.SUPPLIER_RUN_DATE) -> DataFrame:
    """Current supplier rows closed on the run date because the feed changed them."""
    dim, feed = _supplier_step(spark, source_dir, run_date)
    return dims.expire_changed(dim, feed, dims.SUPPLIER_KEY, dims.SUPPLIER_TRACKED, run_date).select(*SUPPLIER_COLUMNS)


def new_supplier_versions(spark: SparkSession, source_dir: str, run_date: date = params.SUPPLIER_RUN_DATE) -> DataFrame:
    """The next version of every supplier the run's feed changed."""
    dim, feed = _supplier_step(spark, source_dir, run_date)
    return dims.new_versions(dim, feed, dims.SUPPLIER_KEY, dims.SUPPLIER_TRACKED, run_date).select(*SUPPLIER_COLUMNS)


def products_as_of_date(spark: SparkSession, source_dir: str, day: date = params.POINT_IN_TIME) -> DataFrame:
    """For each product, the version valid on ``day`` (half-open validity intervals)."""
    versions = product_versions(Sources(spark, source_dir).staging_products)
    return dims.valid_on(versions, day).select(*PRODUCT_COLUMNS)


def date_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct sale or stock-count date, with its calendar attributes."""
    s = Sources(spark, source_dir)
    return dims.build_date_dim(["sale_date", "inventory_date"], [s.staging_sales, s.staging_inventory])
