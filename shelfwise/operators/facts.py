"""Fact loads: staged sales and stock counts to the sales and stock facts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import dates as D
from shelfwise.functions.numeric import line_amount
from shelfwise.operators.joins import bounded_broadcast, key_set

# Largest id set of one load window broadcast to the history scan (8-byte ids).
WINDOW_ID_LIMIT = 5_000_000

FACT_COLUMNS = ["transaction_id", "product_id", "store_id", "sale_date", "total_amount", "quantity"]
# Order of a transaction's copies in full; the last one counts.
LATEST = ["load_date", "price", "quantity", "sale_date", "product_id", "store_id", "customer_id"]
STAGED_SALE_COLUMNS = [
    "transaction_id", "product_id", "sale_date", "quantity", "price", "store_id", "customer_id", "load_date",
]


def known_products(sales: DataFrame, products: DataFrame, key: str = "product_id") -> DataFrame:
    """Staged rows whose product occurs in the product records (a semi join).

    The right side is reduced to distinct keys first; the planner broadcasts
    it when measured small, otherwise both sides are shuffled on the key and
    adaptive execution splits a hot product's partition.
    """
    return sales.join(key_set(products, key), on=key, how="left_semi")


def unknown_products(sales: DataFrame, products: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows with a non-NULL product that no product record has."""
    return sales.where(F.col(key).isNotNull()).join(key_set(products, key), on=key, how="left_anti")


def orphan_sales(sales: DataFrame, products: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows that cannot load: NULL or unknown product (anti join keeps NULL keys)."""
    return sales.join(key_set(products, key), on=key, how="left_anti").select(*sales.columns)


def conform_sales(staged: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Staged sales cast to the sales fact's columns; the amount fails on overflow.

    ``keep`` names extra input columns to carry along (a batch or load day).
    """
    return staged.select(
        "transaction_id",
        "product_id",
        "store_id",
        F.to_date("sale_date").alias("sale_date"),
        line_amount().alias("total_amount"),
        "quantity",
        *(keep or []),
    )


def load_sales(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Sales fact rows of staged sales whose product is known; nothing is cleansed."""
    return conform_sales(known_products(staged, products))


def _pick(rows: DataFrame, key: str, order: list[str], latest: bool) -> DataFrame:
    """One row per ``key``: greatest (``latest``) or least struct of ``order`` columns.

    Struct ordering puts NULL fields lowest; the remaining columns are added to
    the struct so exact ties resolve deterministically.
    """
    rest = [c for c in rows.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    agg = F.max(packed) if latest else F.min(packed)
    return rows.groupBy(key).agg(agg.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in order + rest])


def latest_copy(staged: DataFrame, key: str = "transaction_id", order: list[str] | None = None) -> DataFrame:
    """The most recently loaded copy per transaction; ties to greatest price, then quantity."""
    order = order or ["load_date", "price", "quantity"]
    picked = _pick(staged.where(F.col(key).isNotNull()), key, order, latest=True)
    return picked.select(*staged.columns)


def earliest_copy(staged: DataFrame, key: str = "transaction_id", order: list[str] | None = None) -> DataFrame:
    """The first loaded copy per transaction; ties to least price, then quantity, NULL first."""
    order = order or ["load_date", "price", "quantity"]
    picked = _pick(staged.where(F.col(key).isNotNull()), key, order, latest=False)
    return picked.select(*staged.columns)


def loaded_between(staged: DataFrame, after: datetime | None, until: datetime, column: str = "load_date") -> DataFrame:
    """Rows with ``after < load_date <= until`` (no lower bound when ``after`` is None).

    Literal bounds let the filter reach the Parquet scan.
    """
    cond: Column = F.col(column) <= D.ts_literal(until)
    if after is not None:
        cond = cond & (F.col(column) > D.ts_literal(after))
    return staged.where(cond)


def incremental_sales(
    staged: DataFrame, products: DataFrame, last_run: datetime | None, as_of: datetime
) -> DataFrame:
    """Sales staged in ``(last_run, as_of]`` whose transaction was not loaded before.

    "Loaded before" is every known-product transaction staged at or before
    ``last_run``; of several new copies the earliest load wins.  Re-running
    with the same window selects the same rows, so the writer can replace its
    own batch instead of adding duplicates.
    """
    known = known_products(staged, products)
    window = loaded_between(known, last_run, as_of)
    if last_run is not None:
        # The window is one run's worth of rows; history is everything before.
        # Find which of the window's ids history already holds by scanning
        # history against the (size-checked, broadcast) window id set, so
        # history is filtered where it is read instead of being shuffled.
        window_ids = bounded_broadcast(window.select("transaction_id").distinct(), WINDOW_ID_LIMIT)
        history = loaded_between(known, None, last_run).select("transaction_id")
        seen = history.join(window_ids, on="transaction_id", how="left_semi").distinct()
        window = window.join(seen, on="transaction_id", how="left_anti")
    return conform_sales(earliest_copy(window))


def load_inventory(
    staged_inventory: DataFrame, products: DataFrame, catalog: DataFrame, run_date: date | str
) -> DataFrame:
    """Stock counts received on ``run_date`` with each product's reorder level.

    Unknown products and rows without a load date drop out; recounts stay as
    separate rows.  The catalog has one row per product, so the left join
    never multiplies counts.
    """
    counts = staged_inventory.where(F.col("load_date") == D.date_literal(run_date))
    counts = known_products(counts, products)
    levels = catalog.select("product_id", "reorder_level")
    return counts.join(levels, on="product_id", how="left").select(
        "inventory_id",
        "product_id",
        "store_id",
        F.to_date("inventory_date").alias("date"),
        F.col("quantity").alias("quantity_on_hand"),
        "reorder_level",
    )
