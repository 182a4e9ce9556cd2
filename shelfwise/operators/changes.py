"""Change capture on the sales fact: net changes between two snapshots.

A snapshot at cutoff C holds, per transaction, the copy with the latest load
before C.  Both snapshots come out of one aggregation per transaction, so the
change feed needs a single shuffle of the staged rows and no self-join.

A warehouse that loads every day keeps the latest copy of each transaction
instead (``current_copies``), in blocks of neighbouring ids.  A day's feed then
compares the day's rows with the few blocks they fall in; as ids rise with
time, older history is not even read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import dates as D
from shelfwise.functions.numeric import line_amount
from shelfwise.operators.joins import flag_known, key_set

VALUE_COLUMNS = ["product_id", "store_id", "sale_date", "total_amount", "quantity"]
FEED_COLUMNS = ["batch_id", "operation", "transaction_id", *VALUE_COLUMNS]


COPY = ["load_date", "price", "quantity", "product_id", "store_id", "sale_date"]
#: Transactions of a block of current copies.
BLOCK = 1_000_000


def _image(picked: str) -> F.Column:
    """Fact columns of a picked copy, NULL when none or its product is unknown."""
    p = F.col(picked)
    image = F.struct(
        p["product_id"].alias("product_id"),
        p["store_id"].alias("store_id"),
        F.to_date(p["sale_date"]).alias("sale_date"),
        line_amount(p["price"], p["quantity"]).alias("total_amount"),
        p["quantity"].alias("quantity"),
    )
    return F.when(p.isNotNull() & p["known"], image)


def snapshot_pair(staged: DataFrame, products: DataFrame, before: datetime, after: datetime) -> DataFrame:
    """Per transaction: its fact image at cutoff ``before`` and at ``after`` (structs, NULL if absent)."""
    rows = flag_known(
        staged.where(F.col("load_date") < D.ts_literal(max(before, after))),
        key_set(products, "product_id"), "product_id", "known",
    )
    copy = F.struct("load_date", "price", "quantity", "product_id", "store_id", "sale_date", "known")

    def pick(cutoff: datetime) -> F.Column:
        return F.max(F.when(F.col("load_date") < D.ts_literal(cutoff), copy))

    per_tx = rows.groupBy("transaction_id").agg(pick(before).alias("_b"), pick(after).alias("_a"))
    return per_tx.select("transaction_id", _image("_b").alias("before"), _image("_a").alias("after"))


def block_of(transaction_id: F.Column) -> F.Column:
    return F.call_function("div", transaction_id, F.lit(BLOCK)).alias("block")


def touched_copies(batch: DataFrame, products: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """Each transaction of ``batch`` with its latest copy ``before`` and ``after`` it.

    ``copies`` (``transaction_id``, ``copy``) holds the latest copies so far, at
    least of the blocks that the batch falls in.  A copy keeps whether its
    product was known; a row that comes again once it is known makes it so.
    Without ``copies`` each task gets a range of ids, and so rows of few blocks.
    """
    rows = flag_known(batch, key_set(products, "product_id"), "product_id", "known").where("transaction_id IS NOT NULL")
    if copies is None:
        rows = rows.repartitionByRange("transaction_id")
    new = rows.groupBy("transaction_id").agg(F.max(F.struct(*COPY, "known")).alias("new"))
    if copies is None:
        return new.select("transaction_id", F.when(F.lit(False), F.col("new")).alias("before"), F.col("new").alias("after"))
    seen = copies.join(new.select("transaction_id"), "transaction_id", "left_semi").select("transaction_id", "copy")
    return new.join(seen, "transaction_id", "left").select(
        "transaction_id", F.col("copy").alias("before"), F.greatest("copy", "new").alias("after"))


def current_copies(touched: DataFrame, copies: DataFrame | None = None) -> DataFrame:
    """``copies`` of the touched blocks as they are after the batch: ``transaction_id``, ``copy``, ``block``."""
    after = touched.select("transaction_id", F.col("after").alias("copy"))
    if copies is not None:
        rest = copies.join(touched.select("transaction_id"), "transaction_id", "left_anti")
        after = rest.select("transaction_id", "copy").unionByName(after)
    return after.withColumn("block", block_of(F.col("transaction_id")))


def images(touched: DataFrame) -> DataFrame:
    """Fact images, NULL where the fact has no row, of the copies before and after a batch."""
    return touched.select("transaction_id", _image("before").alias("before"), _image("after").alias("after"))


def period_pairs(staged: DataFrame, products: DataFrame, period: F.Column) -> DataFrame:
    """Fact images before and after each ``period`` of load time in which a copy of a transaction came in.

    The latest copy of each period and transaction is found first; the one
    before it is that of the transaction's previous period, since later loads
    win.  So all periods take one shuffle.  Ties go to the greatest price,
    quantity, sale date, product and store.
    """
    rows = flag_known(staged, key_set(products, "product_id"), "product_id", "known")
    copy = F.struct("load_date", "price", "quantity", "sale_date", "product_id", "store_id", "known")
    latest = rows.groupBy("transaction_id", period.alias("period")).agg(F.max(copy).alias("_a"))
    before = F.lag("_a").over(Window.partitionBy("transaction_id").orderBy("period"))
    return latest.withColumn("_b", before).select(
        "transaction_id", "period", _image("_b").alias("before"), _image("_a").alias("after"))


def net_changes(feed: DataFrame, *keys: str) -> DataFrame:
    """The change rows of each transaction, within each value of ``keys``, as one: ``operation``, values and ``batches``.

    ``operation`` is insert, delete or update; values are those at the end, or
    before a delete.  What was inserted and deleted again, or changed and
    changed back, gives no row.  ``before`` and ``after`` are kept as images.
    """
    image = F.struct(*VALUE_COLUMNS)
    old, new = F.col("operation").isin("delete", "update_before"), F.col("operation").isin("insert", "update_after")
    first = F.min(F.struct("batch_id", new.alias("added"), image.alias("image")))  # an update's old image comes first
    last = F.max(F.struct("batch_id", new.alias("added"), image.alias("image")))
    ends = feed.where(old | new).groupBy(*keys, "transaction_id").agg(
        first.alias("first"), last.alias("last"), F.count_distinct("batch_id").alias("batches"))
    ends = ends.select(
        *keys, "transaction_id", "batches",
        F.when(~F.col("first.added"), F.col("first.image")).alias("before"),
        F.when(F.col("last.added"), F.col("last.image")).alias("after"))
    operation = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    values = F.coalesce("after", "before")
    return ends.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *keys, "transaction_id", operation.alias("operation"), *[values[c].alias(c) for c in VALUE_COLUMNS], "batches")


def capture_changes(pairs: DataFrame, batch_id: int | F.Column) -> DataFrame:
    """Change rows from snapshot pairs: insert, delete, update_before and update_after.

    ``batch_id`` is one number for all pairs, or a column of theirs.
    """
    b, a = F.col("before"), F.col("after")
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & b[c].eqNullSafe(a[c])

    def entry(op: str, image: F.Column) -> F.Column:
        return F.struct(F.lit(op).alias("operation"), *[image[c].alias(c) for c in VALUE_COLUMNS])

    changes = (
        F.when(b.isNull() & a.isNotNull(), F.array(entry("insert", a)))
        .when(b.isNotNull() & a.isNull(), F.array(entry("delete", b)))
        .when(b.isNotNull() & a.isNotNull() & ~same, F.array(entry("update_before", b), entry("update_after", a)))
    )
    number = batch_id if isinstance(batch_id, F.Column) else F.lit(batch_id)
    exploded = pairs.where(changes.isNotNull()).select(
        number.cast("bigint").alias("batch_id"), "transaction_id", F.inline(changes))
    return exploded.select(*FEED_COLUMNS)


def sales_changes(staged: DataFrame, products: DataFrame, before: datetime, after: datetime, batch_id: int) -> DataFrame:
    return capture_changes(snapshot_pair(staged, products, before, after), batch_id)


def read_changes(feed: DataFrame, from_batch: int | None = None, to_batch: int | None = None) -> DataFrame:
    """Rows of a change table (partitioned by ``batch_id``) within the batch range; pruned at the scan."""
    cond = F.lit(True)
    if from_batch is not None:
        cond = cond & (F.col("batch_id") >= from_batch)
    if to_batch is not None:
        cond = cond & (F.col("batch_id") <= to_batch)
    return feed.where(cond).select(F.col("batch_id").cast("bigint").alias("batch_id"), *FEED_COLUMNS[1:])


def apply_changes(snapshot: DataFrame, feed: DataFrame) -> DataFrame:
    """Replay a change feed on a snapshot (transaction_id plus value columns)."""
    removed = feed.where(F.col("operation").isin("delete", "update_before")).select("transaction_id")
    added = feed.where(F.col("operation").isin("insert", "update_after")).select("transaction_id", *VALUE_COLUMNS)
    kept = snapshot.join(removed, on="transaction_id", how="left_anti")
    return kept.unionByName(added)
