"""Dense surrogate keys without a single-partition window.

Rows are range-partitioned and sorted by the key order (balanced by
sampling, so no one task takes a hot value's whole range), numbered within
each partition, and shifted by the running count of earlier partitions.  The
per-partition counts table has one row per partition -- a bound set by the
partition count, not the data -- so it is broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.warehouse import Warehouse

_LOW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def assign_surrogate_keys(df: DataFrame, key: str, order_by: list, start: int = 0) -> DataFrame:
    """Add ``key`` = start + 1-based position of each row in ``order_by`` order.

    Keys are dense (no gap, no repeat).  The sorted, numbered rows are
    checkpointed to the shared checkpoint folder, so the partition counts and
    the numbering come from one materialisation even if executors are lost.
    """
    ordered = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.withColumn("_part", part).join(F.broadcast(offsets), on="_part", how="inner")
    low = F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
    keyed = numbered.withColumn(key, (F.lit(start) + F.col("_offset") + low + 1).cast("bigint"))
    return keyed.select(key, *df.columns)


def running_totals(df: DataFrame, totals: dict[str, str], order_by: list) -> DataFrame:
    """Add for each ``new name: column`` the sum of the column over all rows before this one in ``order_by`` order.

    Works like :func:`assign_surrogate_keys`: sums within a partition, plus those of earlier partitions.
    """
    ordered = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright("_mid", _LOW_BITS)).checkpoint(eager=True)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(*[F.sum(c).alias(f"_{name}") for name, c in totals.items()])
    offsets = parts.select("_part", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals])
    return ordered.join(F.broadcast(offsets), "_part").select(
        *df.columns, *[(F.col(f"_{name}") + F.coalesce(F.sum(c).over(here), F.lit(0))).alias(name) for name, c in totals.items()])


def number_unseen(warehouse: Warehouse, registry: str, members: DataFrame, key: str, natural: list[str], order_by: list) -> DataFrame:
    """The stored registry of surrogate keys after numbering those ``members`` that it lacks, in ``order_by`` order.

    A key once given stays with its ``natural`` columns and is never given to
    another member; members that come again get no new one.  The registry is
    one published snapshot a load, so a load that fails leaves it as it was.
    """
    known = warehouse.current_snapshot(registry)
    start = 0
    if known is not None:
        members = members.join(known.select(*natural), natural, "left_anti")
        start = known.agg(F.max(key)).first()[0] or 0
    added = assign_surrogate_keys(members, key, order_by, start).select(key, *natural)
    warehouse.publish_snapshot(added if known is None else known.unionByName(added), registry)
    return warehouse.current_snapshot(registry)
