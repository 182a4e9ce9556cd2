"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a lookup only when it provably has at most this many rows.
BROADCAST_ROW_LIMIT = 100_000
# Rows that one task groups when nearly every row is a group of its own.
TASK_ROWS = 250_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for a real
    lookup table and stops early for a large one; beyond the bound the join
    is left to the planner (sort-merge, or a runtime broadcast chosen by
    adaptive execution from measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def key_set(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key``: the smallest side a semi or anti join needs."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def flag_known(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df.key`` occurs in ``keys`` (NULL key -> false).

    ``keys`` must be distinct, so the left join never multiplies rows.
    """
    marked = keys.select(F.col(key), F.lit(True).alias(flag))
    return df.join(marked, on=key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def looked_up(df: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """``df`` as the side of a join that the other side's rows are looked up in.

    Broadcast if it is small, else hashed within each task.  Either way the
    other side streams past and is never sorted, so a task needs memory for
    its part of ``df`` only.  ``rows`` is a cheaper table with as many rows.
    """
    small = (df if rows is None else rows).limit(BROADCAST_ROW_LIMIT + 1).count() <= BROADCAST_ROW_LIMIT
    return F.broadcast(df) if small else df.hint("shuffle_hash")


def in_small_tasks(key: str, rows: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """``rows`` and ``others`` dealt by ``key`` to tasks of about ``TASK_ROWS`` of ``rows`` each, whatever their number.

    Shuffled rows take a fraction of the memory that grouping them does, and
    adaptive execution merges tasks by the former.  All tables are dealt
    alike, so joins on ``key`` move no row again.  A few tasks' worth of rows
    is left to the planner.
    """
    tasks = -(-rows.count() // TASK_ROWS)
    return [df.repartition(tasks, key) if tasks > 4 else df for df in (rows, *others)]
