"""Key and column checks that a Parquet table cannot enforce on write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import key_set


def check_primary_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts.

    NULL keys group together, so every NULL row is reported under one row.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counts.where((F.col("row_count") > 1) | any_null)


def check_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child keys with no parent row, with the number of child rows citing each.

    The child side is counted per key first (partial aggregation collapses a
    hot key), then anti-joined with the parent's distinct keys.
    """
    counts = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(key_set(parent, key), on=key, how="left_anti")


def check_columns(df: DataFrame, rules: dict[str, dict]) -> DataFrame:
    """Per declared column: NULLs in required columns and over-long strings.

    ``rules`` maps column -> {"required": bool, "max_length": int}.  One row
    per column, even when clean, computed in a single pass over ``df``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for name, rule in rules.items():
        c = F.col(name)
        nulls = F.count_if(c.isNull()) if rule.get("required") else F.lit(0).cast("bigint")
        max_length = rule.get("max_length")
        longs = F.count_if(F.char_length(c) > max_length) if max_length else F.lit(0).cast("bigint")
        aggs += [nulls.alias(f"{name}__nulls"), longs.alias(f"{name}__long")]
    totals = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"{name}__nulls").cast("bigint").alias("null_violations"),
            F.col(f"{name}__long").cast("bigint").alias("length_violations"),
            F.col("_rows").cast("bigint").alias("rows_checked"),
        )
        for name in rules
    ]
    return totals.select(F.inline(F.array(*entries)))


def profile_completeness(df: DataFrame, missing: dict[str, str], total: str = "total_records") -> DataFrame:
    """One row: for each output name, the rows where its column is NULL, plus all rows.

    An empty or blank string counts as present.  Exactly one row, also on
    empty input (all counts 0).
    """
    return df.agg(
        *[F.count_if(F.col(column).isNull()).alias(name) for name, column in missing.items()],
        F.count(F.lit(1)).alias(total),
    )
