"""Dimensions: first loads, Type 2 history (SCD2) and the date dimension.

Type 2 history keeps one row per member version, keyed by (business key,
version).  Intervals are half-open: a closed version's expiration date equals
its successor's effective date.  A member has *changed* when a tracked
attribute differs from its current version; by default a NULL on either side
counts as no change (``null_safe=True`` treats NULL as a value).

All work happens in one shuffle on the business key: feed rows of a member
are gathered (one per feed day, so each group is bounded by the number of
feeds, never by data volume) and folded into versions with Spark's
higher-order ``aggregate`` -- no Python in the loop.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, IntegerType, StructField, StructType

from shelfwise.functions import dates as D

PRODUCT_KEY = "product_id"
PRODUCT_TRACKED = ["product_name", "category", "supplier_id"]
SUPPLIER_KEY = "supplier_id"
SUPPLIER_TRACKED = ["supplier_name", "contact_person", "phone", "email"]
HISTORY_COLUMNS = ["version", "effective_date", "expiration_date", "is_current"]


def dimension_columns(key: str, tracked: list[str]) -> list[str]:
    return [key, "version", *tracked, "effective_date", "expiration_date", "is_current"]


# ------------------------------------------------------------ first loads
def initial_product_dim(staged_products: DataFrame) -> DataFrame:
    """Distinct (id, name, category, supplier) records, values as staged, load stamp ignored."""
    return staged_products.select(PRODUCT_KEY, *PRODUCT_TRACKED).distinct()


def add_history_columns(dim: DataFrame, run_date: date | str, reorder_level: bool = True) -> DataFrame:
    """Extend a first-load dimension with version and validity columns, filled with defaults."""
    columns = {
        "version": F.lit(1).cast("int"),
        "effective_date": D.date_literal(run_date),
        "expiration_date": F.lit(None).cast("date"),
        "is_current": F.lit(True),
    }
    if reorder_level:
        columns["reorder_level"] = F.lit(None).cast("int")
    return dim.withColumns(columns)


# ---------------------------------------------------------------- feeds
def reduce_feed(
    staged: DataFrame, key: str, tracked: list[str], load_column: str = "load_date"
) -> DataFrame:
    """One row per member and feed day (the calendar day of ``load_column``).

    The latest load wins; ties go to the greatest tracked tuple, NULL lowest
    and strings by code point.  Output: key, feed_date, tracked columns.
    """
    packed = F.max(F.struct(F.col(load_column), *[F.col(c) for c in tracked]))
    return (
        staged.where(F.col(key).isNotNull())
        .withColumn("feed_date", F.to_date(load_column))
        .groupBy(key, "feed_date")
        .agg(packed.alias("_row"))
        .select(key, "feed_date", *[F.col(f"_row.{c}").alias(c) for c in tracked])
    )


def _changed(old: Column, new: Column, tracked: list[str], null_safe: bool) -> Column:
    """Whether any tracked field differs between two structs (or column prefixes)."""
    cond = F.lit(False)
    for c in tracked:
        a, b = old[c], new[c]
        diff = ~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False))
        cond = cond | diff
    return cond


def _version_struct(version: Column, effective: Column, values: Column, tracked: list[str], expiration: Column) -> Column:
    return F.struct(
        version.cast("int").alias("version"),
        effective.alias("effective_date"),
        *[values[c].alias(c) for c in tracked],
        expiration.cast("date").alias("expiration_date"),
    )


def apply_feeds(
    feeds: DataFrame,
    key: str,
    tracked: list[str],
    dim: DataFrame | None = None,
    null_safe: bool = False,
    applied_through: date | str | None = None,
) -> DataFrame:
    """Apply reduced feeds (see :func:`reduce_feed`) in date order to a Type 2 dimension.

    New members get version 1; a changed member has its current version closed
    on the feed day and gets the next version; members missing from a feed
    are left alone.  Feeds dated on or before ``applied_through`` are skipped,
    so re-delivering an applied feed changes nothing.  Returns the next
    snapshot (closed history plus the new state of every member).
    """
    if applied_through is not None:
        feeds = feeds.where(F.col("feed_date") > D.date_literal(applied_through))
    entry = F.struct(F.col("feed_date"), *[F.col(c) for c in tracked])
    grouped = feeds.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("feeds"))

    fields = [StructField("version", dim_type("version")), StructField("effective_date", dim_type("effective_date"))]
    fields += [StructField(c, feeds.schema[c].dataType) for c in tracked]
    fields += [StructField("expiration_date", dim_type("expiration_date"))]
    version_type = StructType(fields)
    empty = F.array().cast(ArrayType(version_type))

    if dim is None:
        start = empty
        history = None
        members = grouped
    else:
        current = dim.where(F.col("is_current")).select(
            key,
            _version_struct(F.col("version"), F.col("effective_date"), F.struct(*tracked), tracked,
                            F.col("expiration_date")).alias("_current"),
        )
        history = dim.where(~F.col("is_current")).select(*dimension_columns(key, tracked))
        members = current.join(grouped, on=key, how="full_outer")
        start = F.when(F.col("_current").isNull(), empty).otherwise(F.array(F.col("_current")))

    def step(acc: Column, feed: Column) -> Column:
        last = F.element_at(acc, -1)
        first = _version_struct(F.lit(1), feed["feed_date"], feed, tracked, F.lit(None))
        successor = _version_struct(last["version"] + 1, feed["feed_date"], feed, tracked, F.lit(None))
        return (
            F.when(F.size(acc) == 0, F.array(first))
            .when(_changed(last, feed, tracked, null_safe), F.array_append(acc, successor))
            .otherwise(acc)
        )

    feeds_col = F.coalesce(F.col("feeds"), F.array().cast(grouped.schema["feeds"].dataType))
    staged = members.select(key, F.aggregate(feeds_col, start, step).alias("_versions"))

    versions = F.col("_versions")

    def close(v: Column, i: Column) -> Column:
        """Set a version's expiration to its successor's effective date, if it has one."""
        successor = F.try_element_at(versions, i + 2)
        return v.withField(
            "expiration_date", F.when(successor.isNotNull(), successor["effective_date"]).otherwise(v["expiration_date"])
        )

    closed = staged.select(key, F.explode(F.transform(versions, close)).alias("_v"))
    result = closed.select(
        key,
        F.col("_v.version").alias("version"),
        *[F.col(f"_v.{c}").alias(c) for c in tracked],
        F.col("_v.effective_date").alias("effective_date"),
        F.col("_v.expiration_date").alias("expiration_date"),
        F.col("_v.expiration_date").isNull().alias("is_current"),
    )
    return result if history is None else history.unionByName(result)


def dim_type(column: str):
    """Type of a history column of a Type 2 dimension."""
    return {"version": IntegerType(), "effective_date": DateType(), "expiration_date": DateType(),
            "is_current": BooleanType()}[column]


def replay_feeds(
    staged: DataFrame, key: str, tracked: list[str], null_safe: bool = False, before: date | str | None = None
) -> DataFrame:
    """Whole history from an empty dimension: every feed day applied in order.

    With ``before``, only feeds loaded before that day are applied.
    """
    if before is not None:
        staged = staged.where(F.col("load_date") < D.date_literal(before).cast("timestamp_ntz"))
    return apply_feeds(reduce_feed(staged, key, tracked), key, tracked, null_safe=null_safe)


def refreshed_members(
    current: DataFrame | None, feeds: DataFrame, touched: DataFrame, key: str, tracked: list[str]
) -> DataFrame:
    """The dimension after new ``feeds`` of the ``touched`` members, whichever order feeds arrive in.

    A version depends on feeds that changed nothing, too: an older value that
    comes late can turn one of them into a change.  So touched members are
    replayed from all their feeds, and every other member's rows are kept.
    """
    keys = touched.select(key).distinct()
    columns = dimension_columns(key, tracked)
    replayed = replay_feeds(feeds.join(keys, on=key, how="left_semi"), key, tracked).select(*columns)
    if current is None:
        return replayed
    return current.join(keys, on=key, how="left_anti").select(*columns).unionByName(replayed)


def changed_members(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows in ``after`` of members whose versions differ from those in ``before``, in number or in any column."""

    def versions(dim: DataFrame, name: str) -> DataFrame:
        return dim.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*after.columns))).alias(name))

    both = versions(after, "new").join(versions(before, "old"), key, "left")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(F.inline("new"))


# ------------------------------------------------- single-feed SCD2 steps
def _feed_values(feed: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    return feed.select(key, F.struct(*[F.col(c) for c in tracked]).alias("_new"))


def expire_changed(
    dim: DataFrame, feed: DataFrame, key: str, tracked: list[str], run_date: date | str, null_safe: bool = False
) -> DataFrame:
    """Current rows whose member changed in ``feed``, closed on ``run_date``."""
    current = dim.where(F.col("is_current"))
    joined = current.join(_feed_values(feed, key, tracked), on=key, how="inner")
    changed = joined.where(_changed(F.struct(*[F.col(c) for c in tracked]), F.col("_new"), tracked, null_safe))
    return changed.select(
        key, "version", *tracked, "effective_date",
        D.date_literal(run_date).alias("expiration_date"), F.lit(False).alias("is_current"),
    )


def new_versions(
    dim: DataFrame, feed: DataFrame, key: str, tracked: list[str], run_date: date | str, null_safe: bool = False
) -> DataFrame:
    """The next version of each changed member, effective on ``run_date``.

    Compared with the current row only, so re-running a feed yields nothing new.
    """
    current = dim.where(F.col("is_current"))
    joined = current.join(_feed_values(feed, key, tracked), on=key, how="inner")
    changed = joined.where(_changed(F.struct(*[F.col(c) for c in tracked]), F.col("_new"), tracked, null_safe))
    return changed.select(
        key,
        (F.col("version") + 1).cast("int").alias("version"),
        *[F.col(f"_new.{c}").alias(c) for c in tracked],
        D.date_literal(run_date).alias("effective_date"),
        F.lit(None).cast("date").alias("expiration_date"),
        F.lit(True).alias("is_current"),
    )


def new_members(dim: DataFrame, feed: DataFrame, key: str, tracked: list[str], run_date: date | str) -> DataFrame:
    """First versions for feed members that have no dimension row."""
    unseen = feed.join(dim.select(key).distinct(), on=key, how="left_anti")
    return unseen.select(
        key,
        F.lit(1).cast("int").alias("version"),
        *tracked,
        D.date_literal(run_date).alias("effective_date"),
        F.lit(None).cast("date").alias("expiration_date"),
        F.lit(True).alias("is_current"),
    )


def feed_on(staged: DataFrame, key: str, tracked: list[str], run_date: date | str) -> DataFrame:
    """The run date's feed reduced to one row per member."""
    day = staged.where(F.to_date("load_date") == D.date_literal(run_date))
    return reduce_feed(day, key, tracked).drop("feed_date")


def valid_on(versions: DataFrame, day: date | str | Column) -> DataFrame:
    """Versions valid on ``day``: effective on or before it and not yet expired (half-open)."""
    d = day if isinstance(day, Column) else D.date_literal(day)
    return versions.where(
        (F.col("effective_date") <= d) & (F.col("expiration_date").isNull() | (d < F.col("expiration_date")))
    )


def with_valid_version(days: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """``days`` (``key``, ``day``) with the other columns of the version valid then; NULL where there is none."""
    version = versions.withColumnRenamed(key, "_member")
    valid = (F.col("effective_date") <= F.col("day")) & (F.col("expiration_date").isNull() | (F.col("day") < F.col("expiration_date")))
    joined = days.join(version, (F.col(key) == F.col("_member")) & valid, "left")
    return joined.drop("_member", "effective_date", "expiration_date")


# ---------------------------------------------------------- date dimension
def build_date_dim(dates: list[Column | str], sources: list[DataFrame], existing: DataFrame | None = None) -> DataFrame:
    """One row per distinct calendar date found in the sources (NULLs dropped).

    Each source is reduced to its distinct dates before the union, so only a
    few hundred rows per source cross the shuffle.  With ``existing``, only
    dates it lacks are returned.
    """
    distinct_dates = None
    for source, column in zip(sources, dates):
        c = F.col(column) if isinstance(column, str) else column
        part = source.select(F.to_date(c).alias("date")).where(F.col("date").isNotNull()).distinct()
        distinct_dates = part if distinct_dates is None else distinct_dates.unionByName(part)
    distinct_dates = distinct_dates.distinct()
    if existing is not None:
        distinct_dates = distinct_dates.join(existing.select("date"), on="date", how="left_anti")
    d = F.col("date")
    return distinct_dates.select(
        D.date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        D.day_of_week(d).alias("day_of_week"),
        D.day_name(d).alias("day_name"),
        D.month_name(d).alias("month_name"),
        D.is_weekend(d).alias("is_weekend"),
    )
