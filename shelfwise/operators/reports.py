"""Reports over the sales fact and staging tables.

Lines of products without a record are dropped first, by looking each line up
in the products' ids.  What is left is then summed straight into the report's
own groups, so a task never holds more groups than the report needs: most
products have few lines a month, and sums per product would save nothing.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import dates as D
from shelfwise.functions.numeric import cents, ratio_half_up
from shelfwise.functions.text import mask_email
from shelfwise.operators.joins import bounded_broadcast, flag_known, in_small_tasks, key_set, looked_up

TOTAL = "decimal(20,2)"
#: Selling days before a date that its longest average reaches back to.
CARRIED_DAYS = 29


def _sales_with_amount(sales: DataFrame) -> DataFrame:
    """Staged sales with ``amount`` = price * quantity, wide enough for any line, and ``day``."""
    return sales.withColumns({"amount": (F.col("price") * F.col("quantity")).cast(TOTAL), "day": F.to_date("sale_date")})


def _known_only(lines: DataFrame, products: DataFrame | None) -> DataFrame:
    """Keep lines whose product has a record (no-op without ``products``)."""
    if products is None:
        return lines
    return lines.join(looked_up(key_set(products, "product_id")), on="product_id", how="left_semi")


def _known_in_small_tasks(lines: DataFrame, products: DataFrame | None) -> DataFrame:
    """Lines of known products, dealt by product to small tasks as they are read.

    Dealing out what a join has gathered would hold all lines of a join task in memory.
    """
    if products is None:
        return in_small_tasks("product_id", lines)[0]
    return _known_only(*in_small_tasks("product_id", lines, products.select("product_id")))


def monthly_report(fact: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Revenue and units per calendar year and month of the sales fact.

    With ``products``, fact rows of products without a record are left out.
    """
    year, month = F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    return _known_only(fact, products).groupBy(year, month).agg(
        F.sum("total_amount").cast(TOTAL).alias("revenue"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
    )


def daily_product_sales(fact: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Sales per product and selling day: the series behind the trend."""
    lines = _known_in_small_tasks(fact, products)
    return lines.groupBy("product_id", F.col("sale_date").alias("date")).agg(
        F.sum("total_amount").cast(TOTAL).alias("daily_sales")
    )


def _product_days() -> Window:
    return Window.partitionBy("product_id").orderBy("date")


def _window_parts(daily: DataFrame, value: str) -> DataFrame:
    """Window aggregates as plain columns, each computed once.

    Money is summed in cents (exact integers); the rounding below then reads
    these columns, so no window function is evaluated twice.
    """
    value_cents = cents(F.col(value))
    last7 = _product_days().rowsBetween(-6, 0)
    last30 = _product_days().rowsBetween(-29, 0)
    return daily.withColumns({
        "_s7": F.sum(value_cents).over(last7),
        "_c7": F.count(value).over(last7),
        "_s30": F.sum(value_cents).over(last30),
        "_c30": F.count(value).over(last30),
        "_prev": cents(F.lag(value, 1).over(_product_days())),
        "_cur": value_cents,
    })


def _mean(total: str, count: str) -> Column:
    """Mean in money units from a cents total and a count, rounded half away from zero to 2 places."""
    return ratio_half_up(F.col(total), F.col(count) * 100, 2).cast(TOTAL)


def _growth() -> Column:
    """(today - previous selling day) / previous, rounded to 4 places; NULL at 0 or NULL."""
    return ratio_half_up(F.col("_cur") - F.col("_prev"), F.col("_prev"), 4).cast("decimal(10,4)")


def moving_averages(daily: DataFrame) -> DataFrame:
    """Mean daily sales over each product's last 7 and 30 selling days (days without sales skipped)."""
    return _window_parts(daily, "daily_sales").select(
        "product_id", "date",
        _mean("_s7", "_c7").alias("moving_avg_7_day"),
        _mean("_s30", "_c30").alias("moving_avg_30_day"),
    )


def sales_growth(daily: DataFrame) -> DataFrame:
    """Growth of each product's daily sales versus its previous selling day."""
    return _window_parts(daily, "daily_sales").select("product_id", "date", _growth().alias("sales_growth_rate"))


def sales_trend_from_daily(daily: DataFrame) -> DataFrame:
    """Moving averages and growth over a daily series (product_id, date, daily_sales)."""
    parts = _window_parts(daily, "daily_sales")
    return parts.select(
        "product_id", "date", "daily_sales",
        _mean("_s7", "_c7").alias("moving_avg_7_day"),
        _mean("_s30", "_c30").alias("moving_avg_30_day"),
        _growth().alias("sales_growth_rate"),
    )


def continued_trend(daily: DataFrame, carried: DataFrame, since: date) -> DataFrame:
    """The trend from ``since`` on, when ``daily`` starts there and ``carried`` holds the selling days before it.

    ``carried`` has for each product the array ``days`` of its last ``CARRIED_DAYS``, all that the averages reach back to.
    """
    earlier = carried.select("product_id", F.inline("days"))
    trend = sales_trend_from_daily(earlier.unionByName(daily.select("product_id", "date", "daily_sales")))
    return trend.where(F.col("date") >= D.date_literal(since))


def carried_days(daily: DataFrame, carried: DataFrame, months: list[date]) -> DataFrame:
    """What to carry past the end of each of ``months``: ``month``, ``product_id`` and its last selling days.

    ``daily`` starts with the first of the months and ``carried`` ends before
    it.  A product has one row a day, so its array is bounded by the calendar.
    """
    day = F.struct("date", "daily_sales")
    series = daily.groupBy("product_id").agg(F.sort_array(F.collect_list(day)).alias("new"))
    none = F.array().cast(series.schema["new"].dataType)
    joined = carried.join(series, "product_id", "full_outer").select(
        "product_id", F.concat(F.coalesce("days", none), F.coalesce("new", none)).alias("all"),
        F.explode(F.array(*[D.date_literal(m) for m in months])).alias("month"))
    until = joined.withColumn("all", F.filter("all", lambda d: d["date"] < F.add_months("month", 1)))
    last = F.slice("all", F.greatest(F.size("all") - CARRIED_DAYS + 1, F.lit(1)), CARRIED_DAYS)
    return until.where(F.size("all") > 0).select("month", "product_id", last.alias("days"))


def sales_trend(fact: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Daily sales, 7- and 30-selling-day averages and growth in one window pass.

    The daily series is one row per product and day, so each window
    partition is bounded by the calendar, not by the product's line count.
    """
    return sales_trend_from_daily(daily_product_sales(fact, products))


def first_day_on_or_after(as_of: datetime, days_back: int) -> date:
    """First calendar date whose midnight is at or after ``as_of - days_back``."""
    cutoff = as_of - timedelta(days=days_back)
    first = cutoff.date()
    if cutoff != datetime(first.year, first.month, first.day):
        first += timedelta(days=1)
    return first


def daily_product_summary(sales: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Sales and units per day and product, over all stores."""
    return _known_only(_sales_with_amount(sales), products).groupBy(F.col("day").alias("date"), "product_id").agg(
        F.sum("amount").cast(TOTAL).alias("total_sales"), F.sum("quantity").cast("bigint").alias("total_quantity"))


def daily_sales_summary(fact: DataFrame, since: date | None = None, products: DataFrame | None = None) -> DataFrame:
    """Sales and units per day, product and store, with average unit price and day name.

    ``since`` keeps dates on or after it; the comparison is on the fact's
    date column, so it reaches the scan as a pushed filter.
    """
    rows = fact if since is None else fact.where(F.col("sale_date") >= D.date_literal(since))
    lines = _known_in_small_tasks(rows, products)
    grouped = lines.groupBy(F.col("sale_date").alias("date"), "product_id", "store_id").agg(
        F.sum("total_amount").cast("decimal(12,2)").alias("total_sales"),
        F.sum("quantity").cast("int").alias("total_quantity"),
    )
    d = F.col("date")
    return grouped.select(
        "date", "product_id", "store_id", "total_sales", "total_quantity",
        ratio_half_up(cents(F.col("total_sales")), F.col("total_quantity").cast("bigint") * 100, 2)
        .cast("decimal(10,2)")
        .alias("average_unit_price"),
        D.day_name(d).alias("day_of_week"),
        D.is_weekend(d).alias("is_weekend"),
    )


def store_monthly_revenue(sales: DataFrame, stores: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Revenue and units per store and month, then the store's name and location."""
    year, month = F.year("day").alias("year"), F.month("day").alias("month")
    agg = _known_only(_sales_with_amount(sales), products).groupBy("store_id", year, month).agg(
        F.sum("amount").cast(TOTAL).alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )
    names = bounded_broadcast(stores.select("store_id", "store_name", "location"))
    return agg.join(names, on="store_id", how="left").select(
        "store_id", "year", "month", "store_name", "location", "revenue", "units"
    )


def category_monthly_revenue(
    sales: DataFrame, current_products: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Revenue, units and products per current category and month.

    Sales are first reduced to one row per product and month; only that
    reduced table is joined to the product dimension.
    """
    s = _known_only(_sales_with_amount(sales), products)
    per_product = s.groupBy("product_id", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.sum("amount").alias("revenue"), F.sum("quantity").alias("units")
    )
    ids = key_set(current_products if products is None else products, "product_id")
    categories = looked_up(current_products.select("product_id", "category"), rows=ids)
    joined = per_product.join(categories, on="product_id", how="left")
    return joined.groupBy("category", "year", "month").agg(
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("products"),
    )


def _with_supplier(lines: DataFrame, versions: DataFrame, products: DataFrame | None) -> DataFrame:
    """Lines of known products with the ``supplier_id`` of the product version valid on their ``day``.

    A product's versions are few, so they travel as one row per product, in
    which each line looks up its own; lines from before the first have none.
    """
    version = F.struct("supplier_id", "effective_date", "expiration_date")
    history = versions.groupBy("product_id").agg(F.collect_list(version).alias("versions"))
    ids = key_set(versions if products is None else products, "product_id")
    day = F.col("day")
    valid = F.filter("versions", lambda v: (v["effective_date"] <= day) & (
        v["expiration_date"].isNull() | (day < v["expiration_date"])))
    found = _known_only(lines, products).join(looked_up(history, rows=ids), on="product_id", how="left")
    return found.select(*lines.columns, F.explode_outer(valid).alias("version")).select(
        *lines.columns, "version.supplier_id")


def supplier_revenue_point_in_time(
    sales: DataFrame, versions: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Revenue and units per supplier and year, by the product version valid on each sale date."""
    lines = _sales_with_amount(sales).select("product_id", "day", "amount", "quantity")
    return _with_supplier(lines, versions, products).groupBy("supplier_id", F.year("day").alias("year")).agg(
        F.sum("amount").cast(TOTAL).alias("revenue"), F.sum("quantity").cast("bigint").alias("units")
    )


def weekend_sales_share(sales: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Per month: weekend revenue, weekday revenue and the weekend share."""
    s = _sales_with_amount(sales).where(F.col("amount").isNotNull())
    weekend = D.is_weekend(F.col("day"))
    agg = _known_only(s, products).groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.coalesce(F.sum(F.when(weekend, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("weekend_revenue"),
        F.coalesce(F.sum(F.when(~weekend, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("weekday_revenue"),
    )
    total = cents(F.col("weekend_revenue")) + cents(F.col("weekday_revenue"))
    return agg.withColumn(
        "weekend_share", ratio_half_up(cents(F.col("weekend_revenue")), total, 4).cast("decimal(10,4)")
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, item: str, buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (a strict order), with their ``rank``.

    Two levels, so no window partition holds a whole group: the top ``k``
    within each hash bucket of ``item`` first (``buckets`` times more, smaller
    window partitions), then the top ``k`` of those candidates per group.  The
    overall top ``k`` is always among the bucket winners.
    """
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(final))
    return ranked.where(F.col("rank") <= k)


def top_products_by_month(sales: DataFrame, top: int = 10, products: DataFrame | None = None) -> DataFrame:
    """The ``top`` products by revenue in each month, ties to the smaller product id."""
    s = _known_only(_sales_with_amount(sales), products)
    per_product = s.groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "product_id").agg(
        F.sum("amount").cast(TOTAL).alias("revenue")
    ).where(F.col("revenue").isNotNull())
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    ranked = top_k_per_group(per_product, ["year", "month"], order, top, "product_id")
    return ranked.select("year", "month", "rank", "product_id", "revenue")


def late_load_report(sales: DataFrame) -> DataFrame:
    """Per load day: rows staged, loaded over an hour or a day late, loaded early, oldest sale date."""
    load, sale = F.col("load_date"), F.col("sale_date")
    return sales.groupBy(F.to_date(load).alias("load_day")).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(load > D.plus_hours(sale, 1)).alias("late_rows"),
        F.count_if(load > D.plus_days(sale, 1)).alias("very_late_rows"),
        F.count_if(load < sale).alias("early_rows"),
        F.min(F.to_date(sale)).alias("oldest_sale_date"),
    )


def staging_reconciliation(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per load day: staged = accepted + unknown-product + NULL-product rows."""
    flagged = flag_known(sales.select("product_id", "load_date"), key_set(products, "product_id"),
                         "product_id", "known")
    pid = F.col("product_id")
    return flagged.groupBy(F.to_date("load_date").alias("load_day")).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("known")).alias("accepted_rows"),
        F.count_if(pid.isNotNull() & ~F.col("known")).alias("unknown_product_rows"),
        F.count_if(pid.isNull()).alias("null_product_rows"),
    )


def trend_rows_to_refresh(new_rows: DataFrame, window_start: datetime) -> DataFrame:
    """Per product with new rows: earliest affected sale date, row count, and whether it is late."""
    agg = new_rows.groupBy("product_id").agg(
        F.min(F.to_date("sale_date")).alias("first_affected_date"), F.count(F.lit(1)).alias("new_rows")
    )
    return agg.withColumn("late", F.col("first_affected_date") < D.date_literal(window_start.date()))


def price_deviation_report(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product with sales: lines, priced lines, off-list lines and price range.

    Lines are first counted per (product, price), which collapses a hot
    product to its distinct prices before the join with the catalog.
    """
    per_price = sales.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
    listed = catalog.select("product_id", "list_price")
    joined = per_price.join(listed, on="product_id", how="inner")
    priced = F.col("price").isNotNull()
    off = priced & (F.col("list_price").isNull() | (F.col("price") != F.col("list_price")))
    return joined.groupBy("product_id", "list_price").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(priced, F.col("n"))), F.lit(0)).cast("bigint").alias("priced_lines"),
        F.coalesce(F.sum(F.when(off, F.col("n"))), F.lit(0)).cast("bigint").alias("off_list_lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).select("product_id", "list_price", "lines", "priced_lines", "off_list_lines", "min_price", "max_price")


def customer_purchase_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per loyalty customer: transactions, units, revenue, first and last purchase, masked email."""
    s = _sales_with_amount(sales).where(F.col("customer_id").isNotNull())
    agg = s.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("amount").cast(TOTAL).alias("revenue"),
        F.min("day").alias("first_purchase"),
        F.max("day").alias("last_purchase"),
    )
    emails = customers.select("customer_id", mask_email(F.col("email")).alias("masked_email"))
    return agg.join(emails, on="customer_id", how="left")


def duplicate_customer_emails(customers: DataFrame) -> DataFrame:
    """Normalised emails (surrounding white space removed, lower-cased) held by two or more customers.

    Returns each such email with the number of customers and their ids in
    ascending order.
    """
    normalised = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    rows = customers.select(normalised.alias("email"), "customer_id").where(
        F.col("email").isNotNull() & (F.col("email") != "")
    )
    grouped = rows.groupBy("email").agg(
        F.count(F.lit(1)).alias("customers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids")
    )
    return grouped.where(F.col("customers") >= 2)


def resent_transaction_corrections(sales: DataFrame) -> DataFrame:
    """Transactions staged more than once whose copies disagree, with the latest copy's values.

    Two aggregation stages: first per transaction and distinct content (which
    counts versions without a distinct aggregate), then per transaction.
    """
    content = ["product_id", "sale_date", "quantity", "price", "store_id", "customer_id"]
    latest = F.struct("load_date", "price", "quantity")
    per_version = sales.groupBy("transaction_id", *content).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("load_date").alias("first_load"),
        F.max(latest).alias("latest"),
    )
    per_tx = per_version.groupBy("transaction_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("first_load").alias("first_load"),
        F.max("latest").alias("latest"),
    )
    return per_tx.where(F.col("versions") > 1).select(
        "transaction_id", "copies", "versions", "first_load",
        F.col("latest.load_date").alias("last_load"),
        F.col("latest.quantity").alias("latest_quantity"),
        F.col("latest.price").alias("latest_price"),
    )



def supplier_scorecard(
    sales: DataFrame, versions: DataFrame, catalog: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Per supplier (of the product version valid on the sale date) and quarter:
    products sold, lines, revenue and the share of priced lines charged off the list price.

    Each line looks up its product's list price and valid version, then counts
    towards its supplier, quarter and product.
    """
    lines = _sales_with_amount(sales).select("product_id", "day", "price", "amount")
    listed = looked_up(catalog.select("product_id", "list_price"))
    credited = _with_supplier(lines, versions, products).join(listed, on="product_id", how="left")
    priced = F.col("price").isNotNull()
    off = priced & (F.col("list_price").isNull() | (F.col("price") != F.col("list_price")))
    per_product = credited.groupBy(
        "supplier_id", F.year("day").alias("year"), F.quarter("day").alias("quarter"), "product_id"
    ).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue"),
        F.count_if(priced).alias("priced_lines"), F.count_if(off).alias("off_list_lines"),
    )
    card = per_product.groupBy("supplier_id", "year", "quarter").agg(
        F.count(F.lit(1)).cast("bigint").alias("products_sold"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.coalesce(F.sum("priced_lines"), F.lit(0)).cast("bigint").alias("priced_lines"),
        F.coalesce(F.sum("off_list_lines"), F.lit(0)).cast("bigint").alias("off_list_lines"),
    )
    share = ratio_half_up(F.col("off_list_lines"), F.col("priced_lines"), 4).cast("decimal(10,4)")
    return card.withColumn("off_list_share", share)
