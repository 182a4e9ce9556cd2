"""Report jobs over staged sales, the sales fact, stock counts and customers."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import dates as D
from shelfwise.functions.text import mask_email
from shelfwise.operators import demand, facts, reports, stock
from shelfwise.operators.keys import running_totals
from shelfwise.plans import params
from shelfwise.plans.dimensions import product_versions, supplier_versions
from shelfwise.sources.runs import Runs, run_key
from shelfwise.sources.tables import Sources
from shelfwise.sources.warehouse import Warehouse

SUMMARY_COLUMNS = [
    "date", "product_id", "store_id", "total_sales", "total_quantity", "average_unit_price", "day_of_week",
    "is_weekend",
]


def _all_lines(s: Sources) -> DataFrame:
    """Every staged line as a fact row; reports drop unknown products after pre-aggregating."""
    return facts.conform_sales(s.staging_sales)


def _known(s: Sources) -> DataFrame:
    return facts.known_products(s.staging_sales, s.staging_products)


def monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units sold per calendar year and month."""
    s = Sources(spark, source_dir)
    return reports.monthly_report(_all_lines(s), s.staging_products)


def daily_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales amount per product and selling day."""
    s = Sources(spark, source_dir)
    return reports.daily_product_sales(_all_lines(s), s.staging_products)


def moving_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily sales over each product's last 7 and 30 selling days."""
    s = Sources(spark, source_dir)
    return reports.moving_averages(reports.daily_product_sales(_all_lines(s), s.staging_products))


def sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-over-day growth versus each product's previous selling day."""
    s = Sources(spark, source_dir)
    return reports.sales_growth(reports.daily_product_sales(_all_lines(s), s.staging_products))


def sales_trend_load(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    changed_since: date | None = None,
) -> DataFrame:
    """The trend fact: daily sales, moving averages and growth per product and selling day.

    Written partitioned by month of the date.  With ``changed_since`` (the
    earliest sale date whose sales changed, see ``trend_rows_to_refresh``)
    only the months from that date on are recomputed and replaced, from their
    own sales and the last selling days before them in the table -- rows before
    it cannot change, since a day's averages and growth only look back.
    """
    s = Sources(spark, source_dir)
    wh = warehouse or Warehouse.fresh(spark, "sales_trend_load")
    if changed_since is None:
        trend = reports.sales_trend(_all_lines(s), s.staging_products)
    else:
        since = changed_since.replace(day=1)
        before = wh.read("fact_sales_trend").where(F.col("month") < D.date_literal(since)).select("product_id", "date", "daily_sales")
        none = before.where("false").groupBy("product_id").agg(F.collect_list(F.struct("date", "daily_sales")).alias("days"))
        last_month = (since - timedelta(days=1)).replace(day=1)
        carried = reports.carried_days(before, none, [last_month]).drop("month")
        recent = s.staging_sales.where(F.col("sale_date") >= D.ts_literal(datetime(since.year, since.month, 1)))
        daily = reports.daily_product_sales(facts.conform_sales(recent), s.staging_products)
        trend = reports.continued_trend(daily, carried, since)
    wh.replace_partitions(trend.withColumn("month", F.trunc("date", "month")), "fact_sales_trend", ["month"])
    return wh.read("fact_sales_trend").drop("month")


def daily_summary_load(spark: SparkSession, source_dir: str, as_of: datetime = params.SUMMARY_AS_OF) -> DataFrame:
    """Sales per day, product and store since ``as_of`` minus one day, written by date.

    Written with dynamic partition overwrite on ``date``: days that are
    reloaded are replaced, other days stay.
    """
    since = reports.first_day_on_or_after(as_of, 1)
    s = Sources(spark, source_dir)
    recent = s.staging_sales.where(F.col("sale_date") >= D.ts_literal(datetime(since.year, since.month, since.day)))
    summary = reports.daily_sales_summary(facts.conform_sales(recent), products=s.staging_products)
    wh = Warehouse.fresh(spark, "daily_summary_load")
    wh.replace_partitions(summary, "fact_daily_sales_summary", ["date"])
    return wh.read("fact_daily_sales_summary").select(*SUMMARY_COLUMNS)


def clustered_summary_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full daily summary written by date, clustered by product and store within a date.

    Rows are rebalanced by date (adaptive execution splits a large date over
    several tasks) and sorted by product and store within each file, so a
    filter on a date reads one folder and a filter on a product skips row
    groups by their statistics.
    """
    s = Sources(spark, source_dir)
    summary = reports.daily_sales_summary(_all_lines(s), products=s.staging_products)
    wh = Warehouse.fresh(spark, "clustered_summary_write")
    wh.write_clustered(summary, "fact_daily_sales_summary", ["date"], ["product_id", "store_id"])
    return wh.read("fact_daily_sales_summary").select(*SUMMARY_COLUMNS)


def store_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per store and month, with the store's name and location."""
    s = Sources(spark, source_dir)
    return reports.store_monthly_revenue(s.staging_sales, s.dim_store, s.staging_products)


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and products per current (cleansed) category and month."""
    s = Sources(spark, source_dir)
    current = product_versions(s.staging_products).where(F.col("is_current"))
    return reports.category_monthly_revenue(s.staging_sales, current, s.staging_products)


def supplier_revenue_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per supplier and year by the product version valid on each sale date."""
    s = Sources(spark, source_dir)
    return reports.supplier_revenue_point_in_time(s.staging_sales, product_versions(s.staging_products),
                                                  s.staging_products)


def weekend_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: weekend and weekday revenue and the weekend share."""
    s = Sources(spark, source_dir)
    return reports.weekend_sales_share(s.staging_sales, s.staging_products)


def top_products_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-revenue products of each month, ranked."""
    s = Sources(spark, source_dir)
    return reports.top_products_by_month(s.staging_sales, products=s.staging_products)


def price_deviation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalog product: lines charged off the list price and the range charged."""
    s = Sources(spark, source_dir)
    return reports.price_deviation_report(s.staging_sales, s.product_catalog)


def customer_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per loyalty customer: transactions, units, revenue, first and last purchase, masked email."""
    s = Sources(spark, source_dir)
    deduplicated = facts.latest_copy(s.staging_sales)
    return reports.customer_purchase_summary(facts.known_products(deduplicated, s.staging_products), s.dim_customer)


def trend_rows_to_refresh(
    spark: SparkSession, source_dir: str, window: tuple[datetime, datetime] = params.REFRESH_WINDOW
) -> DataFrame:
    """Per product with rows loaded in the window: the earliest sale date to recompute from."""
    s = Sources(spark, source_dir)
    new_rows = facts.loaded_between(_known(s), window[0], window[1])
    return reports.trend_rows_to_refresh(new_rows, window[0])


def masked_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers for analysts, each email masked to its first character plus a fixed pattern."""
    customers = Sources(spark, source_dir).dim_customer
    return customers.select("customer_id", "customer_name", mask_email(F.col("email")).alias("email"))


def _latest_known_counts(s: Sources) -> DataFrame:
    return stock.latest_counts(facts.known_products(s.staging_inventory, s.staging_products))


def stock_below_reorder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and product pairs whose latest count is below the reorder level."""
    s = Sources(spark, source_dir)
    return stock.below_reorder(_latest_known_counts(s), s.product_catalog)


def days_of_stock_cover(
    spark: SparkSession, source_dir: str, start: date = params.COVER_START, end: date = params.COVER_END
) -> DataFrame:
    """Per product: stock on hand across stores over recent daily unit sales, in days."""
    s = Sources(spark, source_dir)
    return stock.days_of_cover(_latest_known_counts(s), s.staging_sales, start, end)


def store_stock_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store: products counted, units on hand and products below reorder level, from latest counts."""
    s = Sources(spark, source_dir)
    return stock.store_stock_position(_latest_known_counts(s), s.product_catalog)


def dead_stock_report(
    spark: SparkSession, source_dir: str, start: date = params.COVER_START, end: date = params.COVER_END
) -> DataFrame:
    """Store and product pairs holding stock with no sale at that store in the period (default June 2025)."""
    s = Sources(spark, source_dir)
    return stock.dead_stock(_latest_known_counts(s), facts.known_products(s.staging_sales, s.staging_products),
                            start, end)


def supplier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per supplier at the time of sale and quarter: products sold, lines, revenue, off-list price share."""
    s = Sources(spark, source_dir)
    return reports.supplier_scorecard(s.staging_sales, product_versions(s.staging_products), s.product_catalog,
                                      s.staging_products)


def supplier_purchase_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """What to reorder from each supplier: products short of stock, units missing and whom to contact."""
    s = Sources(spark, source_dir)
    current = F.col("is_current")
    return stock.purchase_list(
        stock.below_reorder(_latest_known_counts(s), s.product_catalog), s.product_catalog,
        product_versions(s.staging_products).where(current), supplier_versions(s.staging_suppliers).where(current))


def stock_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transfers between stores that cover shortages of a product from other stores' surplus."""
    s = Sources(spark, source_dir)
    return stock.transfer_plan(_latest_known_counts(s), s.product_catalog)


def stock_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and month: units sold over the mean of the latest stock counts across stores."""
    s = Sources(spark, source_dir)
    turned = stock.turnover(s.staging_sales, s.staging_inventory)
    return turned.join(s.staging_products.select("product_id").distinct(), "product_id", "left_semi")


def stock_count_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stock count against the previous one less the units sold since: missing stock and goods received."""
    s = Sources(spark, source_dir)
    sales = facts.latest_copy(s.staging_sales, order=facts.LATEST)
    return stock.count_variance(facts.known_products(s.staging_inventory, s.staging_products), sales)


def abc_product_classes(
    spark: SparkSession, source_dir: str, limits: tuple[int, int] = params.CLASS_LIMITS
) -> DataFrame:
    """Products ranked and classed by revenue: A up to the first limit (percent of all revenue), B up to the second, C."""
    s = Sources(spark, source_dir)
    sales = facts.latest_copy(s.staging_sales, order=facts.LATEST)
    revenue = sales.groupBy("product_id").agg(F.sum((F.col("price") * F.col("quantity")).cast("decimal(20,2)")).alias("revenue"))
    products = s.staging_products.select("product_id").where("product_id IS NOT NULL").distinct().join(revenue, "product_id", "left")
    products = products.select("product_id", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"), F.lit(1).alias("one"))
    products = products.withColumn("earned", F.greatest("revenue", F.lit(0)).cast("decimal(20,2)"))
    ranked = running_totals(products, {"ahead": "one", "earned_ahead": "earned"}, [F.desc("revenue"), "product_id"])
    total = ranked.agg(F.coalesce(F.sum("earned"), F.lit(0))).first()[0]
    share = F.col("earned_ahead") * 100
    of_total = [F.lit(total).cast("decimal(30,2)") * limit for limit in limits]
    group = F.when(F.col("revenue") <= 0, "C").when(share < of_total[0], "A").when(share < of_total[1], "B").otherwise("C")
    return ranked.select("product_id", "revenue", (F.col("ahead") + 1).cast("bigint").alias("revenue_rank"), group.alias("class"))


def daily_summary_catch_up(
    spark: SparkSession, source_dir: str, window: tuple[datetime, datetime] = params.REFRESH_WINDOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild the day and product summary for every date that sales loaded in the window touch.

    A correction touches the date it moves a sale to and the one it moves it
    from.  Each date is replaced whole, also one that no sale is left on.
    """
    s = Sources(spark, source_dir)
    copies = facts.loaded_between(s.staging_sales, None, window[1])
    loaded = facts.loaded_between(copies, window[0], window[1]).select("transaction_id").distinct()
    touched = copies.join(loaded, "transaction_id", "left_semi").select(F.to_date("sale_date").alias("date")).distinct()
    dates = spark.createDataFrame(touched.collect(), "date date")  # bounded by the calendar
    # Only sales with a copy on these dates can count there; all copies of each decide which one does.
    there = copies.join(F.broadcast(dates), F.to_date("sale_date") == F.col("date"), "left_semi").select("transaction_id").distinct()
    sales = facts.latest_copy(copies.join(there, "transaction_id", "left_semi"), order=facts.LATEST)
    summary = reports.daily_product_summary(sales, s.staging_products).join(F.broadcast(dates), "date", "left_semi")
    wh = warehouse or Warehouse.fresh(spark, "daily_summary_catch_up")
    run = Runs(wh, run_key(window[1]))
    run.rewrite(summary, "daily_product_summary", "date", dates)
    run.finish(spark.createDataFrame([(run.current, window[1])], "run string, as_of timestamp_ntz"))
    return Runs(wh).latest("daily_product_summary", dates).select("date", "product_id", "total_sales", "total_quantity")


def monthly_demand_forecast(spark: SparkSession, source_dir: str, month: date = params.FORECAST_MONTH) -> DataFrame:
    """Units of each product to expect in ``month``, beside those of the month before and what was sold in the end."""
    s = Sources(spark, source_dir)
    return demand.demand_forecast(s.staging_sales, s.staging_products, month)
