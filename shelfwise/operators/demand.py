"""Demand forecasts from the sales history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import dates as D
from shelfwise.operators.facts import LATEST, known_products


def demand_forecast(staged_sales: DataFrame, products: DataFrame, month: date, months: int = 6) -> DataFrame:
    """Units of each product to expect in ``month``: the median of its last ``months`` months, from its first sale on.

    A median leaves out single bulk orders and keying slips.  The forecast sees
    each transaction as it stood among sales dated before ``month``, so later
    sales, and corrections that move a sale past that date, never change it.
    Months without sales count as 0, and a forecast is at least 0.
    """
    start = D.date_literal(month)
    before = F.col("sale_date") < start
    copy = F.struct(*LATEST)
    last = staged_sales.groupBy("transaction_id").agg(F.max(copy).alias("now"), F.max(F.when(before, copy)).alias("past"))
    either = last.select(F.explode(F.array(
        F.struct(F.lit(True).alias("current"), F.col("now").alias("sale")), F.struct(F.lit(False).alias("current"), F.col("past").alias("sale")),
    )).alias("row")).select("row.current", "row.sale.*").where("sale_date IS NOT NULL")

    ago = F.months_between(start, F.trunc("sale_date", "month")).cast("int")
    by_month = either.groupBy("product_id", "current", ago.alias("ago")).agg(F.sum("quantity").alias("units"))

    def units(current: bool, months_ago: int):
        return F.coalesce(F.sum(F.when((F.col("current") == current) & (F.col("ago") == months_ago), F.col("units"))), F.lit(0)).cast("bigint")

    rows = by_month.groupBy("product_id").agg(
        units(True, 1).alias("last_month_units"), units(True, 0).alias("actual_units"),
        F.array(*[units(False, k) for k in range(1, months + 1)]).alias("history"),
        F.max(F.when(~F.col("current"), F.col("ago"))).alias("age"), F.count_if(F.col("current") & (F.col("ago") > 0)).alias("months_sold"),
    ).where("months_sold > 0")
    history = F.sort_array(F.slice("history", 1, F.least("age", F.lit(months))))
    n = F.size("sorted")
    middle = (F.element_at("sorted", F.floor((n + 1) / 2).cast("int")) + F.element_at("sorted", (F.floor(n / 2) + 1).cast("int"))) / 2
    return known_products(rows.withColumn("sorted", history), products).select(
        "product_id", "last_month_units", "actual_units", F.greatest(middle, F.lit(0.0)).cast("double").alias("forecast_units"))
