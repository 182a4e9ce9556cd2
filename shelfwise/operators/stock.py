"""Stock position: latest counts per product and store, reorder alerts, days of cover."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import dates as D
from shelfwise.functions.numeric import ratio_half_up


def latest_counts(counts: DataFrame) -> DataFrame:
    """Per product and store, the count with the greatest time, then greatest id (recounts)."""
    latest = F.max(F.struct("inventory_date", "inventory_id", "quantity"))
    return counts.groupBy("product_id", "store_id").agg(latest.alias("_c")).select(
        "product_id", "store_id",
        F.col("_c.inventory_date").alias("count_time"),
        F.col("_c.inventory_id").alias("inventory_id"),
        F.col("_c.quantity").alias("quantity_on_hand"),
    )


def below_reorder(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs whose latest quantity is below the product's reorder level, with the shortfall."""
    levels = catalog.select("product_id", "reorder_level").where(F.col("reorder_level").isNotNull())
    joined = latest.join(levels, on="product_id", how="inner")
    return joined.where(F.col("quantity_on_hand") < F.col("reorder_level")).select(
        "product_id", "store_id", "count_time", "quantity_on_hand", "reorder_level",
        (F.col("reorder_level") - F.col("quantity_on_hand")).cast("int").alias("shortfall"),
    )


def days_of_cover(latest: DataFrame, sales: DataFrame, start: date, end: date) -> DataFrame:
    """Stock on hand over all stores divided by daily units sold in [start, end], in days."""
    days = (end - start).days + 1
    stock = latest.groupBy("product_id").agg(F.sum("quantity_on_hand").cast("bigint").alias("stock_on_hand"))
    window = sales.where(
        (F.col("sale_date") >= D.date_literal(start).cast("timestamp_ntz"))
        & (F.col("sale_date") < D.date_literal(end).cast("timestamp_ntz") + F.make_dt_interval(F.lit(1)))
    )
    units = window.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    joined = stock.join(units, on="product_id", how="left")
    sold = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    cover = F.when(sold > 0, ratio_half_up(F.col("stock_on_hand") * days, sold, 2)).cast("decimal(20,2)")
    return joined.select(
        "product_id", "stock_on_hand", sold.alias(f"units_last_{days}_days"), cover.alias("days_of_cover")
    )


def store_stock_position(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per store: products counted, units on hand and products below their reorder level.

    Built from each product's latest count in the store; the catalog has one
    row per product, so the left join never multiplies counts.
    """
    levels = catalog.select("product_id", "reorder_level")
    joined = latest.join(levels, on="product_id", how="left")
    below = F.col("quantity_on_hand") < F.col("reorder_level")
    return joined.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("products_counted"),
        F.sum("quantity_on_hand").cast("bigint").alias("units_on_hand"),
        F.count_if(below).alias("products_below_reorder"),
        F.max("count_time").alias("latest_count_time"),
    )


def dead_stock(latest: DataFrame, sales: DataFrame, start: date, end: date) -> DataFrame:
    """Pairs with stock on hand in their latest count but no sale at that store in [start, end].

    Sales are reduced to the last sale date per product and store before the
    join, so the join input is one row per pair however many lines it has.
    """
    last_sale = sales.where(F.col("sale_date") < D.date_literal(end).cast("timestamp_ntz") + F.make_dt_interval(F.lit(1)))
    last_sale = last_sale.groupBy("product_id", "store_id").agg(F.max(F.to_date("sale_date")).alias("last_sale_date"))
    stocked = latest.where(F.col("quantity_on_hand") > 0)
    joined = stocked.join(last_sale, on=["product_id", "store_id"], how="left")
    idle = F.col("last_sale_date").isNull() | (F.col("last_sale_date") < D.date_literal(start))
    return joined.where(idle).select("product_id", "store_id", "count_time", "quantity_on_hand", "last_sale_date")


def purchase_list(short: DataFrame, catalog: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per product below its reorder level somewhere: stores and units short, and whom to contact."""
    needed = short.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("stores_short"), F.sum("shortfall").cast("bigint").alias("units_short"))
    named = needed.join(catalog.select("product_id", "product_code"), "product_id", "left").join(
        products.select("product_id", "product_name", "supplier_id"), "product_id", "left")
    contact = ["supplier_id", "supplier_name", "contact_person", "phone", "email"]
    return named.join(suppliers.select(*contact), "supplier_id", "left").select(
        *contact, "product_id", "product_code", "product_name", "stores_short", "units_short")


def transfer_plan(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Units of each product to move from stores above its reorder level to stores below it.

    Spare and missing units are lined up, the largest amounts first, and meet
    where their places overlap.  A line has one entry a store.
    """
    gap = latest.join(catalog.select("product_id", "reorder_level"), "product_id").select(
        "product_id", "store_id", (F.col("quantity_on_hand").cast("long") - F.col("reorder_level")).alias("gap"))

    def line(rows: DataFrame, name: str) -> DataFrame:
        order = Window.partitionBy("product_id").orderBy(F.desc(F.abs("gap")), "store_id")
        end = F.sum(F.abs("gap")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        return rows.select("product_id", F.col("store_id").alias(f"{name}_store_id"), (end - F.abs("gap")).alias(f"{name}_start"), end.alias(f"{name}_end"))

    units = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    both = line(gap.where("gap > 0"), "from").join(line(gap.where("gap < 0"), "to"), "product_id")
    return both.select("product_id", "from_store_id", "to_store_id", units.alias("units")).where("units > 0")


def turnover(sales: DataFrame, counts: DataFrame) -> DataFrame:
    """Per product and month: units sold over the mean of its latest stock counts across stores.

    A count stays a store's latest until the next one, so each month only adds
    to the running sum and number what its last counts change.
    """
    month = F.trunc("sale_date", "month").alias("month")
    sold = sales.groupBy("product_id", month).agg(F.sum("quantity").alias("units"))
    last = counts.groupBy("product_id", "store_id", F.trunc("inventory_date", "month").alias("month")).agg(
        F.max(F.struct("inventory_date", "inventory_id", "quantity"))["quantity"].cast("long").alias("quantity"))
    before = F.lag("quantity").over(Window.partitionBy("product_id", "store_id").orderBy("month"))
    changes = last.withColumn("before", before).groupBy("product_id", "month").agg(
        F.sum(F.col("quantity") - F.coalesce("before", F.lit(0))).alias("more"), F.count_if(F.col("before").isNull()).alias("stores"))
    so_far = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rows = sold.join(changes, ["product_id", "month"], "full_outer").select(
        "product_id", F.year("month").alias("year"), F.month("month").alias("month"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold"),
        F.sum("more").over(so_far).alias("stock"), F.sum("stores").over(so_far).alias("stores"))
    turned = F.when(F.col("stock") > 0, ratio_half_up(F.col("units_sold") * F.col("stores"), F.col("stock"), 4))
    return rows.select("product_id", "year", "month", "units_sold",
                       ratio_half_up(F.col("stock"), F.col("stores"), 2).cast("decimal(20,2)").alias("average_stock"),
                       turned.cast("decimal(20,4)").alias("turnover"))


def count_variance(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Each stock count against the count before it less the units sold in between.

    Sales and counts of a product and store run past in order of time with the
    units sold so far, so no sale is paired with a count.
    """
    place = ["product_id", "store_id"]
    one = counts.groupBy(*place, F.col("inventory_date").alias("time")).agg(
        F.max(F.struct("inventory_id", "quantity")).alias("count")).withColumn("units", F.lit(None).cast("long"))
    sold = sales.groupBy(*place, F.col("sale_date").alias("time")).agg(F.sum("quantity").alias("units"))
    in_order = Window.partitionBy(*place).orderBy("time")
    until = one.unionByName(sold, allowMissingColumns=True).withColumn(
        "sold", F.coalesce(F.sum("units").over(in_order), F.lit(0))).where("count IS NOT NULL")

    def previous(column: str) -> Column:
        return F.lag(column).over(in_order)

    rows = until.select(
        "count.inventory_id", *place, previous("time").alias("previous_count_time"), F.col("time").alias("count_time"),
        previous("count.quantity").alias("previous_quantity"), F.col("count.quantity").alias("quantity"),
        (F.col("sold") - previous("sold")).cast("bigint").alias("units_sold")).where("previous_count_time IS NOT NULL")
    expected = (F.col("previous_quantity") - F.col("units_sold")).cast("bigint")
    return rows.select("*", expected.alias("expected_quantity"), (F.col("quantity") - expected).cast("bigint").alias("variance"))
