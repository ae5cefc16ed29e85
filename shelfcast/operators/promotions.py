"""Which products are worth promoting: promoted sales against the SKU's own normal sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import per_sku_side
from shelfcast.operators.stock_audit import unit_cost

#: Normal sales up to this many days away show what a promoted sale would have been.
NEARBY_DAYS = 28


def promotion_payoff(sales: DataFrame, master: DataFrame, nearby_days: int = NEARBY_DAYS) -> DataFrame:
    """Extra units and extra margin of each SKU's promoted sales.

    A promoted row is scored against the mean units and mean price of the SKU's normal rows nearby;
    without any it isn't scored. Every figure is a sum over rows, so rows are first added up per SKU
    and day, and the days around a promotion are then read in one scan.
    """
    promoted = F.col("promotion") == 1
    units, price = F.col("units_sold"), F.col("unit_price")
    days = sales.where(price > 0).groupBy("sku_id", "date").agg(
        F.count(F.when(promoted, 1)).alias("_promoted"), F.count(F.when(~promoted, 1)).alias("_normal"),
        F.sum(F.when(promoted, units)).alias("_units"), F.sum(F.when(promoted, units * price)).alias("_sales"),
        F.sum(F.when(~promoted, units)).alias("_normal_units"), F.sum(F.when(~promoted, price)).alias("_prices"))
    nearby = (Window.partitionBy("sku_id").orderBy(F.unix_date("date")).rangeBetween(-nearby_days, nearby_days))
    rows = F.sum("_normal").over(nearby)
    scored = days.withColumns({"_n": F.sum("_normal_units").over(nearby) / F.when(rows > 0, rows),
                               "_p": F.sum("_prices").over(nearby) / F.when(rows > 0, rows)}).where("_promoted > 0")
    is_scored, n = F.col("_n").isNotNull(), F.col("_promoted") * F.col("_n")
    per = scored.groupBy("sku_id").agg(
        F.sum("_promoted").alias("promoted_rows"), F.coalesce(F.sum(F.when(is_scored, F.col("_promoted"))), F.lit(0)).alias("scored_rows"),
        F.coalesce(F.sum(F.when(is_scored, F.col("_units"))), F.lit(0.0)).alias("promoted_units"),
        F.coalesce(F.sum(n), F.lit(0.0)).alias("normal_units"),
        F.sum(F.when(is_scored, F.col("_sales") - n * F.col("_p"))).alias("_extra_sales"))
    cost = F.when(F.col("_cost") > 0, F.col("_cost"))
    extra_units = F.col("promoted_units") - F.col("normal_units")
    return per.join(per_sku_side(master.select("sku_id", unit_cost().alias("_cost"))), "sku_id", "left").select(
        "sku_id", "promoted_rows", "scored_rows", "promoted_units", "normal_units",
        (100 * (F.try_divide("promoted_units", "normal_units") - 1)).alias("uplift_percent"),
        (F.col("_extra_sales") - cost * extra_units).alias("extra_margin"))
