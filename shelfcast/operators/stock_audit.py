"""What stock counts reveal: sales lost while a SKU was out of stock, and stock nobody accounts for.

Sales are added up per SKU and day before anything else, so a best seller's rows are combined where
they lie, and each SKU's days are then scanned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.expr import first_match, round_half_even as r2
from shelfcast.operators.joins import per_sku_side

#: Days before a spell without stock that show what the SKU normally sells.
NORMAL_DAYS = 28


def unit_cost() -> Column:
    """A product's cost, or 70 percent of its list price where none is recorded."""
    return F.when(F.col("unit_cost") == 0, 0.7 * F.col("list_price")).otherwise(F.col("unit_cost"))


def _sales_days(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sku_id", "date").agg(F.sum("units_sold").alias("_sold"))


def empty_spells(counts: DataFrame) -> DataFrame:
    """Unbroken runs of empty stock counts: sku_id, start_date and end_date.

    A spell ends the day before stock is next seen, or with the SKU's last count.
    """
    by_date = Window.partitionBy("sku_id").orderBy("date")
    empty = F.col("on_hand_units") <= 0
    runs = counts.select("sku_id", "date", empty.alias("_empty"), F.lead("date").over(by_date).alias("_next"),
                         F.count(F.when(~empty, 1)).over(by_date).alias("_run"))
    return runs.where("_empty").groupBy("sku_id", "_run").agg(
        F.min("date").alias("start_date"),
        F.coalesce(F.date_sub(F.max_by("_next", "date"), 1), F.max("date")).alias("end_date")).drop("_run")


def lost_sales(sales: DataFrame, counts: DataFrame, master: DataFrame) -> DataFrame:
    """Units and revenue that each SKU lost in each spell without stock.

    ``counts`` has one count per SKU and date. What a SKU would have sold is its mean of the 28 days
    before the spell, less days without stock and days before its first sale; with no such day
    nothing can be estimated. Units sold during the spell, from stock not counted, aren't lost.
    """
    spells = empty_spells(counts)
    out = spells.select("sku_id", "start_date", "end_date", F.explode(F.sequence("start_date", "end_date")).alias("date"))
    days = _sales_days(sales).join(out, ["sku_id", "date"], "full")
    sku = Window.partitionBy("sku_id")
    before = sku.orderBy(F.unix_date("date")).rangeBetween(-NORMAL_DAYS, -1)
    in_spell = F.col("start_date").isNotNull()
    scanned = days.withColumn("_first", F.min(F.when(F.col("_sold").isNotNull(), F.col("date"))).over(sku)).withColumns({
        "_normal": F.coalesce(F.sum(F.when(~in_spell, F.col("_sold"))).over(before), F.lit(0.0)),
        "_without": F.count(F.when(in_spell & (F.col("date") >= F.col("_first")), 1)).over(before)})
    known = F.least(F.datediff("date", "_first"), F.lit(NORMAL_DAYS)) - F.col("_without")
    normal = F.when(known > 0, F.col("_normal") / known)
    per = scanned.where(in_spell).groupBy("sku_id", "start_date", "end_date").agg(
        F.count(F.lit(1)).alias("days"), F.coalesce(F.sum("_sold"), F.lit(0.0)).alias("sold_units"),
        F.max(F.when(F.col("date") == F.col("start_date"), normal)).alias("normal_daily_units"))
    expected = F.col("normal_daily_units") * F.col("days")
    lost = F.when(expected.isNotNull(), F.greatest(expected - F.col("sold_units"), F.lit(0.0)))
    return (per.join(per_sku_side(master.select("sku_id", "list_price")), "sku_id", "left")
            .withColumn("lost_units", lost)
            .withColumn("lost_revenue", F.col("lost_units") * F.coalesce("list_price", F.lit(0.0)))
            .drop("list_price"))


def stock_count_audit(sales: DataFrame, counts: DataFrame, master: DataFrame) -> DataFrame:
    """Every stock count against the SKU's previous count and the sales since.

    ``counts`` has one count per SKU and date. Stock that is gone without a sale is missing; stock
    beyond what was on order at the previous count came unordered.
    """
    given = counts.select("sku_id", "date", F.col("date").alias("_count"), "on_hand_units", "on_order_units")
    latest_first = (Window.partitionBy("sku_id").orderBy(F.desc("date"), F.col("_count").isNull())
                    .rowsBetween(Window.unboundedPreceding, 0))
    both = given.unionByName(_sales_days(sales), allowMissingColumns=True).withColumn(
        "_count", F.last("_count", ignorenulls=True).over(latest_first))
    per = both.where(F.col("_count").isNotNull()).groupBy("sku_id", F.col("_count").alias("date")).agg(
        F.coalesce(F.sum("_sold"), F.lit(0.0)).alias("sold_units"),
        F.max("on_hand_units").alias("counted_units"), F.max("on_order_units").alias("_ordered"))
    by_date = Window.partitionBy("sku_id").orderBy("date")
    previous = {name: F.lag(c).over(by_date) for name, c in
                {"previous_date": "date", "previous_units": "counted_units", "_due": "_ordered"}.items()}
    difference = F.col("difference")
    status = first_match([(difference < 0, "MISSING"), (difference > F.col("_due"), "UNORDERED")], "EXPLAINED")
    cost = F.coalesce("_cost", F.lit(0.0))
    return (per.withColumns(previous).where(F.col("previous_date").isNotNull())
            .withColumn("difference", r2(F.col("counted_units") - (F.col("previous_units") - F.col("sold_units"))))
            .join(per_sku_side(master.select("sku_id", unit_cost().alias("_cost"))), "sku_id", "left")
            .select("sku_id", "date", "previous_date", "previous_units", "sold_units", "counted_units", "difference",
                    status.alias("status"),
                    F.when(difference < 0, -difference * cost).otherwise(0.0).alias("missing_value")))
