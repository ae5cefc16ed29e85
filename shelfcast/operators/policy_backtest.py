"""Past demand replayed under a reorder rule, to compare ways of setting safety stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.expr import clip, round_half_even as r2
from shelfcast.operators.replenishment import DEFAULT_LEAD_TIME_DAYS, SERVICE_FACTOR

NO_ORDERS = "array<struct<due:int,units:double>>"


def weekly_targets(panel: DataFrame) -> DataFrame:
    """The stock each SKU-week aims for under each policy, from what was known that week.

    Weeks between a SKU's first and last panel row that have none count as weeks without demand.
    """
    spine = panel.groupBy("sku_id").agg(F.min("week_start").alias("_a"), F.max("week_start").alias("_b")).select(
        "sku_id", F.posexplode(F.expr("sequence(_a, _b, interval 7 days)")).alias("week", "week_start"))
    known = Window.partitionBy("sku_id").orderBy("week")
    weeks = spine.join(panel.select("sku_id", "week_start", "weekly_units_sold", "lead_time_days", "reorder_point"),
                       ["sku_id", "week_start"], "left").withColumn("demand", F.coalesce("weekly_units_sold", F.lit(0.0)))

    def latest(c: str) -> Column:
        return F.last(F.when(F.col(c) > 0, F.col(c)), ignorenulls=True).over(known)

    lead = clip(F.coalesce(latest("lead_time_days"), F.lit(DEFAULT_LEAD_TIME_DAYS)), 1, 365)
    varying = F.when(F.col("week") > 0, F.stddev_samp("demand").over(known)).otherwise(0.0)
    rated = weeks.select("sku_id", "week", "demand", (lead / 7).alias("lead"),
                         F.avg("demand").over(known.rowsBetween(-3, 0)).alias("mean"),
                         F.coalesce(latest("reorder_point"), F.lit(0.0)).alias("reorder_point"),
                         varying.alias("deviation"))
    safety = {"reorder_point": F.col("reorder_point"),
              "statistical": SERVICE_FACTOR * F.col("deviation") * F.sqrt("lead")}
    policies = F.array(*[F.struct(F.lit(name).alias("policy"), (F.col("mean") * F.col("lead") + s).alias("target"))
                         for name, s in safety.items()])
    return rated.select("sku_id", "week", "demand", "lead", F.inline(policies))


def _whole_units(c: Column) -> Column:
    return F.ceil(r2(c)).cast("double")


def _units(orders: Column) -> Column:
    return F.aggregate(orders, F.lit(0.0), lambda total, order: total + order["units"])


def _replayed_week(state: Column, week: Column) -> Column:
    """Due orders arrive, stock serves demand, and what is lacking to the target is ordered."""
    stock = state["stock"] + _units(F.filter(state["orders"], lambda o: o["due"] <= week["week"]))
    waiting = F.filter(state["orders"], lambda o: o["due"] > week["week"])
    left, lost = F.greatest(stock - week["demand"], F.lit(0.0)), F.greatest(week["demand"] - stock, F.lit(0.0))
    order = F.greatest(_whole_units(week["target"] - left - _units(waiting)), F.lit(0.0))
    due = (week["week"] + F.ceil(week["lead"])).cast("int")
    return F.struct(left.alias("stock"), F.array_append(waiting, F.struct(due.alias("due"), order.alias("units"))).alias("orders"),
                    (state["lost"] + lost).alias("lost"), (state["short"] + F.when(lost > 0, 1).otherwise(0)).alias("short"),
                    (state["ordered"] + order).alias("ordered"), (state["held"] + left).alias("held"))


def reorder_policy_backtest(panel: DataFrame) -> DataFrame:
    """Units lost, service level and stock held per SKU had a reorder policy been followed.

    'reorder_point' keeps the recorded reorder point as safety stock, 'statistical' what the
    deviation of demand so far calls for. A SKU's weeks are folded in order, as each week opens
    with the stock and the open orders that the last one left.
    """
    replays = weekly_targets(panel).groupBy("sku_id", "policy").agg(
        F.array_sort(F.collect_list(F.struct("week", "demand", "lead", "target"))).alias("_weeks"),
        F.count(F.lit(1)).alias("weeks"), F.sum("demand").alias("demand_units"))
    opening = F.struct(_whole_units(F.get("_weeks", F.lit(0))["target"]).alias("stock"), F.array().cast(NO_ORDERS).alias("orders"),
                       F.lit(0.0).alias("lost"), F.lit(0).alias("short"), F.lit(0.0).alias("ordered"), F.lit(0.0).alias("held"))
    end = replays.withColumn("_end", F.aggregate("_weeks", opening, _replayed_week))
    demand, lost = F.col("demand_units"), F.col("_end.lost")
    return end.select("sku_id", "policy", "weeks", "demand_units", lost.alias("lost_units"),
                      (100 * F.try_divide(demand - lost, demand)).alias("fill_rate_percent"),
                      F.col("_end.short").cast("long").alias("stockout_weeks"), F.col("_end.ordered").alias("ordered_units"),
                      (F.col("_end.held") / F.col("weeks")).alias("mean_stock"))


def policy_totals(replays: DataFrame) -> DataFrame:
    """The replays added up per policy, with the share of all demand that was served."""
    demand, lost = F.sum("demand_units"), F.sum("lost_units")
    return replays.groupBy("policy").agg(
        F.count(F.lit(1)).alias("skus"), demand.alias("demand_units"), lost.alias("lost_units"),
        (100 * F.try_divide(demand - lost, demand)).alias("fill_rate_percent"),
        F.sum("stockout_weeks").alias("stockout_weeks"), F.sum("ordered_units").alias("ordered_units"),
        F.sum("mean_stock").alias("mean_stock"))
