"""Safety stock per SKU, and the orders that keep projected stock above it.

Safety stock covers demand that varies while an order is on its way. The
order schedule then walks each SKU's forecast weeks in order, one week's
closing stock opening the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.expr import clip, nan_to_null, round_half_even as r2

DEFAULT_LEAD_TIME_DAYS = 14.0

#: Standard deviations of demand that a 95 percent service level covers.
SERVICE_FACTOR = 1.645


def latest_lead_time(snapshots: DataFrame) -> DataFrame:
    """Each SKU's lead time from its latest stock count that gives one, 1 to 365 days."""
    given = snapshots.where(F.col("lead_time_days") > 0)
    return given.groupBy("sku_id").agg(
        clip(F.max_by("lead_time_days", "date"), 1.0, 365.0).alias("lead_time_days"))


def safety_stock(panel: DataFrame, snapshots: DataFrame,
                 service_factor: float = SERVICE_FACTOR) -> DataFrame:
    """Safety stock from the deviation of weekly demand and the supplier's lead time.

    Weeks between a SKU's first and last sale that have no panel row count as
    weeks without demand. They are never built: the squared distances of the
    present weeks from their own mean and the number of empty weeks give the
    deviation over all of them. A SKU with one week has no deviation, hence
    no safety stock.
    """
    y = F.col("weekly_units_sold")
    per = panel.groupBy("sku_id").agg(
        (F.datediff(F.max("week_start"), F.min("week_start")) / 7 + 1).cast("long").alias("weeks"),
        F.count(y).alias("_rows"), F.avg(y).alias("_mean"),
        F.when(F.max(y) > F.min(y), F.var_pop(y) * F.count(y)).otherwise(0.0).alias("_squares"))
    weeks, rows = F.col("weeks"), F.col("_rows")
    squares = F.col("_squares") + F.col("_mean") ** 2 * rows * (weeks - rows) / weeks
    deviation = F.when(weeks > 1, F.sqrt(squares / (weeks - 1)))
    lead = F.coalesce(F.col("lead_time_days"), F.lit(DEFAULT_LEAD_TIME_DAYS))
    return per.join(latest_lead_time(snapshots), "sku_id", "left").select(
        "sku_id", "weeks", (F.col("_mean") * rows / weeks).alias("mean_weekly_demand"),
        deviation.alias("demand_std"), lead.alias("lead_time_days"),
        (F.lit(service_factor) * deviation * F.sqrt(lead / 7.0)).alias("safety_stock"))


def latest_runs(log: DataFrame) -> DataFrame:
    """The rows of each SKU's last forecast run: issued last, then with the greatest id."""
    last = log.groupBy("sku_id").agg(F.max(F.struct("issued_at", "run_id")).alias("_last"))
    return log.join(last, "sku_id").where(
        F.struct("issued_at", "run_id") == F.col("_last")).drop("_last")


def _ordered_week(stock: Column, week: Column) -> Column:
    """One week of the schedule, from the stock that it opens with."""
    left = stock - F.coalesce(week["predicted_demand"], F.lit(0.0))
    short = r2(week["safety_stock"] - left)
    order = F.when(short > 0, F.ceil(short)).otherwise(F.lit(0)).cast("long")
    return F.struct(week.alias("week"), stock.alias("opening_stock"), order.alias("order_units"),
                    r2(left + order).alias("closing_stock"))


def replenishment_schedule(log: DataFrame, safety: DataFrame) -> DataFrame:
    """What to order for each forecast week, by when, and the stock that follows.

    ``log`` has logged forecasts, identical rows once, with ``week_start_date``;
    ``safety`` the result of :func:`safety_stock`. Stock never closes a week
    below the safety stock. SKUs that ``safety`` lacks have none, and a lead
    time of 14 days. A missing forecast counts as no demand.
    """
    level = safety.select("sku_id", "lead_time_days", r2(F.col("safety_stock")).alias("safety_stock"))
    stock = [F.coalesce(nan_to_null(c), F.lit(0.0)) for c in ("on_hand_units", "on_order_units")]
    week = F.struct("forecast_week", F.col("week_start_date").alias("week_start"),
                    "predicted_demand", F.greatest(stock[0] + stock[1], F.lit(0.0)).alias("stock"),
                    F.coalesce("safety_stock", F.lit(0.0)).alias("safety_stock"))
    runs = latest_runs(log).join(level, "sku_id", "left").groupBy("sku_id", "run_id").agg(
        F.array_sort(F.collect_list(week)).alias("weeks"),
        F.min("week_start_date").alias("_first"),
        F.ceil(F.coalesce(F.first("lead_time_days"), F.lit(DEFAULT_LEAD_TIME_DAYS)))
        .cast("int").alias("_lead"))
    first = F.array(_ordered_week(F.get("weeks", F.lit(0))["stock"], F.get("weeks", F.lit(0))))
    later = F.slice("weeks", F.lit(2), F.size("weeks"))
    planned = F.aggregate(later, first, lambda done, w: F.array_append(
        done, _ordered_week(F.element_at(done, -1)["closing_stock"], w)))
    order_by = F.date_sub("p.week.week_start", F.col("_lead"))
    return runs.select("sku_id", "run_id", "_first", "_lead", F.explode(planned).alias("p")).select(
        "sku_id", "run_id", "p.week.forecast_week", "p.week.week_start", "p.week.predicted_demand",
        "p.week.safety_stock", "p.opening_stock", "p.order_units", "p.closing_stock",
        order_by.alias("order_by"), (order_by >= F.col("_first")).alias("in_time"))
