"""Forecasts for SKUs without a year of history: their own level, their category's season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.expr import round_half_even as r2

SEASON = 52
YEAR_DAYS = 7 * SEASON
LEVEL_WEEKS = 4


def category_season(panel: DataFrame) -> DataFrame:
    """Weekly units per category, and their mean over the four weeks ending then.

    The mean is null where one of the four weeks has no sale. A null category
    is a category of its own.
    """
    totals = panel.groupBy("category", F.col("week_start").alias("_week")).agg(
        F.sum("weekly_units_sold").alias("total"))
    last = (Window.partitionBy("category").orderBy(F.unix_date("_week"))
            .rangeBetween(-7 * (LEVEL_WEEKS - 1), 0))
    return totals.withColumn("level", F.when(F.count("total").over(last) == LEVEL_WEEKS,
                                             F.avg("total").over(last)))


def short_history_forecast(panel: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast the next weeks of every SKU with under 52 weeks of history.

    The mean of a SKU's last four weeks is scaled by how its category moved a
    year before: the forecast week's total then, over the level of the weeks
    that led up to it. Where the category lacks one of these weeks, or sold
    nothing, the level stays as it is.
    """
    if not 6 <= horizon <= 8:
        raise ValueError("horizon must be 6 to 8 weeks")
    latest = Window.partitionBy("sku_id").orderBy(F.desc("week_start"))
    ranked = panel.select("sku_id", "week_start", "category", "weekly_units_sold",
                          F.row_number().over(latest).alias("_rn"))
    skus = ranked.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("history_weeks"), F.max("week_start").alias("_last"),
        F.max_by("category", "week_start").alias("_category"),
        F.avg(F.when(F.col("_rn") <= LEVEL_WEEKS, F.col("weekly_units_sold"))).alias("_level"),
    ).where(F.col("history_weeks") < SEASON)
    steps = skus.withColumn("forecast_week", F.explode(F.sequence(F.lit(1), F.lit(horizon)))) \
        .withColumn("week_start", F.date_add("_last", 7 * F.col("forecast_week")))
    season = category_season(panel)

    def year_before(day, value):
        there = season.select("category", "_week", F.col(value).alias(f"_{value}_then"))
        return there, (F.col("_category").eqNullSafe(F.col("category"))
                       & (F.col("_week") == F.date_sub(day, YEAR_DAYS)))

    out = steps.join(*year_before("week_start", "total"), "left").drop("category", "_week")
    out = out.join(*year_before("_last", "level"), "left")
    factor = F.coalesce(F.try_divide("_total_then", "_level_then"), F.lit(1.0))
    demand = F.col("_level") * factor
    return out.select(
        "sku_id", "forecast_week", "week_start", "history_weeks",
        r2(demand).alias("predicted_demand"), r2(demand * 0.8).alias("lower_bound_80"),
        r2(demand * 1.2).alias("upper_bound_80"))
