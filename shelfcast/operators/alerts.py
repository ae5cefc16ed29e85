"""Stock alerts: raised as counts arrive, and risk levels checked against later counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.expr import clip, count_if, first_match, nan_to_null
from shelfcast.operators import clean

COUNT_COLUMNS = ["date", "sku_id", "on_hand_units", "on_order_units", "lead_time_days",
                 "reorder_point", "safety_level", "loaded_at"]


def given_counts(raw: DataFrame) -> DataFrame:
    """Typed stock counts of raw snapshot rows that say how many units were on hand."""
    return clean.typed_snapshots(raw.where(nan_to_null("on_hand_units").isNotNull()))


def risk_alert_hits(risk: DataFrame, counts: DataFrame) -> DataFrame:
    """How often each risk level and stockout flag was followed by empty stock.

    ``risk`` has scored SKU-weeks, ``counts`` one stock count per SKU and date.
    A SKU-week's window is its lead time, from the day after the week on. It
    holds a count exactly if the SKU's next count lies in it, and a stockout if
    the next empty count does. So one scan of each SKU's days, latest first,
    answers all windows, however long they are and however many counts they
    hold; no week is paired with each count in its window.
    """
    weeks = risk.select("sku_id", "risk_level", "stockout_flag",
                        F.date_add("week_start", 7).alias("date"),
                        F.ceil("lead_time_days").cast("int").alias("_days"), F.lit(1).alias("_side"))
    seen = counts.select("sku_id", "date", F.lit(0).alias("_side"), F.col("date").alias("_count"),
                         F.when(F.col("on_hand_units") <= 0, F.col("date")).alias("_empty"))
    ahead = (Window.partitionBy("sku_id").orderBy(F.desc("date"), "_side")
             .rowsBetween(Window.unboundedPreceding, 0))
    both = weeks.unionByName(seen, allowMissingColumns=True).withColumns(
        {c: F.last(c, ignorenulls=True).over(ahead) for c in ("_count", "_empty")})
    end = F.date_add("date", F.col("_days"))
    per = both.where(F.col("_side") == 1).groupBy("risk_level", "stockout_flag").agg(
        F.count(F.lit(1)).alias("sku_weeks"), count_if(F.col("_count") < end).alias("scored_weeks"),
        count_if(F.col("_empty") < end).alias("stockout_weeks"))
    return per.withColumn("stockout_percent",
                          F.try_divide(100.0 * F.col("stockout_weeks"), F.col("scored_weeks")))


def stock_alerts(counts: DataFrame, log: DataFrame, cover_weeks: float = 4.0) -> DataFrame:
    """Counts that announce a stockout, by the forecast in force when they were loaded.

    ``log`` has logged forecasts with ``week_start_date``. Each count takes the
    forecast of its own SKU and week from the last run issued before it was
    loaded; without one there is no alert. Equal counts give one alert; a
    recount is a count of its own.
    """
    runs = log.select("sku_id", F.col("week_start_date").alias("_week"), "issued_at", "run_id",
                      F.col("predicted_demand").alias("forecast_weekly_demand"))
    known = (counts.select(*COUNT_COLUMNS).distinct().withColumn("_week", F.trunc("date", "week"))
             .join(runs, ["sku_id", "_week"]).where(F.col("issued_at") <= F.col("loaded_at")))
    judged = known.groupBy(*COUNT_COLUMNS).agg(F.max_by(
        F.struct("run_id", "forecast_weekly_demand"), F.struct("issued_at", "run_id")).alias("_run")
    ).select(*COUNT_COLUMNS, "_run.*")
    f, stock = F.col("forecast_weekly_demand"), F.col("on_hand_units") + F.col("on_order_units")
    lead = clip(F.when(F.col("lead_time_days") > 0, F.col("lead_time_days")).otherwise(14.0), 1, 365)
    projected = stock - f * lead / 7.0
    status = first_match([(projected <= 0, "STOCKOUT RISK"),
                          (stock / F.greatest(f, F.lit(0.01)) <= cover_weeks, "LOW COVERAGE")], None)
    return judged.withColumns({"assumed_lead_time_days": lead, "projected_inventory": projected,
                               "status": status}).where(F.col("status").isNotNull())
