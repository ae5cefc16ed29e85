"""Dimension joins, the as-of stock join and the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.expr import monday_weekday, nan_to_null, week_start
from shelfcast.operators.sequence import DEFAULT_BLOCK_ROWS, add_positions, blocked_window

# Within a SKU, daily rows are ordered by these columns (date first).
DAILY_ORDER = ["date", "loaded_at", "units_sold", "unit_price", "revenue", "promotion"]

STOCK_COLUMNS = ["on_hand_units", "on_order_units", "lead_time_days", "reorder_point"]

# Largest per-SKU dimension table broadcast to every task (about 100 bytes a row).
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a dimension table only after checking its row count.

    Beyond ``max_rows`` the shuffle join stays and adaptive execution splits
    skewed partitions (``spark.sql.adaptive.skewJoin.enabled``).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def per_sku_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A one-row-per-SKU table to join onto fact rows by ``sku_id`` alone.

    Broadcast when small enough: a shuffle join on ``sku_id`` alone would send
    every row of a best seller to one task.
    """
    return broadcast_if_small(df, max_rows)


def sku_days(sales: DataFrame, snapshots: DataFrame, payload=STOCK_COLUMNS) -> DataFrame:
    """Each SKU-day with sales: ``rows_before`` (the SKU's earlier rows) and its latest snapshot.

    SKU-days and snapshots are unioned and scanned once per SKU in date order,
    snapshots before sales on the same day, adding up rows and carrying the last
    snapshot forward. The scan runs over distinct SKU-days, not sales rows, so a
    best seller's many postings never land in one task.
    """
    snap_struct = F.struct(F.col("date").alias("snapshot_date"), *[F.col(c) for c in payload])
    s = snapshots.select("sku_id", "date", F.lit(0).alias("_side"),
                         F.lit(0).cast("long").alias("_n"), snap_struct.alias("_snap"))
    k = sales.groupBy("sku_id", "date").agg(F.count(F.lit(1)).alias("_n")).select(
        "sku_id", "date", F.lit(1).alias("_side"), "_n",
        F.lit(None).cast(s.schema["_snap"].dataType).alias("_snap"))
    w = (Window.partitionBy("sku_id").orderBy("date", "_side")
         .rowsBetween(Window.unboundedPreceding, 0))
    scanned = (k.unionByName(s)
               .withColumns({"_last": F.last("_snap", ignorenulls=True).over(w),
                             "_rows": F.sum("_n").over(w)})
               .where(F.col("_side") == 1))
    return scanned.select("sku_id", "date", (F.col("_rows") - F.col("_n")).alias("rows_before"),
                          "_last.*")


def asof_stock(keys: DataFrame, snapshots: DataFrame, payload=STOCK_COLUMNS) -> DataFrame:
    """For each distinct (sku_id, date) key: the SKU's latest snapshot dated on or before it."""
    return sku_days(keys, snapshots, payload).drop("rows_before")


def join_inventory_asof(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every sales row with the SKU's last known stock count on or before its date."""
    stock = asof_stock(sales, snapshots, ["on_hand_units", "on_order_units", "lead_time_days"])
    return sales.join(stock, ["sku_id", "date"], "left").select(
        *sales.columns, "snapshot_date", "on_hand_units", "on_order_units", "lead_time_days")


def join_inventory_exact(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every sales row with stock only from a snapshot taken on exactly the sale date."""
    snap = snapshots.select("sku_id", "date", *STOCK_COLUMNS)
    return sales.join(snap, ["sku_id", "date"], "left").select(*sales.columns, *STOCK_COLUMNS)


def _daily_stock(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """:func:`sku_days` with the stock columns that daily rows carry."""
    return sku_days(sales, snapshots.withColumn("safety_level", nan_to_null("safety_level")),
                    [*STOCK_COLUMNS, "safety_level"]).drop("snapshot_date")


def with_last_stock(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Sales rows with the SKU's last known stock on or before their date."""
    return sales.join(_daily_stock(sales, snapshots).drop("rows_before"), ["sku_id", "date"], "left")


def with_place_and_stock(sales: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Sales rows with ``sku_row`` (see :func:`add_daily_position`) and their last known stock.

    Both come from one scan of the SKU-days, joined to the sales once.
    """
    in_day = Window.partitionBy("sku_id", "date").orderBy(*DAILY_ORDER[1:])
    return (sales.withColumn("_in_day", F.row_number().over(in_day))
            .join(_daily_stock(sales, snapshots), ["sku_id", "date"])
            .withColumn("sku_row", F.col("rows_before") + F.col("_in_day"))
            .drop("rows_before", "_in_day"))


def with_dimensions(stocked: DataFrame, master: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of :func:`with_last_stock` joined to product and calendar, with date parts.

    The calendar (one row per date) and the master are broadcast after a
    size check (see :func:`broadcast_if_small`), so their texts are never shuffled.
    """
    m = per_sku_side(master.select("sku_id", "product_name", "category", "list_price",
                                   F.col("reorder_point").alias("_master_rp")))
    cal = broadcast_if_small(calendar.select("date", "day_name", "is_weekend", "is_holiday"))
    d = F.col("date")
    return (stocked.join(m, "sku_id", "left")
            .join(cal, "date", "left")
            .withColumns({
                "reorder_point": F.coalesce(F.col("reorder_point"), F.col("_master_rp")),
                "year": F.year(d), "month_num": F.month(d), "week_num": F.weekofyear(d),
                "day_of_week": monday_weekday(d), "week_start": week_start(d)})
            .drop("_master_rp"))


def daily_base(sales: DataFrame, master: DataFrame, calendar: DataFrame,
               snapshots: DataFrame) -> DataFrame:
    """Sales rows joined to product, calendar and last known stock, with date parts."""
    return with_dimensions(with_last_stock(sales, snapshots), master, calendar)


def add_daily_position(df: DataFrame) -> DataFrame:
    """Adds ``sku_row``, the row's 1-based place in its SKU's daily order."""
    order = [F.col(c) for c in DAILY_ORDER[1:]]
    return add_positions(df, "sku_id", "date", order, pos_col="sku_row")


def add_daily_lags(df: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """lag_1, lag_7 and strict rolling means of the previous 7 and 28 rows (0 unless full).

    Rows are numbered first unless they already carry ``sku_row``.
    """

    def build(w):
        out = {"lag_1": F.lag("units_sold", 1).over(w), "lag_7": F.lag("units_sold", 7).over(w)}
        for n in (7, 28):
            f = w.rowsBetween(-n, -1)
            out[f"rolling_mean_{n}"] = F.when(F.count("units_sold").over(f) == n,
                                              F.avg("units_sold").over(f)).otherwise(F.lit(0.0))
        return out

    positioned = df if "sku_row" in df.columns else add_daily_position(df)
    return blocked_window(positioned, "sku_id", "sku_row", 28, build, block_rows)


DAILY_COLUMNS = ["date", "sku_id", "units_sold", "unit_price", "promotion", "revenue",
                 "loaded_at", "product_name", "category", "list_price", "reorder_point",
                 "day_name", "is_weekend", "is_holiday", "on_hand_units", "on_order_units",
                 "lead_time_days", "year", "month_num", "week_num", "day_of_week",
                 "week_start", "lag_1", "lag_7", "rolling_mean_7", "rolling_mean_28"]


def build_daily_table(sales: DataFrame, master: DataFrame, calendar: DataFrame,
                      snapshots: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The main daily table: cleaned sales + dimensions + stock + date parts + demand lags.

    Rows are numbered and given their stock by SKU and day, then their lags
    by SKU; the product and calendar columns come last, once rows stay put.
    """
    lagged = add_daily_lags(with_place_and_stock(sales, snapshots), block_rows)
    return with_dimensions(lagged, master, calendar).select(*DAILY_COLUMNS, "safety_level", "sku_row")
