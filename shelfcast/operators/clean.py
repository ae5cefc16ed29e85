"""Cleaning the raw extracts into typed tables.

Each function takes the raw (header-normalised, declared-type) extract and
returns the cleaned DataFrame; writing is left to the jobs in ``plans``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.functions.expr import (
    DATE_FORMATS,
    blank_to_null,
    count_if,
    measure,
    normalize_sku,
    parse_date,
    strip,
)
from shelfcast.operators.joins import MAX_BROADCAST_ROWS


def _asc(c: Column) -> Column:
    """Sort component: ascending, nulls last."""
    return F.struct(c.isNull(), c)


def _desc(c: Column) -> Column:
    """Sort component: descending, nulls last (numbers; pass timestamps as micros)."""
    return F.struct(c.isNull(), -c)


def pick_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    Written as a grouped ``min_by`` so duplicates collapse in the map-side
    partial aggregation instead of a full sort per key.
    """
    payload = F.struct(*[F.col(c) for c in df.columns if c not in keys])
    agg = df.groupBy(*keys).agg(F.min_by(payload, F.struct(*order)).alias("_row"))
    return agg.select(*keys, "_row.*").select(*df.columns)


def with_read_text(raw: DataFrame, column: str, name: str, read) -> DataFrame:
    """Raw rows with ``name``, the text of ``column`` as ``read(column)`` understands it.

    Sales repeat few texts many times, so each different text is read once and
    looked up; rows of a stream, or of very many different texts, are read one by one.
    """
    if raw.isStreaming:
        return raw.withColumn(name, read(column))
    # Reading the count keeps filters on the result above the grouping, so texts are read after it.
    texts = raw.groupBy(column).count().select(
        column, F.when(F.col("count") > 0, read(column)).alias(name))
    if texts.count() > MAX_BROADCAST_ROWS:
        return raw.withColumn(name, read(column))
    return raw.join(F.broadcast(texts), column, "left")


def with_parsed_date(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Raw rows with ``_date``, their ``date`` text read by :func:`parse_date`."""
    return with_read_text(raw, "date", "_date", lambda c: parse_date(c, formats))


def _typed_sales_all(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    keyed = with_read_text(raw, "sku_id", "_sku", normalize_sku)
    return with_parsed_date(keyed, formats).select(
        F.col("_date").alias("date"),
        F.col("_sku").alias("sku_id"),
        measure("units_sold").alias("units_sold"),
        measure("unit_price").alias("unit_price"),
        F.coalesce(F.col("promotion").cast("int"), F.lit(0)).alias("promotion"),
        measure("revenue").alias("revenue"),
        F.col("loaded_at"),
    )


def _observed(typed: DataFrame, observation) -> DataFrame:
    return typed.observe(
        observation, F.count(F.lit(1)).alias("rows_read"),
        count_if(F.col("sku_id").isNull()).alias("dropped_bad_key"),
        count_if(F.col("sku_id").isNotNull() & F.col("date").isNull())
        .alias("dropped_bad_date"))


def typed_sales(raw: DataFrame, formats=DATE_FORMATS, observation=None) -> DataFrame:
    """Row-by-row cleaning of sales (no de-duplication); also used on streams.

    With ``observation`` (an ``Observation``, or a metric name on a stream)
    the rows read and dropped per reason are counted in the same pass; the
    observation also keeps the validity filter above the parsing, so each
    value is parsed once.
    """
    typed = _typed_sales_all(raw, formats)
    if observation is not None:
        typed = _observed(typed, observation)
    return typed.where(F.col("sku_id").isNotNull() & F.col("date").isNotNull())


def distinct_sales(typed: DataFrame) -> DataFrame:
    """Typed sales, equal rows once.

    Hardly any rows are equal, so they are dealt out before they are compared:
    comparing them first where they were read would hold a whole file part in memory.
    """
    return typed.repartition("sku_id", "date", "loaded_at").distinct()


def clean_sales_observed(raw: DataFrame, formats=DATE_FORMATS):
    """Cleaned sales plus an ``Observation`` that counts rows read and dropped per reason.

    The counts are gathered in the same pass that produces the cleaned rows
    (filled in once the result is written); the observation also keeps the
    validity filter above the parsing, so each value is parsed once.
    """
    obs = Observation("sales_cleaning")
    return distinct_sales(typed_sales(raw, formats, obs)), obs


def clean_sales_daily(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Typed, de-duplicated daily sales rows.

    Keys are normalised, dates parsed by the first matching format, measures
    floored at 0 with null/NaN as 0; rows without a key or a readable date are
    dropped; rows equal in every column are kept once.
    """
    return distinct_sales(typed_sales(raw, formats))


def sales_rejects(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Raw sales rows that cleaning drops, with the reason ('bad_key' before 'bad_date')."""
    key = normalize_sku("sku_id")
    dt = parse_date("date", formats)
    reason = F.when(key.isNull(), "bad_key").when(dt.isNull(), "bad_date")
    return (raw.select(F.col("date").alias("raw_date"), F.col("sku_id").alias("raw_sku_id"),
                       "loaded_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def typed_snapshots(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Row-by-row cleaning of stock counts (no choice among repeated keys)."""
    return raw.select(
        parse_date("date", formats).alias("date"),
        normalize_sku("sku_id").alias("sku_id"),
        measure("on_hand_units").alias("on_hand_units"),
        measure("on_order_units").alias("on_order_units"),
        measure("lead_time_days").alias("lead_time_days"),
        measure("reorder_point").alias("reorder_point"),
        F.col("safety_level").cast("double").alias("safety_level"),
        F.col("loaded_at"),
    ).where(F.col("sku_id").isNotNull() & F.col("date").isNotNull())


SNAPSHOT_TIEBREAK = ("on_hand_units", "on_order_units", "lead_time_days", "reorder_point",
                     "safety_level")


def clean_inventory_snapshots(raw: DataFrame, formats=DATE_FORMATS,
                              keep: str = "first") -> DataFrame:
    """One typed snapshot per (sku_id, date).

    ``keep='first'`` keeps the first sent count (earliest ``loaded_at``);
    ``keep='latest'`` keeps the last loaded one, so recounts win.
    Equal ``loaded_at`` is settled by the largest counts, nulls last.
    """
    return pick_snapshot(typed_snapshots(raw, formats), keep)


def pick_snapshot(typed: DataFrame, keep: str = "first") -> DataFrame:
    """One row per (sku_id, date) of typed stock counts, by load time then counts."""
    ts = F.unix_micros(F.col("loaded_at"))
    first = _asc(ts) if keep == "first" else _desc(ts)
    order = [first] + [_desc(F.col(c)) for c in SNAPSHOT_TIEBREAK]
    return pick_first(typed, ["sku_id", "date"], order).select(
        "date", "sku_id", "on_hand_units", "on_order_units", "lead_time_days",
        "reorder_point", "safety_level", "loaded_at")


def clean_sku_master(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """One row per SKU: upper-case labels, 'UNKNOWN'/'Unknown' defaults, numbers floored at 0."""

    def label(c):
        return F.coalesce(F.upper(blank_to_null(c)), F.lit("UNKNOWN"))

    typed = raw.select(
        normalize_sku("sku_id").alias("sku_id"),
        F.coalesce(strip("product_name"), F.lit("Unknown")).alias("product_name"),
        label("category").alias("category"),
        label("subcategory").alias("subcategory"),
        measure("list_price").alias("list_price"),
        measure("unit_cost").alias("unit_cost"),
        measure("reorder_point").alias("reorder_point"),
        parse_date("launch_date", formats).alias("launch_date"),
    ).where(F.col("sku_id").isNotNull())
    order = [_asc(F.col("list_price")), _asc(F.col("product_name")), _asc(F.col("category"))]
    return pick_first(typed, ["sku_id"], order)


def clean_calendar(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """One row per date of the day-first calendar."""
    typed = raw.select(
        parse_date("date", formats).alias("date"),
        blank_to_null("day_name").alias("day_name"),
        F.coalesce(F.col("month").cast("int"), F.lit(0)).alias("month"),
        F.coalesce(F.col("is_weekend").cast("int"), F.lit(0)).alias("is_weekend"),
        F.coalesce(F.col("is_holiday").cast("int"), F.lit(0)).alias("is_holiday"),
        blank_to_null("season").alias("season"),
        blank_to_null("promotion_event").alias("promotion_event"),
    ).where(F.col("date").isNotNull())
    order = [_desc(F.col("is_holiday")), _desc(F.col("is_weekend")),
             _asc(F.col("day_name")), _asc(F.col("season")), _asc(F.col("promotion_event"))]
    return pick_first(typed, ["date"], order)


def date_parse_audit(tables: dict[str, DataFrame], formats=DATE_FORMATS) -> DataFrame:
    """Readable and unreadable dates per date column, with the readable range."""
    specs = [("sales_daily", "date"), ("inventory_snapshots", "date"),
             ("calendar", "date"), ("sku_master", "launch_date")]
    parts = []
    for t, c in specs:
        d = parse_date(c, formats)
        parts.append(tables[t].select(d.alias("_d")).agg(
            F.count(F.lit(1)).alias("total"), F.count("_d").alias("valid"),
            F.min("_d").alias("min_date"), F.max("_d").alias("max_date"))
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                    "total", "valid", (F.col("total") - F.col("valid")).alias("invalid"),
                    "min_date", "max_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
