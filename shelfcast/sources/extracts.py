"""Reading the four retail extracts and the side inputs.

Inputs arrive as Parquet (or CSV with a header) files named after the table,
one folder per delivery. Header names are normalised (trimmed, lower case,
spaces to ``_``), required columns are checked, and each table is projected
onto its declared schema so that extra columns pass through unchanged.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.workspace import exists
from pyspark.sql import types as T

# Required columns per extract, in the order a missing-column report lists them.
REQUIRED_COLUMNS = {
    "sales_daily": ["date", "sku_id", "units_sold", "unit_price", "promotion"],
    "inventory_snapshots": ["date", "sku_id", "on_hand_units", "on_order_units"],
    "sku_master": ["sku_id", "product_name", "category", "list_price", "reorder_point"],
    "calendar": ["date", "day_name", "month", "is_weekend", "is_holiday"],
}

EXTRACTS = tuple(REQUIRED_COLUMNS)

# Declared raw types: text keys and dates, loose numbers.
DECLARED_TYPES = {
    "sales_daily": {
        "date": T.StringType(), "sku_id": T.StringType(), "units_sold": T.DoubleType(),
        "unit_price": T.DoubleType(), "promotion": T.IntegerType(), "revenue": T.DoubleType(),
        "loaded_at": T.TimestampType(),
    },
    "inventory_snapshots": {
        "date": T.StringType(), "sku_id": T.StringType(), "on_hand_units": T.DoubleType(),
        "on_order_units": T.DoubleType(), "lead_time_days": T.DoubleType(),
        "reorder_point": T.DoubleType(), "safety_level": T.DoubleType(),
        "loaded_at": T.TimestampType(),
    },
    "sku_master": {
        "sku_id": T.StringType(), "product_name": T.StringType(), "category": T.StringType(),
        "subcategory": T.StringType(), "list_price": T.DoubleType(), "unit_cost": T.DoubleType(),
        "reorder_point": T.DoubleType(), "launch_date": T.StringType(),
    },
    "calendar": {
        "date": T.StringType(), "day_name": T.StringType(), "month": T.IntegerType(),
        "is_weekend": T.IntegerType(), "is_holiday": T.IntegerType(), "season": T.StringType(),
        "promotion_event": T.StringType(),
    },
}

# Older deliveries name a few columns differently.
COLUMN_ALIASES = {"promo_flag": "promotion"}


def normalize_header(name: str) -> str:
    return re.sub(r"\s+", "_", name.strip().lower())


def normalize_headers(df: DataFrame) -> DataFrame:
    names = [normalize_header(c) for c in df.columns]
    names = [COLUMN_ALIASES.get(n, n) if COLUMN_ALIASES.get(n) not in names else n for n in names]
    return df.toDF(*names)


def _find(spark: SparkSession, source_dir: str, name: str):
    for ext, fmt in ((".parquet", "parquet"), (".csv", "csv")):
        p = os.path.join(source_dir, name + ext)
        if exists(spark, p):
            return p, fmt
    return None, None


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table with normalised headers; CSV is read as text."""
    path, fmt = _find(spark, source_dir, name)
    if path is None:
        raise FileNotFoundError(f"missing input: {name} in {source_dir}")
    if fmt == "csv":
        df = spark.read.option("header", True).csv(path)
    else:
        df = spark.read.parquet(path)
    return normalize_headers(df)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast declared columns (absent optional ones become null); extras pass through."""
    declared = DECLARED_TYPES.get(name, {})
    cols = []
    for c, t in declared.items():
        if c in df.columns:
            cur = df.schema[c].dataType
            if cur == t:
                cols.append(F.col(c))
            elif isinstance(t, T.IntegerType):
                cols.append(F.col(c).cast("double").cast("int").alias(c))
            else:
                cols.append(F.col(c).try_cast(t).alias(c))
        else:
            cols.append(F.lit(None).cast(t).alias(c))
    extras = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extras)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A small delivery (one file of a few row groups) would otherwise clean on a
    few cores; large deliveries already split into many partitions and are
    left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return conform(read_raw(spark, source_dir, name), name)


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Side inputs (requests, uploads, scenarios, forecast log) as stored."""
    return read_raw(spark, source_dir, name)


def load_extracts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four extracts; fails once, naming every absent input."""
    missing = [n for n in EXTRACTS if _find(spark, source_dir, n)[0] is None]
    if missing:
        raise FileNotFoundError("missing inputs: " + ", ".join(missing))
    return {n: read_extract(spark, source_dir, n) for n in EXTRACTS}


def extract_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per extract: rows read and required columns missing from the file."""
    missing = [n for n in EXTRACTS if _find(spark, source_dir, n)[0] is None]
    if missing:
        raise FileNotFoundError("missing inputs: " + ", ".join(missing))
    parts = []
    for n in EXTRACTS:
        raw = read_raw(spark, source_dir, n)
        absent = ",".join(c for c in REQUIRED_COLUMNS[n] if c not in raw.columns)
        parts.append(raw.agg(F.count(F.lit(1)).alias("rows_read"))
                     .select(F.lit(n).alias("table_name"), "rows_read",
                             F.lit(absent).alias("missing_columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
