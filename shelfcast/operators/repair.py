"""Sales amounts rebuilt from each other: units x price = revenue on every posting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.expr import DATE_FORMATS, first_match, nan_to_null, normalize_sku, parse_date

REPAIRED_COLUMNS = ["date", "sku_id", "units_sold", "unit_price", "promotion", "revenue",
                    "loaded_at", "repair"]


def repair_sales_amounts(raw: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Raw sales with a missing or mistyped amount rebuilt from the other two.

    The first rule that fits a row changes one value and names it in ``repair``:

    * ``units``: missing units are revenue / price, to the nearest whole number;
    * ``price``: a missing, zero or negative price is revenue / units;
    * ``revenue``: missing revenue is units x price;
    * ``keying``: units typed a hundredfold, by price and revenue, are divided by 100;
    * ``none``: nothing changes, and returns stay negative.

    Rows without a readable key or date are dropped and equal rows kept once, as
    in sales cleaning. A repaired row fits no rule that would change it again.
    """
    u, p, r = F.col("units_sold"), F.col("unit_price"), F.col("revenue")
    typed = raw.select(
        parse_date("date", formats).alias("date"), normalize_sku("sku_id").alias("sku_id"),
        *[nan_to_null(c).alias(c) for c in ("units_sold", "unit_price", "revenue")],
        F.col("promotion").cast("int").alias("promotion"), "loaded_at",
    ).where(F.col("sku_id").isNotNull() & F.col("date").isNotNull()).distinct()
    hundredfold = (u > 0) & (p > 0) & (r >= 1) & (F.abs(u * p / 100.0 - r) <= 0.01)
    kind = first_match([(u.isNull() & (p > 0) & (r >= 0), "units"),
                        ((p.isNull() | (p <= 0)) & (u > 0) & (r > 0), "price"),
                        (r.isNull() & u.isNotNull() & (p > 0), "revenue"),
                        (hundredfold, "keying")], "none")
    fix = F.col("repair")
    return typed.withColumn("repair", kind).select(
        "date", "sku_id",
        first_match([(fix == "units", F.rint(r / p)), (fix == "keying", u / 100.0)], u)
        .alias("units_sold"),
        F.when(fix == "price", r / u).otherwise(p).alias("unit_price"), "promotion",
        F.when(fix == "revenue", u * p).otherwise(r).alias("revenue"), "loaded_at", "repair")
