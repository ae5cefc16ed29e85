"""Column helpers on literal rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from shelfcast.functions.expr import normalize_sku, parse_date, round_half_even


def test_parse_date_formats_in_order(spark):
    cases = [
        ("2023-03-02", dt.date(2023, 3, 2)),
        ("23-07-2023", dt.date(2023, 7, 23)),
        ("02/01/2023", dt.date(2023, 1, 2)),          # day first wins over month first
        (" 2023-11-12  ", dt.date(2023, 11, 12)),
        ("\t2023-11-12\t", dt.date(2023, 11, 12)),
        ("2023-01-03 00:00:00", dt.date(2023, 1, 3)),
        ("12-31-2024", dt.date(2024, 12, 31)),        # only month first is valid
        ("2-3-23", dt.date(2023, 3, 2)),
        ("2023-03-02T10:11:12", dt.date(2023, 3, 2)),
        ("31-02-2025", None), ("n/a", None), ("", None), (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [e for _, e in cases]


def test_normalize_sku(spark):
    cases = [("101", "101"), (" 101 ", "101"), ("101.0", "101"), ("\t10001031.0 ", "10001031"),
             ("", None), ("   ", None), (None, None), ("1010", "1010")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(normalize_sku("s")).collect()]
    assert got == [e for _, e in cases]


def test_round_half_even_matches_numpy(spark):
    rnd = random.Random(7)
    vals = [rnd.randint(-10**6, 10**6) / 1000.0 for _ in range(2000)] + [0.125, 0.135, 2.675, -0.125]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    want = [float(np.round(v, 2)) for v in vals]
    assert got == want


def test_strip_removes_unicode_edge_space(spark):
    from shelfcast.functions.expr import strip

    # Made-up labels with tab, no-break and ideographic spaces at the edges.
    cases = [("\t Bath ", "Bath"), ("　decor ", "decor"), ("Café Vase 44", "Café Vase 44"),
             (" a b ", "a b")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    assert [r[0] for r in df.select(strip("s")).collect()] == [e for _, e in cases]


def test_display_formats(spark):
    from shelfcast.functions.format import format_currency, format_date, format_percentage

    df = spark.createDataFrame([("12345.6", "2024-03-05"), ("x", "not a date"), (None, None)],
                               "v string, d string")
    got = [tuple(r) for r in df.select(format_currency("v"), format_percentage("v"),
                                       format_date("d")).collect()]
    assert got == [("12,345.60", "12345.60 %", "05-03-2024"), ("0.00", "0.00 %", "not a date"),
                   ("0.00", "0.00 %", None)]


def test_shape_dispatch_equals_trying_every_format(spark):
    from shelfcast.functions.expr import DATE_FORMATS, strip

    rnd = random.Random(1)
    parts = ["1", "02", "12", "13", "31", "2023", "23", "0023", "003", "2024", "99", "12023"]
    seps = ["-", "/", " ", "T", ":"]
    texts = []
    for _ in range(3000):
        k = rnd.choice([3, 3, 3, 4, 6])
        t = parts[rnd.randrange(len(parts))]
        for _ in range(k - 1):
            t += rnd.choice(seps[:2] if rnd.random() < 0.8 else seps) + rnd.choice(parts)
        texts.append(t)
    texts += ["2023-01-03 00:00:00", "03-01-2023 10:00:00", "2023-01-03T10:11:12",
              "2023-01-03T10:11:12.5", " 2023-1-3 ", "29-02-2023", "29-02-2024"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    s = strip(F.col("s"))
    naive = F.coalesce(*[F.try_to_date(s, f) for f in DATE_FORMATS])
    bad = df.where(~parse_date("s").eqNullSafe(naive)).count()
    assert bad == 0
