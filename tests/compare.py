"""Row-set comparison with a float tolerance, for checking jobs against SQL statements of their rules."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, dict):
        return ("a", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if v is None:
        return ("", "")
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("", "")
        return ("n", v)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("n", float(v))
    return ("s", str(v))


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "a" and b[0] == "a":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def _key(row):
    return tuple((k, round(v, 4) if k == "n" else repr(v) if k == "a" else v) for k, v in row)


def same_rows(got, want):
    """True when both row lists hold the same rows in any order; returns (ok, message)."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    if len(g) != len(w):
        return False, f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"row differs: {a} != {b}"
    return True, ""
