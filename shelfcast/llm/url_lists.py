"""Filter captured URLs by the block-list entries that were active when they were fetched.

Dated changes of a list become validity intervals. An as-of join on list key and month finds the
entries that were active at each capture's fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which each pattern was listed: pattern, valid_from and valid_to (exclusive).

    ``changes`` has pattern, changed_at and listed. A change holds until the pattern's next one;
    at one moment, delisting wins. valid_to is null while an entry still holds. Changes with a
    null in any of the three columns say nothing.
    """
    at_once = changes.select(F.lower("pattern").alias("pattern"), F.col("changed_at").cast("timestamp").alias("valid_from"), "listed").dropna()
    one_each = at_once.groupBy("pattern", "valid_from").agg(F.min("listed").alias("listed"))
    following = F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from"))
    return one_each.withColumn("valid_to", following).where("listed").drop("listed")


def _keys():
    """A capture's possible patterns: its host and parent domains, and the host with each folder."""
    address = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^?#]*)", 1)
    host = F.regexp_extract(address, r"^([^/:]*)", 1)
    labels = F.split(host, r"\.")
    folders = F.split(F.regexp_extract(address, r"^[^/]*/(.*)$", 1), "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    below = F.transform(F.sequence(F.lit(1), F.size(folders)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i), "/")))
    return F.array_distinct(F.concat(domains, below))


def filtered_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Say for every capture whether the list of its day lets it pass.

    ``captures`` has page_id (unique), url and fetched_at. Returns page_id, url, fetched_at,
    blocked_by (the longest active pattern, null if none) and kept. A pattern is a domain, which
    covers its subdomains, or a host with a path, which covers the folders below. A capture
    without URL or fetch time matches no entry and is kept.
    """
    fetched = F.col("fetched_at").cast("timestamp")
    month = lambda at: F.trunc(at, "month")
    last = captures.agg(F.max(fetched)).first()[0]
    entries = validity_intervals(changes).where(F.col("valid_from") <= F.lit(last)).withColumn(
        "month", F.explode(F.sequence(month("valid_from"), month(F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last))), F.expr("interval 1 month")))
    )
    keys = captures.where("url is not null").select("page_id", fetched.alias("at"), month(fetched).alias("month"), F.explode(_keys()).alias("pattern"))
    active = keys.join(entries, ["pattern", "month"]).where("at >= valid_from and (valid_to is null or at < valid_to)")
    hits = active.groupBy("page_id").agg(F.max(F.struct(F.length("pattern"), "pattern"))["pattern"].alias("blocked_by"))
    return captures.select("page_id", "url", "fetched_at").join(hits, "page_id", "left").withColumn("kept", F.col("blocked_by").isNull())
