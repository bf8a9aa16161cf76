"""Dated block lists applied to web captures as of the time of each capture.

A list is a log of events: on some date an entry (a domain, a host, or a host
with a path) was added or removed. The events become intervals in which the
entry is active. A capture is blocked if an entry that covers its address was
active when the page was fetched, so that lists of today do not judge pages
fetched before or after an entry's time.

All of it is joins, windows over one entry's events, and built-in functions.
Each distinct address and time is looked up once. The intervals are broadcast
up to ``BROADCAST_ROWS``; more are joined by a shuffle, where Spark splits the
partitions of frequent hosts.

Defined results: an event on the same date as another for the same entry wins
if it removes; repeated events count once; events with a null entry or date are
left out; captures with a null or unreadable address, or a null time, are not
blocked; repeated captures give repeated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000

_ADDRESS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)"


def active_intervals(events: DataFrame) -> DataFrame:
    """(entry, active_from, active_until) from events (entry, listed_on, added);
    the end is exclusive, and null while the entry is still active."""
    states = events.where("entry is not null and listed_on is not null and added is not null"
                          ).groupBy(F.lower("entry").alias("entry"), "listed_on").agg(
        F.min("added").alias("added"))
    order = Window.partitionBy("entry").orderBy("listed_on")
    changes = states.withColumn("was", F.lag("added").over(order)).where(
        "added != coalesce(was, false)")
    return changes.withColumn("active_until", F.lead("listed_on").over(order)).where(
        "added").select("entry", F.col("listed_on").alias("active_from"), "active_until")


def covering_entries(url: Column) -> Column:
    """Every entry that covers an address: its host and the domains above, and
    the host with each leading part of the path."""
    host = F.lower(F.regexp_extract(url, _ADDRESS, 1))
    path = F.lower(F.regexp_extract(url, _ADDRESS, 2))

    def domains(parts: Column) -> Column:
        return F.transform(parts, lambda _, i: F.array_join(
            F.slice(parts, i + 1, F.size(parts)), "."))

    def folders(parts: Column) -> Column:
        return F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(
            F.slice(parts, F.lit(1), i + 1), "/")))

    names = F.transform(F.array(F.split(host, r"\.")), domains)[0]
    below = F.transform(F.array(F.array_remove(F.split(path, "/"), "")), folders)[0]
    return F.when(host != "", F.array_distinct(F.concat(names, below)))


def block(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``blocked`` and the blocking ``entry`` (the first by name) to captures
    with the columns url and fetched_at."""
    intervals = active_intervals(events)
    if intervals.count() <= BROADCAST_ROWS:
        intervals = F.broadcast(intervals)
    asked = captures.select("url", "fetched_at").distinct().select(
        "url", "fetched_at", F.explode(covering_entries(F.col("url"))).alias("entry"))
    hits = asked.join(intervals, "entry").where(
        "fetched_at >= active_from and (active_until is null or fetched_at < active_until)"
    ).groupBy("url", "fetched_at").agg(F.min("entry").alias("entry"))
    return captures.drop("entry", "blocked").join(hits, ["url", "fetched_at"], "left").withColumn(
        "blocked", F.col("entry").isNotNull())
