"""Judge web captures by dated URL lists, each as of the time of its fetch.

A list entry names a host or a domain, says whether it is blocked, and holds from its date
until the next entry for the same name.  Entries thus become validity intervals, and each
capture meets those in force when it was fetched.  The longest listed name that covers the
capture's host decides; a capture that none covers passes.

Defined cases: a capture without a readable host or without a fetch time passes, with null
in the columns that name the entry; entries without a name, a date or a verdict are ignored;
of several entries for one name and date, a blocking one counts.  Repeated captures are each
returned.  The list may be empty.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of a URL in small letters, without user, port and final dot; null if there is none."""
    authority = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#\\]*)", 1)
    host = F.lower(F.regexp_replace(authority, r"^.*@|:\d*$|\.(?=:\d*$|$)", ""))
    return F.when(host != "", host)


def covering_names(host: Column) -> Column:
    """The host itself and the domains above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """List entries ``(name, blocked, listed_at)`` as intervals ``[listed_at, until)``."""
    dated = (
        entries.select(F.lower(F.trim("name")).alias("name"), "blocked", F.col("listed_at").cast("timestamp").alias("listed_at"))
        .where("name != '' and blocked is not null and listed_at is not null")
        .groupBy("name", "listed_at")
        .agg(F.max("blocked").alias("blocked"))
    )
    until = F.lead("listed_at").over(Window.partitionBy("name").orderBy("listed_at"))
    return dated.withColumn("until", until)


def filter_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked``, and the name and date of the entry that decided.

    Only distinct pairs of host and fetch time are joined with the list, month by month, so
    neither a host with very many captures nor a name with a long history meets all of the
    other side.
    """
    host, time = url_host(F.col(url_col)), F.col(time_col).cast("timestamp")
    asked = captures.select(host.alias("host"), time.alias("time")).where("host is not null and time is not null").distinct()
    newest = asked.agg(F.max("time").alias("newest"))
    intervals = (
        validity_intervals(entries)
        .crossJoin(F.broadcast(newest))
        .where("listed_at <= newest")
        .withColumn("month", F.explode(F.sequence(F.trunc("listed_at", "month"), F.trunc(F.least("newest", "until"), "month"), F.expr("interval 1 month"))))
        .drop("newest")
    )
    verdicts = (
        asked.select("host", "time", F.trunc("time", "month").alias("month"), F.explode(covering_names(F.col("host"))).alias("name"))
        .join(intervals, ["name", "month"])
        .where("listed_at <= time and (until is null or time < until)")
        .groupBy("host", "time")
        .agg(F.max_by(F.struct("blocked", "name", "listed_at"), F.length("name")).alias("entry"))
        .select(F.col("host").alias("__host"), F.col("time").alias("__time"), "entry")
    )
    added = ("blocked", "listed_name", "listed_at")
    return captures.join(verdicts, (host == F.col("__host")) & (time == F.col("__time")), "left").select(
        *[c for c in captures.columns if c not in added],
        F.coalesce("entry.blocked", F.lit(False)).alias("blocked"),
        F.col("entry.name").alias("listed_name"),
        F.col("entry.listed_at").alias("listed_at"),
    )
