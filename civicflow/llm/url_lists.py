"""Evaluates web captures against dated domain lists as they stood at fetch time.

List maintainers add and remove domains over time.  Every addition becomes a
validity interval that ends where the same list next changes the same domain.  A
capture is covered by the entries of its host and of all parent domains that were
in force at the moment of the fetch, not by what the lists say today.

The join is an equality join on domain and month: an interval is listed under
each month it touches within the captures' time range, so a popular domain is
divided by time and a capture meets only the intervals of its own month.  Equal
hosts fetched at the same moment are looked up once.

Captures with a null or hostless URL, or without a fetch time, match nothing.
Entries with a null domain, list, date or action are ignored.  Repeated entries
count once; if one list both adds and removes a domain at the same moment, the
removal holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.storage import without
from civicflow.operators.joins import checked_broadcast

# Up to this many different domains are sent to every task, to drop unlisted ones before the shuffle.
LISTED_DOMAINS = 500_000


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without port, user or closing dot; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def parent_domains(host: Column) -> Column:
    """The host itself and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (list, domain, valid_from, valid_to) of dated entries; valid_to is exclusive or null.

    ``entries`` has columns list, domain, changed_at and added (false: removed).
    """
    changes = (entries.select("list", F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), "changed_at", "added")
               .dropna().groupBy("list", "domain", "changed_at").agg(F.min("added").alias("added")))
    following = F.lead("changed_at").over(Window.partitionBy("list", "domain").orderBy("changed_at"))
    return (changes.withColumn("valid_to", following).where("added")
            .select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_to"))


def _month(moment: Column) -> Column:
    return F.trunc(moment, "month")


def with_active_lists(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                      fetched_col: str = "fetched_at") -> DataFrame:
    """``captures`` with column ``active_lists``: the sorted names of lists that covered each one when fetched."""
    rows = without(captures, "active_lists", "__host", "__at").withColumn("__host", host_of(F.col(url_col))).withColumn(
        "__at", F.col(fetched_col))
    lookups = rows.select("__host", "__at").dropna().distinct()
    first, last = lookups.agg(F.min("__at"), F.max("__at")).first()
    intervals = validity_intervals(entries).withColumn("end", F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last)))
    by_month = (intervals.withColumn("start", F.greatest("valid_from", F.lit(first))).where("start <= end")
                .withColumn("month", F.explode(F.sequence(_month(F.col("start")), _month(F.col("end")),
                                                          F.expr("interval 1 month"))))
                .select("list", "domain", "valid_from", "valid_to", "month"))
    # Top-level domains are shared by a large part of the captures but hardly ever listed.
    listed = checked_broadcast(by_month.select("domain").distinct(), LISTED_DOMAINS)
    covered = (lookups.withColumn("domain", F.explode(parent_domains(F.col("__host")))).join(listed, "domain", "left_semi")
               .withColumn("month", _month(F.col("__at"))).join(by_month, ["domain", "month"])
               .where((F.col("valid_from") <= F.col("__at"))
                      & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to"))))
               .groupBy("__host", "__at").agg(F.array_sort(F.collect_set("list")).alias("active_lists")))
    return (rows.join(covered, ["__host", "__at"], "left")
            .withColumn("active_lists", F.coalesce("active_lists", F.array().cast("array<string>")))
            .drop("__host", "__at"))
