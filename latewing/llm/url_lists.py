"""Filtering web captures by the domain lists that held when they were fetched.

Lists change: a domain is entered one day and struck off another. Each entry
becomes an interval of validity, and a capture is judged by the entries that
were valid at its own time, not by today's list. An entry covers its domain
and all domains below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewing.llm.names import free_names

# Intervals up to this number are broadcast; more are joined by shuffling.
BROADCAST_INTERVALS = 200_000


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``domain, list_name, valid_from, valid_until`` from dated changes ``domain, list_name, changed_at, listed``.

    An entry holds from its change to the next one of the same domain and
    list; ``valid_until`` is null for the latest. Repeated changes are one; of
    contrary ones at the same time the listing holds. Rows without a domain,
    time or ``listed`` are left out. Domains are compared in lower case
    without a final dot.
    """
    domain = F.regexp_replace(F.lower(F.trim("domain")), r"\.$", "")
    usable = changes.select(domain.alias("domain"), "list_name", "changed_at", "listed")
    usable = usable.where("domain <> '' AND changed_at IS NOT NULL AND listed IS NOT NULL")
    dated = usable.groupBy("domain", "list_name", "changed_at").agg(F.max("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy("domain", "list_name").orderBy("changed_at"))
    return dated.withColumn("valid_until", until).where("listed").select(
        "domain", "list_name", F.col("changed_at").alias("valid_from"), "valid_until"
    )


def host_of(url: Column) -> Column:
    """Lower-case host name of a URL, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@\\]*@)?(\[[^\]]*\]|[^/?#:\\]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.$", ""), F.lit(""))


def _domains_above(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )


def judge_captures(
    captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """``captures`` with ``host``, ``lists`` and ``blocked``, as the lists stood at the time of each capture.

    ``lists`` names the lists that held the host, sorted; ``blocked`` is true
    when there is one. Without a host or a time, or without entries, nothing
    blocks a capture. All rows and columns stay, but earlier columns of the
    three names are replaced.
    """
    intervals = validity_intervals(changes)
    few = intervals.limit(BROADCAST_INTERVALS + 1).count() <= BROADCAST_INTERVALS
    kept = [c for c in captures.columns if c not in ("host", "lists", "blocked")]
    rows = captures.select(*kept, host_of(F.col(url_col)).alias("host"))
    own_host, own_time = free_names(rows, "_host", "_at")
    # Captures of one host at one time are judged once.
    seen = rows.select("host", F.col(time_col).alias("at")).where("host IS NOT NULL AND at IS NOT NULL").distinct()
    active = (F.col("at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("at") < F.col("valid_until")))
    hits = (
        seen.select("host", "at", F.explode(_domains_above(F.col("host"))).alias("domain"))
        .join(F.broadcast(intervals) if few else intervals, "domain")
        .where(active)
        .groupBy("host", "at")
        .agg(F.sort_array(F.collect_set(F.coalesce("list_name", F.lit("")))).alias("lists"))
        .withColumnsRenamed({"host": own_host, "at": own_time})
    )
    joined = rows.join(hits, (F.col("host") == F.col(own_host)) & (F.col(time_col) == F.col(own_time)), "left")
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return joined.select(*kept, "host", lists.alias("lists"), F.col("lists").isNotNull().alias("blocked"))
