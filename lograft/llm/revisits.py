"""Web captures answered "not modified", completed from earlier responses.

A crawler that asks for a page again may get status 304 and no body.  The
body is that of the latest earlier full response for the same canonical URL,
provided that its validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.operators.ranking import with_running

# Header fields that a 304 response may not replace in the stored response (RFC 9111, sections 3.1 and 3.2).
KEPT_FIELDS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
               "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "te", "trailer",
               "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """One spelling for URLs that name the same page.

    Scheme, user, default port, fragment, utm_ parameters and final slashes
    go; the host is put in lower case and parameters in order.
    """
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^.*@|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike("^utm_")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&")))
                    .otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Header fields by lower-case name; of repeated names the last in order of value wins."""
    entries = F.array_sort(F.transform(F.map_entries(headers), lambda e: F.struct(
        F.lower(e.key).alias("key"), e.value.alias("value"))))
    last = F.filter(entries, lambda e, i: F.coalesce(F.get(entries, i + 1).key != e.key, F.lit(True)))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Complete the not-modified captures.

    ``captures`` needs record_id, url, captured_at, http_status, headers
    (map of strings) and payload; record_id names a record, so repeated rows
    of one are the same record.  Returns one row per capture of status 304:
    record_id, url, captured_at, refers_to, outcome, http_status, headers,
    payload.  ``outcome`` is ``resolved``, ``no earlier response``,
    ``validator mismatch`` (the entity tag differs, or without tags the date of
    last modification) or ``no validator``.  Only resolved rows have the last
    three columns.  A response captured at the same time as the revisit counts
    as earlier if its record_id is smaller.  Captures without URL or time are
    never referred to.
    """
    # Only keys take part in the as-of search, which splits a URL with very many captures over tasks.
    full = (F.col("http_status") == 200) & F.col("captured_at").isNotNull() & F.col("url").isNotNull()
    keys = captures.where("http_status in (200, 304)").select(
        "record_id", "http_status", "captured_at", canonical_url(F.col("url")).alias("page"),
        F.when(full, F.struct("captured_at", "record_id")).alias("response"))
    found = (with_running(keys, ["page"], ["captured_at", "record_id"], F.col("response"), "latest",
                          how="max", exclusive=True)
             .where("http_status = 304")
             .select("record_id", F.when(F.col("page").isNotNull() & F.col("captured_at").isNotNull(),
                                         F.col("latest.record_id")).alias("refers_to")))
    revisits = captures.where("http_status = 304").select(
        "record_id", "url", "captured_at", _lower_names(F.col("headers")).alias("new"))
    stored = captures.where("http_status = 200").select(
        F.col("record_id").alias("stored_id"), _lower_names(F.col("headers")).alias("old"),
        F.col("payload")).dropDuplicates(["stored_id"])
    joined = (revisits.join(found.dropDuplicates(["record_id"]), "record_id", "left")
              .join(stored, F.col("refers_to") == F.col("stored_id"), "left"))

    def tag(headers: str) -> Column:
        return F.regexp_replace(F.col(headers)["etag"], "^W/", "")

    same = F.when(tag("new").isNotNull() & tag("old").isNotNull(), tag("new") == tag("old")).otherwise(
        F.col("new")["last-modified"] == F.col("old")["last-modified"])
    outcome = (F.when(F.col("stored_id").isNull(), "no earlier response").when(same, "resolved")
               .when(same.isNull(), "no validator").otherwise("validator mismatch"))
    update = F.map_filter("new", lambda k, _: ~k.isin(*KEPT_FIELDS))
    merged = F.map_concat(F.map_filter("old", lambda k, _: ~F.map_contains_key(update, k)), update)
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "refers_to", "outcome",
        F.when(resolved, F.lit(200)).alias("http_status"), F.when(resolved, merged).alias("headers"),
        F.when(resolved, F.col("payload")).alias("payload"))
