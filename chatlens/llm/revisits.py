"""Resolve crawl records that only say "not modified" to the response they stand for.

A crawler that asks for a page it knows may get status 304 without a body. To read such a revisit,
the latest earlier full response of the same page has to be found, its validators checked, and the
headers that a 304 response may update merged into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.operators.joins import left_join_spread

# Headers of a 304 response that replace those of the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Query parameters that name a referrer, not a page.
TRACKING = r"(utm_[^=&]*|ref|fbclid|gclid)"
SLICE = "hour"
# Groups into which records without a URL or time are dealt.
UNKNOWN_GROUPS = 4096


def canonical_url(url: Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking parameters, final slash.

    The host is in lower case and the parameters are sorted, so that variants of an address agree.
    """
    parts = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?(?:#.*)?\s*$"
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(
        F.split(F.regexp_extract(url, parts, 3), "&"),
        lambda p: (p != "") & ~p.rlike(f"^{TRACKING}(=|$)"))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")))


def _header(headers: Column, name: str) -> Column:
    """The first value of a header; names are compared without case."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url_key, fetched_at, response_id, outcome and headers.

    ``records`` has a unique ``record_id``, ``url``, ``fetched_at`` (timestamp), ``status`` and
    ``headers``, an array of (name, value). A full response has status 200, a revisit 304.
    ``response_id`` is the latest response of the same canonical URL fetched earlier than the
    revisit (of several at that time, the one with the largest id). ``outcome`` is

    * ``resolved``: the entity tags agree, or without them the modification dates;
    * ``unchecked``: the revisit or the response has no validator to compare;
    * ``changed``: the validators differ, so the response isn't the one meant;
    * ``no_response``: there is no earlier response.

    ``headers`` are the response's, with those of the revisit that a 304 may update in their place;
    null unless resolved or unchecked. Revisits without a URL or time find no response. Repeated
    rows of a revisit are each returned, repeated rows of a response count once.

    A page fetched very often is handled in slices of time: the latest response is looked up
    within the slice, and before it among one row per slice.
    """
    keyed = records.select(
        "record_id", "fetched_at", "status", canonical_url(F.col("url")).alias("url_key"),
        F.date_trunc(SLICE, "fetched_at").alias("slice"), F.unix_micros("fetched_at").alias("at"))
    known = F.col("url_key").isNotNull() & F.col("at").isNotNull()
    # Records that can match nothing are spread over many groups instead of sharing one null key.
    keyed = keyed.withColumn("apart", F.when(known, 0).otherwise(F.pmod(F.xxhash64("record_id"), F.lit(UNKNOWN_GROUPS))))
    mark = F.when((F.col("status") == 200) & F.col("at").isNotNull(), F.struct("at", "record_id"))
    in_slice = Window.partitionBy("url_key", "slice", "apart").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    revisits = keyed.withColumn("near", F.max(mark).over(in_slice)).where("status = 304")
    slices = Window.partitionBy("url_key", "apart").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (keyed.where(known).groupBy("url_key", "slice", "apart").agg(F.max(mark).alias("latest"))
              .withColumn("before", F.max("latest").over(slices)).select("url_key", "slice", "apart", "before"))
    placed = (revisits.join(before, ["url_key", "slice", "apart"], "left")
              .select("record_id", "url_key", "fetched_at",
                      F.when(known, F.coalesce("near", "before")["record_id"]).alias("response_id")))

    own = records.where("status = 304").groupBy("record_id").agg(F.first("headers").alias("sent"))
    stored = (records.where("status = 200").groupBy(F.col("record_id").alias("response_id"))
              .agg(F.first("headers").alias("stored")))
    joined = left_join_spread(placed.join(own, "record_id", "left"), stored, "response_id", ["record_id"])

    def differs(name: str) -> Column:
        plain = [F.regexp_replace(_header(F.col(c), name), "^W/", "") for c in ("sent", "stored")]
        return plain[0] != plain[1]

    verdict = F.coalesce(differs("etag"), differs("last-modified"))
    outcome = (F.when(F.col("response_id").isNull(), "no_response").when(verdict.isNull(), "unchecked")
               .when(verdict, "changed").otherwise("resolved"))
    sent = F.coalesce("sent", F.array().cast(records.schema["headers"].dataType))
    updates = F.filter(sent, lambda h: F.lower(h["name"]).isin(*UPDATED_HEADERS))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("stored", lambda h: ~F.array_contains(names, F.lower(h["name"]))), updates)
    return joined.select("record_id", "url_key", "fetched_at", "response_id", outcome.alias("outcome"),
                         F.when(outcome.isin("resolved", "unchecked"), merged).alias("headers"))
