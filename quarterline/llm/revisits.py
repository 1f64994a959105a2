"""Web-archive revisit records, resolved to the response they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
Each one is joined, by canonical URL, to the latest earlier full response.  If
their validators agree, the revisit gets that response's body and its headers,
updated with those that a "not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A "not modified" answer can't change the fields that describe the stored
# body, and fields about one connection are never stored.
FIXED_HEADERS = ["content-encoding", "content-length", "content-range", "content-type",
                 "connection", "keep-alive", "proxy-authenticate", "proxy-authorization", "te",
                 "trailer", "transfer-encoding", "upgrade"]
# Records of one URL are searched slice by slice, so that a URL captured very
# often is spread over tasks.
SLICE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host; no fragment, default port or user name; at
    least ``/`` as path."""
    part = [F.regexp_extract(F.trim(url), r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#:]*)(:\d*)?([^?#]*)(\?[^#]*)?",
                             k) for k in range(1, 6)]
    scheme, host, port, path, query = F.lower(part[0]), F.lower(part[1]), part[2], part[3], part[4]
    default = port.isin(":", "") | ((scheme == "http") & (port == ":80")) | ((scheme == "https") & (port == ":443"))
    whole = F.concat(scheme, F.lit("://"), host, F.when(default, "").otherwise(port),
                     F.when(path == "", "/").otherwise(path), query)
    return F.when(scheme == "", F.trim(url)).otherwise(whole)


def normal_headers(headers: Column) -> Column:
    """Header names in lower case; of a repeated name the last value counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"),
                                                                     e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = F.transform(names, lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"])
    return F.coalesce(F.map_from_arrays(names, last), F.create_map().cast("map<string,string>"))


def _agree(stored: Column, fresh: Column) -> Column:
    """Both entity tags decide if there are two, else both dates; a missing
    validator contradicts nothing."""
    tags = [F.regexp_replace(h["etag"], "^W/", "") for h in (stored, fresh)]
    dates = [h["last-modified"] for h in (stored, fresh)]
    return F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))


def resolve_revisits(records: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per revisit record: ``record_id``, ``url``, ``fetched_at``,
    ``refers_to``, ``resolution``, ``headers`` and ``body``.

    ``records`` has ``record_id``, ``record_type`` (``response`` or
    ``revisit``), ``url``, ``fetched_at``, ``status``, ``headers`` (a map) and
    ``body``; other columns are ignored.  Full responses have status 200.
    ``resolution`` is ``resolved``, ``changed`` (the validators differ) or
    ``missing`` (no earlier full response, or no URL or time); only resolved
    revisits get a body.  Of responses at the same time the largest id counts.
    Where responses repeat a record id, the greatest body counts; repeated revisits
    each give a row.
    """
    kind, full = F.col("record_type"), (F.col("record_type") == "response") & (F.col("status") == 200)
    light = records.where(full | (kind == "revisit")).select(
        "record_id", "url", "fetched_at", normal_headers(F.col("headers")).alias("headers"),
        F.coalesce(full, F.lit(False)).alias("full"),
        # Records that can't be placed get a key of their own.
        F.coalesce(F.when(F.col("fetched_at").isNotNull(), canonical_url(F.col("url"))),
                   F.concat(F.lit("#"), F.col("record_id").cast("string")), F.lit("#")).alias("page"),
        F.coalesce(F.unix_micros(F.col("fetched_at").cast("timestamp")), F.lit(0)).alias("time"))
    light = light.withColumn("slice", F.floor(F.col("time") / (slice_seconds * 1_000_000)))
    response = F.when(F.col("full") & F.col("fetched_at").isNotNull(), F.struct("record_id", "headers"))
    order = F.when(response.isNotNull(), F.struct("time", "record_id"))
    earlier = Window.partitionBy("page", "slice").orderBy("time").rangeBetween(Window.unboundedPreceding, -1)
    slices = light.groupBy("page", "slice").agg(F.max_by(response, order).alias("latest"))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.last("latest", ignorenulls=True).over(before).alias("carried"))
    found = light.withColumn("near", F.max_by(response, order).over(earlier)).where(~F.col("full")) \
        .join(carried, ["page", "slice"]).withColumn("found", F.coalesce("near", "carried"))
    stored, fresh = F.col("found")["headers"], F.col("headers")
    resolution = F.when(F.col("found").isNull(), "missing").when(_agree(stored, fresh), "resolved").otherwise("changed")
    allowed = F.map_filter(fresh, lambda k, _: ~k.isin(FIXED_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda k, _: ~F.map_contains_key(allowed, k)), allowed)
    matched = found.withColumn("resolution", resolution).select(
        "record_id", "url", "fetched_at", F.col("found")["record_id"].alias("refers_to"), "resolution",
        F.when(F.col("resolution") == "resolved", merged).otherwise(fresh).alias("headers"),
        F.when(F.col("resolution") == "resolved", F.col("found")["record_id"]).alias("body_of"))
    # Revisits without a body would all share the null key; a second key, always 0
    # for bodies, deals them out.
    own = F.xxhash64("record_id")
    matched = matched.withColumn("spread", F.when(F.col("body_of").isNull(), own).otherwise(0))
    bodies = records.where(full).select(F.col("record_id").alias("body_of"), "body", F.pmod(own, F.lit(1)).alias("spread")) \
        .groupBy("body_of", "spread").agg(F.max("body").alias("body"))
    return matched.join(bodies, ["body_of", "spread"], "left").drop("body_of", "spread")
