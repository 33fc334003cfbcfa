"""Resolves not-modified revisits in web archives.

A crawler that is told "not modified" stores no body.  Such a revisit stands
for the latest full response that was captured earlier under the same
canonical URL, if the validators agree: the entity tags where both have one,
else the dates of last modification.  It gets that response's body, and its
headers with those replaced that a not-modified answer may update.

Captures of a URL are compared within parts of time, and each part knows the
last full response before it, so a URL with very many captures is spread over
tasks.  A revisit without URL or time, without an earlier full response, or
with other validators keeps no body and says why in ``resolution``.  Of full
responses captured at the same instant the one with the greatest id counts.
A response that was loaded twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.url_filter import canonical_url

#: Header fields that a not-modified answer updates in the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

#: Microseconds of one part of time: a day.
PART = 86_400_000_000


def merged_headers(stored: Column, update: Column) -> Column:
    """``stored`` with the permitted fields of ``update``; names are in lower case."""
    permitted = F.map_filter(F.coalesce(update, F.create_map().cast("map<string,string>")), lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter(F.coalesce(stored, F.create_map().cast("map<string,string>")), lambda name, _: ~F.map_contains_key(permitted, name))
    return F.map_concat(kept, permitted)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per capture with status 304 of ``captures`` (``record_id``,
    ``url``, ``captured_at``, ``status``, ``headers`` with names in lower case,
    ``body``): its ``resolution``, and where that is ``resolved`` the full
    response's id as ``refers_to``, the merged headers and the body."""
    tag = F.regexp_replace(F.element_at("headers", "etag"), "^W/", "")
    light = captures.where("status IN (200, 304)").select(
        "record_id", "url", "captured_at", "status", "headers", F.unix_micros("captured_at").alias("_at"),
        # A capture that cannot be placed is a group of its own.
        F.when(F.col("captured_at").isNotNull(), canonical_url(F.col("url"))).alias("_url"),
        F.struct(tag.alias("tag"), F.element_at("headers", "last-modified").alias("modified")).alias("_validators"))
    keyed = light.withColumn("_url", F.coalesce("_url", F.concat(F.lit("?"), F.col("record_id").cast("string"), F.uuid()))).withColumn(
        "_part", F.floor(F.coalesce("_at", F.lit(0)) / PART)).withColumn(
        "_full", F.when(F.col("status") == 200, F.struct("_at", "record_id", "_validators")))
    own = Window.partitionBy("_url", "_part").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("_url").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = keyed.groupBy("_url", "_part").agg(F.max("_full").alias("_full")).select(
        "_url", "_part", F.max("_full").over(earlier).alias("_carried"))
    placed = (keyed.withColumn("_last", F.max("_full").over(own)).where("status = 304").drop("_full")
              .join(carried, ["_url", "_part"], "left").withColumn("_last", F.coalesce("_last", "_carried")))
    theirs, mine = F.col("_last._validators"), F.col("_validators")
    same = F.coalesce(theirs.tag == mine.tag, theirs.modified == mine.modified, F.lit(False))
    resolution = F.when(F.col("_last").isNull(), "no earlier response").when(same, "resolved").otherwise("other validators")
    judged = placed.withColumn("resolution", resolution).withColumn(
        "refers_to", F.when(F.col("resolution") == "resolved", F.col("_last.record_id")))
    full = captures.where("status = 200").dropDuplicates(["record_id"]).select(F.col("record_id").alias("refers_to"), F.col("headers").alias("_stored"), "body")
    found = judged.where("refers_to IS NOT NULL").join(full, "refers_to").withColumn("headers", merged_headers(F.col("_stored"), F.col("headers")))
    rest = judged.where("refers_to IS NULL").withColumn("body", F.lit(None).cast("string"))
    columns = ["record_id", "url", "captured_at", "resolution", "refers_to", "headers", "body"]
    return found.select(columns).unionByName(rest.select(columns))
