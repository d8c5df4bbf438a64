"""Report snapshots: the stored history of every report, and lookups into it.

A snapshot is one report at one tick, identified by ``(snapshot_time,
query_id, param, span_s)``; its rows are ``(key, value)``. The history is a
table of such rows. Lookups are joins against a table of requests, so a
thousand requests cost one job, not a thousand probes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowstats.frames import MICROS

IDENTITY = ("query_id", "param", "span_s")
PARAM = "decimal(18,6)"
# <epoch s>_<query id>_<param>_<span s>; param is digits with an optional fraction.
HASH_NAME_PATTERN = r"^([0-9]+)_([0-9]+)_([0-9]+(\.[0-9]+)?)_([0-9]+)\z"
# An integral decimal text: digits, optionally followed by a zero fraction.
INTEGRAL_PATTERN = r"^(-?[0-9]+)(\.0+)?\z"
# /api/<query id>/<param>/<span s>, nothing before or after.
REQUEST_PATTERN = r"^/api/([0-9]+)/([0-9]+(\.[0-9]+)?)/([0-9]+)\z"
KNOWN_QUERIES = (1, 2, 3, 4, 5, 6)
# Chart weight ranges (lo, hi): protocol charts 1-3, address charts otherwise.
PROTOCOL_WEIGHTS = (10.0, 50.0)
ADDRESS_WEIGHTS = (5.0, 20.0)


# Largest epoch second a timestamp can hold (9999-12-31 23:59:59 UTC).
MAX_EPOCH_S = 253_402_300_799


def _epoch_time(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; NULL when out of the timestamp range."""
    return F.when(seconds.between(F.lit(-MAX_EPOCH_S), F.lit(MAX_EPOCH_S)), F.timestamp_seconds(seconds))


def whole_second(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / F.lit(MICROS)))


def snapshot_import(fields: DataFrame) -> DataFrame:
    """Typed snapshot rows from a dump of hash fields.

    Only hash names of the form ``<digits>_<digits>_<number>_<digits>`` are
    snapshots; values must be integral decimals (``6000.0`` is 6000). Other
    rows are skipped without affecting the rest.
    """
    name = F.col("hash_name")

    def part(i: int) -> Column:
        return F.regexp_extract(name, HASH_NAME_PATTERN, i)

    value = F.regexp_extract(F.col("value"), INTEGRAL_PATTERN, 1).try_cast("bigint")
    rows = (fields.where(name.rlike(HASH_NAME_PATTERN) & F.col("value").rlike(INTEGRAL_PATTERN))
            .select(
                "hash_name",
                _epoch_time(part(1).try_cast("bigint")).alias("snapshot_time"),
                part(2).try_cast("int").alias("query_id"),
                part(3).try_cast(PARAM).alias("param"),
                part(5).try_cast("bigint").alias("span_s"),
                F.col("field").alias("key"),
                value.alias("value"),
                F.col("value").alias("raw_value"),
            ))
    rows = rows.where(F.col("snapshot_time").isNotNull() & F.col("query_id").isNotNull()
                      & F.col("param").isNotNull() & F.col("span_s").isNotNull()
                      & F.col("value").isNotNull())
    return rows.distinct()


def plain_decimal(value: Column) -> Column:
    """A decimal as text without trailing zeros or a trailing point (0.1, 10, 0.25)."""
    text = value.cast("string")
    return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+\z", "")).otherwise(text)


def snapshot_name(time: Column, query_id: Column, param: Column, span_s: Column) -> Column:
    """Canonical name ``<epoch s>_<query id>_<param>_<span s>``."""
    return F.concat_ws("_", F.unix_seconds(time).cast("string"), query_id.cast("string"),
                       plain_decimal(param), span_s.cast("string"))


def _json_object(key: Column, value: Column) -> Column:
    """Aggregate: compact JSON object of key -> value, members in binary key order."""
    entries = F.array_sort(F.collect_list(F.struct(key.alias("k"), value.alias("v"))))
    return F.to_json(F.map_from_entries(entries))


def snapshot_export(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot: canonical name and a JSON object of integer values."""
    return snapshots.groupBy("hash_name").agg(
        F.first(snapshot_name(F.col("snapshot_time"), F.col("query_id"), F.col("param"),
                              F.col("span_s"))).alias("snapshot_name"),
        _json_object(F.col("key"), F.col("value")).alias("payload"),
    )


def payload_import(payloads: DataFrame) -> DataFrame:
    """Unpack ``(snapshot_name, payload)`` rows back into typed snapshot rows."""
    parts = F.split(F.col("snapshot_name"), "_")
    entries = F.explode(F.from_json(F.col("payload"), "map<string,string>"))
    return payloads.select(
        F.timestamp_seconds(F.get(parts, 0).cast("bigint")).alias("snapshot_time"),
        F.get(parts, 1).cast("int").alias("query_id"),
        F.get(parts, 2).cast(PARAM).alias("param"),
        F.get(parts, 3).cast("bigint").alias("span_s"),
        entries,
    ).select("snapshot_time", "query_id", "param", "span_s", "key",
             F.col("value").cast("decimal(38,6)").cast("bigint").alias("value"))


def parse_lookup_requests(requests: DataFrame) -> DataFrame:
    """Split ``/api/<query id>/<param>/<span>`` paths; ``reason`` flags bad ones."""
    path = F.col("path")
    ok = path.rlike(REQUEST_PATTERN)

    def part(i: int) -> Column:
        return F.when(ok, F.regexp_extract(path, REQUEST_PATTERN, i))

    query_id = part(1).try_cast("int")
    reason = (F.when(~ok, F.lit("bad_path"))
              .when(~F.coalesce(query_id.isin(*KNOWN_QUERIES), F.lit(False)), F.lit("unknown_query")))
    return requests.select(
        "request_id", "requested_at",
        query_id.alias("query_id"),
        part(2).try_cast(PARAM).alias("param"),
        part(4).try_cast("bigint").alias("span_s"),
        reason.alias("reason"),
    )


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Well-formed requests for known reports, with the requested whole second."""
    return (parsed.where(F.col("reason").isNull())
            .select("request_id", whole_second("requested_at").alias("at"), *IDENTITY))


def snapshot_at(snapshots: DataFrame, requests: DataFrame) -> DataFrame:
    """Rows of the snapshot taken exactly at each request's second."""
    snaps = snapshots.select(F.col("snapshot_time").alias("at"), *IDENTITY, "key", "value")
    return requests.join(snaps, ["at", *IDENTITY]).select("request_id", "key", "value")


def asof_time(requests: DataFrame, times: DataFrame, by: list[str], at: str = "at",
              time: str = "snapshot_time", bucket_s: int = 3600) -> DataFrame:
    """For each request, the largest ``time`` <= ``at`` with equal ``by`` columns.

    Spark has no as-of join, so this is a bucketed scan. The time axis is cut
    into buckets of ``bucket_s``; requests and candidate times of one
    ``(by, bucket)`` are ordered together and each request takes the last
    time seen before it. A request with no candidate in its own bucket takes
    the newest time of an earlier bucket, found by the same scan over a
    per-bucket maximum table (one row per group and bucket, a tiny fraction
    of the history). No task holds more than one bucket of one group's
    events, and no rows are paired.
    Returns ``(request_id, <time>)``; requests with no candidate are dropped.
    """
    bucket_us = F.lit(bucket_s * MICROS)

    def bucket_of(c: str) -> Column:
        return F.floor(F.unix_micros(F.col(c)) / bucket_us)

    cand = times.select(*by, F.col(time).alias("_t")).distinct().withColumn("_b", bucket_of("_t"))
    reqs = requests.select("request_id", *by, F.col(at).alias("_at")).withColumn("_b", bucket_of("_at"))
    # Carry-in per (group, request bucket): newest candidate of any earlier bucket.
    per_bucket = cand.groupBy(*by, "_b").agg(F.max("_t").alias("_bmax"), F.lit(1).alias("_kind"))
    req_buckets = reqs.select(*by, "_b").distinct().select(
        *by, "_b", F.lit(None).cast("timestamp").alias("_bmax"), F.lit(0).alias("_kind"))
    by_bucket = (Window.partitionBy(*by).orderBy("_b", "_kind")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carry = (per_bucket.unionByName(req_buckets)
             .withColumn("_carry", F.last("_bmax", ignorenulls=True).over(by_bucket))
             .where(F.col("_kind") == 0).select(*by, "_b", "_carry"))
    # Within-bucket scan: candidates sort before requests at the same instant.
    events = (cand.select(*by, "_b", F.col("_t").alias("_time"), F.lit(0).alias("_kind"),
                          F.lit(None).cast("bigint").alias("request_id"), F.col("_t").alias("_snap"))
              .unionByName(reqs.select(*by, "_b", F.col("_at").alias("_time"), F.lit(1).alias("_kind"),
                                       "request_id", F.lit(None).cast("timestamp").alias("_snap"))))
    order = (Window.partitionBy(*by, "_b").orderBy("_time", "_kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = (events.withColumn("_last", F.last("_snap", ignorenulls=True).over(order))
               .where(F.col("_kind") == 1))
    return (scanned.join(carry, [*by, "_b"], "left")
            .select("request_id", F.coalesce("_last", "_carry").alias(time))
            .where(F.col(time).isNotNull()))


def snapshot_as_of(snapshots: DataFrame, requests: DataFrame, max_age_s: int | None = None) -> DataFrame:
    """Each request answered with the newest snapshot at or before its second.

    The whole snapshot of the chosen time is returned, never a mix of times,
    so a key that only an older snapshot holds is absent. ``max_age_s``
    optionally refuses answers older than that many seconds.
    """
    chosen = asof_time(requests, snapshots, list(IDENTITY))
    if max_age_s is not None:
        chosen = (chosen.join(requests.select("request_id", "at"), "request_id")
                  .where(F.unix_micros("at") - F.unix_micros("snapshot_time") <= F.lit(max_age_s * MICROS))
                  .drop("at"))
    keyed = chosen.join(requests.select("request_id", *IDENTITY), "request_id")
    return keyed.join(snapshots, ["snapshot_time", *IDENTITY]).drop(*IDENTITY)


def snapshot_lookup(answers: DataFrame) -> DataFrame:
    """One row per answered request: snapshot name and a JSON object of stored texts.

    A history may hold one report under two names (parameters 10 and 10.0);
    the answer is the one whose name sorts first.
    """
    name = F.min("hash_name").over(Window.partitionBy("request_id"))
    one = answers.withColumn("_name", name).where(F.col("hash_name") == F.col("_name"))
    return one.groupBy("request_id").agg(
        F.min("hash_name").alias("snapshot_name"),
        _json_object(F.col("key"), F.col("raw_value")).alias("payload"),
    )


def chart_weights(query_id: Column) -> tuple[Column, Column]:
    """Display weight range (lo, hi) of a report's chart."""
    proto = query_id.isin(1, 2, 3)
    lo = F.when(proto, F.lit(PROTOCOL_WEIGHTS[0])).otherwise(F.lit(ADDRESS_WEIGHTS[0]))
    hi = F.when(proto, F.lit(PROTOCOL_WEIGHTS[1])).otherwise(F.lit(ADDRESS_WEIGHTS[1]))
    return lo, hi


def series(rows: DataFrame, group: list[str], top: int = 5) -> DataFrame:
    """Chart series per group (one snapshot or one answered request).

    Adds ``rank`` (value descending, key ascending), ``top5``, ``share`` of
    the group's total and ``weight`` scaled from ``[0, max]`` onto the
    chart's ``[lo, hi]``. A group is one report, bounded by its key count.
    """
    ordered = Window.partitionBy(*group).orderBy(F.col("value").desc(), F.col("key").asc())
    whole = Window.partitionBy(*group)
    lo, hi = chart_weights(F.col("query_id"))
    value = F.col("value").cast("double")
    total = F.sum("value").over(whole).cast("double")
    peak = F.max("value").over(whole).cast("double")
    return rows.select(
        "*",
        F.row_number().over(ordered).alias("rank"),
        F.try_divide(value, F.when(total != 0, total)).alias("share"),
        (lo + (hi - lo) * F.try_divide(value, F.when(peak != 0, peak))).alias("weight"),
    ).withColumn("top5", F.col("rank") <= F.lit(top))
