"""Snapshot history: import/export, lookups, series, merges and on-demand reports."""

import pytest
from pyspark.sql import functions as F

from flowstats.operators import snapshots as snap
from flowstats.sources.snapshot_store import SnapshotStore


def _fields(spark, rows):
    return spark.createDataFrame(rows, "hash_name string, field string, value string")


def test_export_name_and_payload(spark):
    fields = _fields(spark, [("1704067216_1_0.1_15", "tcp", "2700.0"), ("1704067216_1_0.1_15", "http", "6000.0"),
                             ("session:abc", "x", "1"), ("1704067216_1_0.1_15", "bad", "12.5")])
    out = snap.snapshot_export(snap.snapshot_import(fields)).collect()
    assert [(r.snapshot_name, r.payload) for r in out] == [("1704067216_1_0.1_15", '{"http":6000,"tcp":2700}')]
    back = snap.payload_import(snap.snapshot_export(snap.snapshot_import(fields))).collect()
    assert sorted((r.key, r.value, str(r.param)) for r in back) == [("http", 6000, "0.100000"), ("tcp", 2700, "0.100000")]


def test_as_of_takes_one_whole_snapshot(spark):
    fields = _fields(spark, [
        ("1000_4_0.1_15", "a", "5.0"), ("1000_4_0.1_15", "b", "6.0"),
        ("1010_4_0.1_15", "a", "7.0"),
        ("5000_4_0.1_15", "c", "1.0"),
    ])
    requests = spark.createDataFrame([
        (1, 1010, "/api/4/0.10/15"),   # on a tick; 0.10 equals 0.1
        (2, 1015, "/api/4/0.1/15"),    # between ticks
        (3, 999, "/api/4/0.1/15"),     # before the first tick
        (4, 4000, "/api/4/0.1/10"),    # a span never stored
        (5, 9000, "/api/4/0.1/15"),    # hours later, in a later bucket
        (6, 1015, "/api/4/0.1/15/"),   # malformed
    ], "request_id long, at long, path string").select(
        "request_id", F.timestamp_seconds("at").alias("requested_at"), "path")
    valid = snap.valid_requests(snap.parse_lookup_requests(requests))
    got = sorted((r.request_id, r.key, r.value) for r in snap.snapshot_as_of(snap.snapshot_import(fields), valid).collect())
    assert got == [(1, "a", 7), (2, "a", 7), (5, "c", 1)]
    aged = snap.snapshot_as_of(snap.snapshot_import(fields), valid, max_age_s=60).collect()
    assert sorted(r.request_id for r in aged) == [1, 2]


def test_store_merge_replaces_whole_snapshots_and_is_idempotent(spark, scratch):
    store = SnapshotStore(spark, scratch)
    schema = "snapshot_time timestamp, query_id int, param decimal(18,6), span_s bigint, key string, value bigint, rank int"

    def rows(data):
        return spark.createDataFrame(data, "t long, q int, p string, s long, key string, value long").select(
            F.timestamp_seconds("t").alias("snapshot_time"), F.col("q").alias("query_id"),
            F.col("p").cast("decimal(18,6)").alias("param"), F.col("s").alias("span_s"), "key", "value",
            F.lit(None).cast("int").alias("rank"))

    store.merge(rows([(100, 1, "0.1", 15, "http", 5), (100, 1, "0.1", 15, "dns", 4), (200, 1, "0.1", 15, "tcp", 3)]))
    fresh = rows([(100, 1, "0.10", 15, "udp", 9)])
    store.merge(fresh)
    store.merge(fresh)
    got = sorted((int(r.snapshot_time.timestamp()), r.key, r.value) for r in store.read().collect())
    assert got == [(100, "udp", 9), (200, "tcp", 3)]
    assert store.read().schema.simpleString().startswith("struct<snapshot_time:timestamp")
    del schema


def test_import_skips_names_outside_the_time_range(spark):
    fields = _fields(spark, [("99999999999999999_1_0.1_15", "http", "1.0"), ("1704067216_1_0.1_15", "http", "2.0")])
    rows = snap.snapshot_import(fields).collect()
    assert [(r.hash_name, r.value) for r in rows] == [("1704067216_1_0.1_15", 2)]


def test_lookup_answers_once_for_a_report_under_two_names(spark):
    fields = _fields(spark, [("1000_2_10_15", "http", "3.0"), ("1000_2_10.0_15", "http", "3.0")])
    requests = spark.createDataFrame([(1, "/api/2/10/15")], "request_id long, path string").withColumn(
        "requested_at", F.timestamp_seconds(F.lit(1005)))
    valid = snap.valid_requests(snap.parse_lookup_requests(requests))
    got = snap.snapshot_lookup(snap.snapshot_as_of(snap.snapshot_import(fields), valid)).collect()
    assert [(r.request_id, r.snapshot_name, r.payload) for r in got] == [(1, "1000_2_10.0_15", '{"http":"3.0"}')]
