"""Bloom filters: sizing, no false negatives, error rate near theory."""

import math

import pytest
from pyspark.sql import functions as F

from flowstats.operators.bloom import BloomFilter, bloom_build, bloom_probe, bloom_size
from flowstats.plans import bloom_jobs as bj
from tests.compare import duck_rows


@pytest.mark.parametrize("n,p,m,k", [(20, 0.05, 124, 4), (1000, 0.01, 9585, 6),
                                     (1_000_000_000, 0.01, 9_585_058_377, 6), (100, 0.5, 144, 1)])
def test_sizing(n, p, m, k):
    assert bloom_size(n, p) == (m, k)


def test_sizing_rejects_bad_input():
    with pytest.raises(ValueError):
        bloom_size(0, 0.01)
    with pytest.raises(ValueError):
        bloom_size(10, 1.0)


def test_no_false_negatives_and_rate_near_target(spark, scratch):
    members = spark.range(10_000).select(F.concat(F.lit("m-"), F.col("id").cast("string")).alias("item"))
    others = spark.range(100_000).select(F.concat(F.lit("o-"), F.col("id").cast("string")).alias("item"))
    bloom = bloom_build(members, "item", 0.01)
    bloom.save(scratch)
    stored = BloomFilter.load(spark, scratch)
    assert bloom_probe(members, "item", stored).where(~F.col("maybe_member")).count() == 0
    fp = bloom_probe(others, "item", stored).where(F.col("maybe_member")).count() / 100_000
    assert fp < 0.02


def test_build_reports_sizing(spark, small_dir):
    row = bj.bloom_build(spark, small_dir).first()
    n = duck_rows("SELECT count(DISTINCT address) FROM watchlist WHERE address IS NOT NULL", small_dir)[0][0]
    assert (row.n, row.p) == (n, 0.01) and (row.m, row.k) == bloom_size(n, 0.01)
    assert 1 <= row.bits_set <= min(row.m, n * row.k)


def test_probe_screen_and_exclude(spark, odd_dir):
    members = {r[0] for r in duck_rows("SELECT DISTINCT address FROM watchlist WHERE address IS NOT NULL", odd_dir)}
    probed = bj.bloom_probe(spark, odd_dir).collect()
    assert all(r.maybe_member for r in probed if r.src_ip in members)
    non = {r.src_ip for r in probed if r.src_ip not in members}
    fp = {r.src_ip for r in probed if r.src_ip not in members and r.maybe_member}
    assert len(fp) / len(non) <= 0.02 + 0.3 / math.sqrt(len(non))
    screened = bj.watchlist_screen(spark, odd_dir)
    excluded = bj.watchlist_exclude(spark, odd_dir)
    ids = duck_rows("SELECT count(DISTINCT packet_id) FROM packets WHERE src_ip IS NOT NULL", odd_dir)[0][0]
    assert screened.count() + excluded.count() == ids
    assert excluded.where(F.col("src_ip").isin(*members)).count() == 0


def test_audit_and_demo_add_up(spark, small_dir):
    a = bj.bloom_audit(spark, small_dir).first()
    assert a.false_positives + a.absent == a.probes - a.members_found
    assert a.fp_rate <= 0.02 + 0.3 / math.sqrt(a.probes - a.members_found)
    demo = bj.bloom_demo(spark, small_dir)
    blocked = {r[0] for r in duck_rows("SELECT DISTINCT address FROM watchlist WHERE list_name = 'blocked' "
                                       "AND address IS NOT NULL", small_dir)}
    verdicts = {r.address: r.verdict for r in demo.collect()}
    assert all(v == "probably present" for a_, v in verdicts.items() if a_ in blocked)
    assert all(v != "probably present" for a_, v in verdicts.items() if a_ not in blocked)


def test_traffic_reports_match_sql(spark, small_dir):
    from tests.compare import assert_same_rows
    for name in ("watchlist_traffic_report", "heavy_watchlisted_ips"):
        expected = duck_rows(getattr(bj, name.upper() + "_SQL"), small_dir)
        assert_same_rows(getattr(bj, name)(spark, small_dir).collect(), expected)


def test_a_growing_filter_finds_all_members_and_keeps_its_rate(spark, scratch):
    from flowstats.operators.growing_bloom import GrowingFilter
    probes = spark.range(20_000).selectExpr("CAST(id AS string) AS address")
    growing = GrowingFilter(spark, scratch, p=0.01, first=50)
    assert growing.test(probes, "address").filter("maybe_member").count() == 0
    for step in range(6):  # 40, 80, 160 and so on: more than the first layers have room for
        growing.add(spark.range(20 * 2 ** step, 40 * 2 ** step).selectExpr("CAST(id AS string) AS address"), "address")
        judged = GrowingFilter(spark, scratch).test(probes, "address")
        found = {int(r.address) for r in judged.filter("maybe_member").collect()}
        assert set(range(20, 40 * 2 ** step)) <= found
        assert len(found) - 40 * 2 ** step + 20 < 0.02 * 20_000
    growing.add(probes.limit(0), "address")
    assert len(growing.filters()) == 6  # each addition was too large for what was left of the last layer
