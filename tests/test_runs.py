"""Flows and episodes against a walk over every key's rows, across slices and midnight."""

import random
from datetime import datetime, timedelta

import pytest

from flowstats.operators.runs import alert_episodes, packet_flows
from flowstats.plans import run_jobs
from tests.compare import assert_same_rows, duck_rows

MIDNIGHT = datetime(2024, 5, 7)


@pytest.mark.parametrize("name", ["packet_flows", "alert_episodes"])
def test_runs_equal_sql(spark, small_dir, name):
    assert_same_rows(getattr(run_jobs, name)(spark, small_dir).collect(),
                     duck_rows(getattr(run_jobs, name.upper() + "_SQL"), small_dir))


def test_flows_equal_a_walk_over_each_exchange(spark):
    draw = random.Random(6)
    rows, at = [], -3000.0
    while at < 3000:  # a busy exchange that crosses many slices and midnight
        rows.append((at, "10.0.0.1", "10.0.0.2", "http", 80))
        at += draw.choice([0, 0.5, 7, 14.999999, 15, 15, 15.000001, 400])
    rows += [(draw.uniform(-900, 900), "10.0.0.1", draw.choice([None, "b"]), "dns", draw.choice([None, 53]))
             for _ in range(200)]
    packets = [(i, MIDNIGHT + timedelta(seconds=at), *key, i) for i, (at, *key) in enumerate(rows)]
    expected, flows = {}, []
    for p in sorted(packets, key=lambda p: p[1]):
        flow = expected.get(p[2:6])
        if flow is None or p[1] - flow[1] > timedelta(seconds=15):
            flow = expected[p[2:6]] = [p[1], p[1], 0, 0]
            flows.append((p[2:6], flow))
        flow[1:] = [p[1], flow[2] + 1, flow[3] + p[6]]
    odd = [packets[0], packets[5], (900, None, "a", "b", "dns", 1, 1), (901, MIDNIGHT, None, "b", "dns", 1, 1),
           (902, MIDNIGHT, "a", "b", None, 1, 1), (903, MIDNIGHT, "a", "b", "dns", 1, None)]
    table = spark.createDataFrame(packets + odd, "packet_id long, ts timestamp, src_ip string, dst_ip string, "
                                                 "protocol string, port int, data_size long")
    got = packet_flows(table).collect()
    assert_same_rows(got, [(*key, *flow) for key, flow in flows])
    assert packet_flows(table.limit(0)).count() == 0


def test_an_episode_ends_at_a_missing_tick_and_keeps_its_first_peak(spark):
    ticks = [(s, 5) for s in range(-10, 10, 2)] + [(12, 9), (14, 9), (16, 1), (4000, 3)]
    rows = [(1, "http", MIDNIGHT + timedelta(seconds=s), n) for s, n in ticks]
    got = alert_episodes(spark.createDataFrame(rows, "query_id int, key string, tick timestamp, bytes long")).collect()

    def at(s):
        return MIDNIGHT + timedelta(seconds=s)
    assert_same_rows(got, [(1, "http", at(-10), at(8), 10, 5, at(-10)), (1, "http", at(12), at(16), 3, 9, at(12)),
                           (1, "http", at(4000), at(4000), 1, 3, at(4000))])
