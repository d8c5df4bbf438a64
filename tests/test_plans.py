"""Physical plans: built-in expressions only, bounded top-k, pushed-down filters."""

import re

import pytest

from flowstats.plans import frame_reports as fr


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_uses_group_limit(spark, small_dir):
    plan = _plan(fr.top_ips(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_reports_run_without_python(spark, small_dir):
    for job in (fr.heavy_ips, fr.outlier_protocols, fr.peer_outlier_ips, fr.usage_by_protocol):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_frame_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(fr.frame_packets(spark, small_dir))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(fr.heavy_protocols(spark, small_dir))
    assert "ReadSchema: struct<packet_id:bigint,ts:timestamp,protocol:string,data_size:bigint>" in plan


def test_share_and_outlier_reports_read_packets_once(spark, small_dir):
    for job in (fr.heavy_ips, fr.outlier_ips, fr.heavy_protocols, fr.outlier_protocols):
        df = job(spark, small_dir)
        df.write.format("noop").mode("overwrite").save()
        df.collect()
        final = _plan(df).split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 1, job.__name__


@pytest.mark.parametrize("name", ["usage_by_ip", "heavy_ips", "top_ips", "outlier_ips", "peer_outlier_ips"])
def test_frame_reports_shuffle_packets_once_and_nothing_else(spark, small_dir, name):
    assert _plan(getattr(fr, name)(spark, small_dir)).count("Exchange") == 1
