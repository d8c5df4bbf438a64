"""Evidence of alerts and threshold sweeps, against SQL and against the reports themselves."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from flowstats.frames import Frame
from flowstats.operators.alerts import alert_evidence
from flowstats.plans import alert_jobs, frame_reports
from tests.compare import assert_same_rows, duck_rows


@pytest.mark.parametrize("name", ["alert_evidence", "alert_threshold_sweep"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_alert_jobs_equal_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(alert_jobs, name)(spark, data_dir).collect(),
                     duck_rows(getattr(alert_jobs, name.upper() + "_SQL"), data_dir))


def test_a_sweep_counts_what_the_reports_list(spark, small_dir):
    rows = {(r.query_id, r.param): r.alerts for r in alert_jobs.alert_threshold_sweep(spark, small_dir).collect()}
    assert len(rows) == 398
    assert rows[1, Decimal("0.1")] == frame_reports.heavy_protocols(spark, small_dir).count()
    assert rows[4, Decimal("0.25")] == frame_reports.heavy_ips(spark, small_dir, "0.25").count()
    assert rows[6, Decimal(1)] == frame_reports.outlier_ips(spark, small_dir).count()
    assert rows[3, Decimal(2)] == frame_reports.outlier_protocols(spark, small_dir, 2).count()


def test_evidence_takes_an_episodes_edges_and_unnamed_parts(spark):
    hour = datetime(2024, 5, 6, 11)  # the episode crosses a full hour
    at = [(-16, "a", 1), (-15, "a", 2), (-1, None, 4), (3.999999, "b", 8), (4, "b", 16)]
    packets = [(i, hour + timedelta(seconds=s), "dns", ip, size) for i, (s, ip, size) in enumerate(at)]
    table = spark.createDataFrame(packets + packets[1:2],
                                  "packet_id long, ts timestamp, protocol string, src_ip string, data_size long")
    episodes = spark.createDataFrame([(1, "dns", hour, hour + timedelta(seconds=4))],
                                     "query_id int, key string, first_tick timestamp, last_tick timestamp")
    got = alert_evidence(table, episodes, Frame(15, 2)).select("part", "records", "bytes", "share").collect()
    assert_same_rows(got, [("a", 1, 2, 2 / 14), (None, 1, 4, 4 / 14), ("b", 1, 8, 8 / 14)])
    assert alert_evidence(table.limit(0), episodes, Frame(15, 2)).count() == 0
