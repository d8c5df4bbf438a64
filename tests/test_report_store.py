"""The report store's versions and lookups, and feeds that are stamped once."""

from datetime import datetime
from flowstats.streaming.stamp import StampedFeed

NOON = datetime(2024, 5, 6, 12)


def _content(df):
    return sorted((int((r.snapshot_time - NOON).total_seconds()), r.query_id, float(r.param), r.key, r.value)
                  for r in df.collect())


def test_stamps_last_and_rise_in_delivery_order(spark, scratch):
    feed = f"{scratch}/feed"

    def deliver(name, lines):
        (spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, value string")
         .repartitionByRange(3, "i").sortWithinPartitions("i").select("value").write.text(f"{feed}/{name}"))

    def run():
        job = StampedFeed(f"{scratch}/stamped", f"{scratch}/checkpoint")
        job.start(spark, f"{feed}/*", trigger={"availableNow": True}).awaitTermination()
        return [tuple(r) for r in job.read(spark).orderBy("line_id").collect()]

    lines = [f"http/80/a/b/{i}" for i in range(40)] + ["", "", "é/x", "http/80/a/b/0"]
    deliver("1", lines)
    first = run()
    assert [r[3] for r in first] == lines and [r[0] for r in first] == list(range(len(lines)))
    # The batch is delivered again, as after a failure before its checkpoint was written.
    StampedFeed(f"{scratch}/stamped", "")._write_batch(spark.createDataFrame(
        [("f", "again", 1)], "sender string, text string, place int"), 0)
    deliver("2", ["later", "last"])
    both = run()
    assert both[:len(first)] == first and [r[3] for r in both[len(first):]] == ["later", "last"]
    assert [r[1] for r in both] == sorted(r[1] for r in both)
    assert all(r[4].endswith("/" + r[3]) and len(r[4]) > len(r[3]) + 19 for r in both)
