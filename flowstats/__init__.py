"""flowstats: packet-log analytics on Spark.

Sliding event-time reports over packet records (heavy hitters, top k,
outliers), parsing of raw log feeds, a queryable history of report
snapshots, distributed Bloom-filter screening and Structured Streaming
monitors. Every job is a plain DataFrame-to-DataFrame function so that batch
and streaming runs share one implementation.
"""

from flowstats.frames import Frame

__all__ = ["Frame"]
