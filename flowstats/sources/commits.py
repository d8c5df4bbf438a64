"""Folders that appear at once: written aside, then renamed into place.

A rename is a single step on a cluster's file system, so a reader finds a
published folder whole or not at all, and a writer that comes second learns it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def published(spark: SparkSession, folder: str) -> list[str]:
    """Names of what ``folder`` holds, in ascending order; none if it does not exist."""
    files, place = _place(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def publish(spark: SparkSession, written: str, folder: str) -> bool:
    """Move ``written`` to ``folder``; false if another writer has been there."""
    files, place = _place(spark, folder)
    if files.exists(place):
        return False
    files.mkdirs(place.getParent())
    return files.rename(spark._jvm.org.apache.hadoop.fs.Path(written), place)


def last_commit(spark: SparkSession, path: str, empty, until: int | None = None):
    """The newest version's number and content below ``path``; 0 and ``empty`` before the first.

    With ``until``, versions above that number do not count.
    """
    versions = [v for v in published(spark, f"{path}/commits") if until is None or int(v) <= until]
    if not versions:
        return 0, empty
    text = spark.read.text(f"{path}/commits/{versions[-1]}", wholetext=True).first()[0]
    return int(versions[-1]), json.loads(text)


def commit(spark: SparkSession, path: str, version: int, content) -> bool:
    """Make ``content`` the given version; false if another writer has taken that number."""
    aside = f"{path}/aside/{uuid.uuid4().hex}"
    spark.createDataFrame([(json.dumps(content),)], "value string").coalesce(1).write.text(aside)
    return publish(spark, aside, f"{path}/commits/{version:012d}")
