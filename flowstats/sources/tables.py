"""Read the Parquet tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowstats.schema import TABLES
from flowstats.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Known tables are read with their declared schema (no inference), so a
    scan reads only the columns a job uses and filters reach the Parquet
    reader.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder or file of ``data_dir`` as a file stream."""
    reader = spark.readStream.schema(TABLES[name]).option("basePath", data_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(data_dir, name).rstrip("/") + "*")


def register_view(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Expose ``df`` (optionally only ``columns``) to SQL as temporary view ``name``.

    Queries then pass parameters as typed literals, e.g.
    ``spark.sql("SELECT ... WHERE bytes > :h * total", args={"h": 0.1})``.
    """
    view = df.select(*columns) if columns else df
    view.createOrReplaceTempView(name)
    return view
