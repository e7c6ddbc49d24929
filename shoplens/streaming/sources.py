"""Streaming readers for the logs: Parquet folders as file streams, or a broker topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import TABLES
from shoplens.sources.topics import subscribe


def log_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None,
               base_path: str | None = None) -> DataFrame:
    """Stream new Parquet files of one log (fixed schema) as they land in ``path``.

    ``path`` may be a folder, a glob or a single file; for a file (or glob),
    ``base_path`` names the folder it sits in.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, topic: str | None = None, bootstrap_servers: str | None = None,
                path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The behavior feed from its topic (earliest offsets) or from landed Parquet files."""
    if topic and bootstrap_servers:
        return subscribe(spark, topic, bootstrap_servers, starting_offsets="earliest")
    if path is None:
        raise ValueError("give a topic and brokers, or a path of landed feed files")
    return log_stream(spark, path, "behavior_feed", max_files_per_trigger)
