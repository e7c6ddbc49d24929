"""Readers for the logs, as Parquet tables or as headerless comma-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.text import strict_int, strict_long
from shoplens.functions.time import valid_epoch_seconds
from shoplens.session import work_dir
from shoplens.sources.schemas import TABLES, TEXT_LAYOUTS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one log from ``<data_dir>/<name>.parquet`` with its fixed schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text log with their place in it: ``seq`` (from 1) and ``line``.

    That is also the form in which the access log's parser takes lines.

    Files follow each other by name, shorter names first (part-9 before part-10).
    Each task numbers its own piece of a file, and the pieces' sizes, one row
    each, give the numbers before it.  The lines are stored first, so that every
    later step, and a task that runs again, sees the same pieces.
    """
    place = F.struct(F.length("_metadata.file_path").alias("name_length"), "_metadata.file_path", "_metadata.file_block_start")
    lines = spark.read.text(path).select(place.alias("piece"), F.monotonically_increasing_id().alias("id"),
                                         F.col("value").alias("line"))
    stored = f"{work_dir(spark, 'text-lines')}/rows"
    lines.write.parquet(stored)
    lines = spark.read.schema(lines.schema).parquet(stored)
    pieces = lines.groupBy("piece").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("piece", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(pieces, "piece").select((F.col("id") + F.col("shift")).alias("seq"), "line")


def parse_text_lines(lines: DataFrame, name: str) -> DataFrame:
    """``lines`` (``seq, line``) of the log ``name`` with ``valid`` and the log's typed fields.

    A line is valid if it has all fields, further ones aside, its numbers are
    plain decimal integers and its time is in years 1 to 9999.  Text stays as
    written.  Fields of other lines are null.
    """
    fields = [TABLES[name][f] for f in TEXT_LAYOUTS[name]]
    parts = F.split("line", ",")
    values, valid = {}, F.size(parts) >= len(fields)
    for i, field in enumerate(fields):
        values[field.name] = F.get(parts, i)
        if field.dataType != T.StringType():
            values[field.name] = (strict_int if field.dataType == T.IntegerType() else strict_long)(F.get(parts, i))
            valid = valid & values[field.name].isNotNull()
    if "epoch_s" in values:
        valid = valid & valid_epoch_seconds(values["epoch_s"])
    checked = lines.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return checked.select("seq", "line", "valid", *(F.when(F.col("valid"), v).alias(k) for k, v in values.items()))


def read_text_log(spark: SparkSession, path: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Read a headerless comma-separated log into (typed rows, rejected lines).

    Both carry ``seq``, the line's number in the log, which the jobs take as
    arrival order; rejected lines keep their raw text (see ``parse_text_lines``).
    """
    parsed = parse_text_lines(numbered_lines(spark, path), name)
    return parsed.where("valid").drop("line", "valid"), parsed.where("not valid").select("seq", "line")
