"""Parse web server access-log lines.

Layout: ``ip user_id - dd/MM/yyyy:HH:mm:ss zone METHOD url [more...]`` split on
single spaces (two spaces make an empty field).  A line is readable when it
has at least seven fields and field 3 is a real date and time in that layout,
read as UTC; impossible dates are rejected, never rolled over.  The zone text
and anything after the url are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME_LAYOUT = "dd/MM/yyyy:HH:mm:ss"


def parse_lines(log: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input row plus ``valid``, ``ip``, ``user_id``, ``ts``, ``method``, ``url``."""
    parts = F.split(F.col(line_col), " ")
    ts = F.try_to_timestamp(F.get(parts, 3), F.lit(TIME_LAYOUT))
    valid = F.coalesce((F.size(parts) >= 7) & ts.isNotNull(), F.lit(False))
    staged = log.withColumn("_parts", parts).withColumn("valid", valid)
    keep = F.col("valid")
    p = F.col("_parts")
    return staged.select(
        *log.columns,
        "valid",
        F.when(keep, F.get(p, 0)).alias("ip"),
        F.when(keep, F.get(p, 1)).alias("user_id"),
        F.when(keep, F.try_to_timestamp(F.get(p, 3), F.lit(TIME_LAYOUT))).alias("ts"),
        F.when(keep, F.get(p, 5)).alias("method"),
        F.when(keep, F.get(p, 6)).alias("url"),
    )


def parse_access_log(log: DataFrame) -> DataFrame:
    """One row per line: seq, valid and the five parsed columns (NULL if invalid)."""
    return parse_lines(log).select("seq", "valid", "ip", "user_id", "ts", "method", "url")


def split_access_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed requests, quarantined lines with seq and raw text)."""
    parsed = parse_lines(log)
    typed = parsed.where("valid").select("seq", "ip", "user_id", "ts", "method", "url")
    rejected = parsed.where(~F.col("valid")).select("seq", "line")
    return typed, rejected
