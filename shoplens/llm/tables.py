"""Reading the corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import work_dir
from shoplens.sources.tables import table_path

#: White space that separates words, as the inside of a regular-expression class.
GAPS = r"\x20\x09-\x0D"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables: documents, conversations, pages, labels, benchmark."""
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs only its running
    tasks, and a result that several branches read is computed once.
    """
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
