"""Corpus tables and intermediate results shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.sources.tables import table_path, work_dir


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``benchmark``, ``labels``) of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    It cuts the lineage, so a lost executor costs a re-read, not a recomputation.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored with a number of its own for every row: columns ``number`` and ``row``, the input row as a struct.

    Ids may be null or repeated; the stored numbers tell such rows apart and stay
    the same however often the table is read.
    """
    return stored(df.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), job)
