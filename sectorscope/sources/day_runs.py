"""Tables of trading days that are replaced whole and never overwritten.

A merge writes the new content of the days it touches under a run folder of its
own, then appends one small file that names these days as complete.  Readers take
each day from its latest complete run and open only these folders, so a merge that
stops anywhere leaves the table as it was, a rerun starts over in a new folder, and
superseded content costs no reader anything.  One writer at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FEW_DAYS = 32


def live_runs(spark: SparkSession, table: str, day: str) -> dict[dt.date, str]:
    """The run that holds the current content of each day; the calendar bounds their number."""
    try:
        complete = spark.read.schema(f"{day} date, run string").parquet(os.path.join(table, "complete"))
        return dict(complete.groupBy(day).agg(F.max("run")).collect())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}  # nothing was merged yet


def days_of(rows: DataFrame, day: str) -> list[dt.date]:
    """The days in ``rows``, which the calendar bounds."""
    return [row[0] for row in rows.select(day).distinct().collect()]


def read_days(spark: SparkSession, table: str, schema: StructType, day: str, touched: Iterable[dt.date] | None = None) -> DataFrame:
    """Current rows of ``table``, or only those of the days in ``touched``."""
    live = live_runs(spark, table, day)
    base = os.path.join(table, "runs")
    folders = [os.path.join(base, f"run={live[d]}", f"{day}={d}") for d in (live if touched is None else touched) if d in live]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", base).parquet(*folders).select(*schema.fieldNames())


def merge_days(rows: DataFrame, table: str, day: str, touched: list[dt.date]) -> None:
    """Make ``rows`` the current content of the days in ``touched``, all at once.

    A few large days are split by size.  Many days are dealt by ranges, so that
    tasks write their files side by side.
    """
    spark = rows.sparkSession
    last = max(live_runs(spark, table, day).values(), default="0-")
    run = f"{int(last.split('-')[0]) + 1:010d}-{uuid.uuid4().hex[:12]}"
    if len(touched) > FEW_DAYS:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        dealt = rows.repartitionByRange(tasks, day, *[c for c in rows.columns if c == "symbol"])
    else:
        dealt = rows.hint("rebalance", day)
    dealt.write.partitionBy(day).parquet(os.path.join(table, "runs", f"run={run}"))
    complete_days(spark, table, day, touched, run)


def complete_days(spark: SparkSession, table: str, day: str, touched: list[dt.date], run: str) -> None:
    """Make ``run`` the current content of ``touched``, by one file that appears as a whole."""
    named = spark.createDataFrame([(d, run) for d in touched], f"{day} date, run string")
    named.coalesce(1).write.mode("append").parquet(os.path.join(table, "complete"))
