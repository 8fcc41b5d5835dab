"""State that jobs keep between runs: each run adds a folder, and counts once a last small file names it complete.

A run that stops midway leaves nothing that readers see, and the next one starts
in a folder of its own.  Readers open exactly the completed folders they ask for.
One writer at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

COMPLETE = "run string, first_day date, last_day date"


class Run(NamedTuple):
    """One completed run and the landing days that it took in."""

    name: str
    first_day: dt.date | None
    last_day: dt.date | None


class KeptRuns:
    """The runs of one state folder; ``done`` is the list of completed ones, in order, as of the start."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        try:
            rows = spark.read.schema(COMPLETE).parquet(os.path.join(folder, "complete")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []  # no run yet
        self.done = sorted((Run(*row) for row in rows), key=lambda run: run.name)
        number = int(self.done[-1].name.split("-")[0]) + 1 if self.done else 1
        self.name = f"{number:010d}-{uuid.uuid4().hex[:12]}"

    def path(self, part: str, run: str | None = None) -> str:
        """Where a part of the new run lies, or of the ``run`` given."""
        return os.path.join(self.folder, part, f"run={run or self.name}")

    def next_day(self) -> dt.date | None:
        """The day after the last landing day taken in."""
        return max(run.last_day for run in self.done) + dt.timedelta(days=1) if self.done else None

    def write(self, part: str, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Write one part of the new run, in folders by the column ``by``, and read it back."""
        path = self.path(part)
        writer = rows.hint("rebalance", by).write.partitionBy(by) if by else rows.write
        writer.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def read(self, part: str, schema: StructType, since: dt.date | None = None) -> DataFrame:
        """A part of all completed runs with its ``run``, or of those that took in days from ``since`` on."""
        names = [run.name for run in self.done if since is None or run.last_day >= since]
        full = StructType([*schema.fields, StructField("run", StringType())])
        if not names:
            return self.spark.createDataFrame([], full)
        base = os.path.join(self.folder, part)
        return self.spark.read.schema(full).option("basePath", base).parquet(*(self.path(part, n) for n in names))

    def latest(self, part: str) -> DataFrame:
        """A part of the last completed run."""
        return self.spark.read.parquet(self.path(part, self.done[-1].name))

    def complete(self, first_day: dt.date | None = None, last_day: dt.date | None = None) -> None:
        """Make the new run visible, by one file that appears as a whole."""
        day = lambda value: F.lit(value and value.isoformat()).cast("date")
        row = self.spark.range(1, numPartitions=1).select(
            F.lit(self.name).alias("run"), day(first_day).alias("first_day"), day(last_day).alias("last_day")
        )
        row.write.mode("append").parquet(os.path.join(self.folder, "complete"))
