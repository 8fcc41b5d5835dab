"""Sector returns during the trading day, from the stream of quote snapshots.

The stream keeps a table of the latest snapshot per symbol and half hour.  A
later snapshot always wins, in whatever order messages arrive, so repeated
deliveries and replayed batches change nothing, late messages correct their half
hour, and the stream needs no state beside the table.  Sector returns are read
from that table, each against the symbol's previous close.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sectorscope.functions.columns import usable_close
from sectorscope.operators.bars import MULTI_SOURCE_MERGE_SQL
from sectorscope.operators.universe import SECTOR_UNIVERSE_SQL
from sectorscope.sources.day_runs import days_of, merge_days, read_days
from sectorscope.sources.schemas import QUOTE_UPDATES
from sectorscope.sources.tables import checkpoint_root

HALF_HOUR = 1_800_000_000  # microseconds
KEY = ["symbol", "trade_date", "window_start"]
CHOICE = ["event_time", "update_id", "last_price"]


def half_hour_snapshots(messages: DataFrame) -> DataFrame:
    """The priced messages with the half hour (UTC) of their event."""
    at = F.unix_micros("event_time")
    start = F.timestamp_micros(at - F.pmod(at, F.lit(HALF_HOUR)))
    return messages.where(usable_close("last_price", bounded=False)).select("symbol", start.alias("window_start"), *CHOICE, "trade_date")


def _latest(snapshots: DataFrame) -> DataFrame:
    best = snapshots.groupBy(*KEY).agg(F.max(F.struct(*CHOICE)).alias("best"))
    return best.select("symbol", "window_start", "best.*", "trade_date")


def read_snapshots(spark: SparkSession, table: str, touched: list[dt.date] | None = None) -> DataFrame:
    """The latest snapshot per symbol and half hour seen so far, of all trading days or those in ``touched``."""
    schema = half_hour_snapshots(spark.createDataFrame([], QUOTE_UPDATES)).schema
    return read_days(spark, table, schema, "trade_date", touched)


def merge_snapshots(messages: DataFrame, table: str) -> None:
    """Take ``messages`` into ``table``, writing only the trading days they touch."""
    spark = messages.sparkSession
    checkpoint_root(spark)
    fresh = _latest(half_hour_snapshots(messages)).checkpoint()
    touched = days_of(fresh, "trade_date")
    if touched:
        merge_days(_latest(read_snapshots(spark, table, touched).unionByName(fresh)), table, "trade_date", touched)


def start_snapshot_merge(
    spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Stream the quote messages of ``source`` into the snapshot table."""
    reader = spark.readStream.schema(QUOTE_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _batch_id: merge_snapshots(batch, table)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def live_sector_returns(snapshots: DataFrame, bars: DataFrame, members: DataFrame) -> DataFrame:
    """Mean return of each sector's members per half hour, against their latest close before the trading day.

    ``bars`` has one close per symbol and day.  Snapshots of a symbol without an
    earlier close do not count.
    """
    asked = snapshots.select("symbol", F.col("trade_date").alias("price_date"), F.lit(None).cast("double").alias("close_price"))
    days = bars.select("symbol", "price_date", "close_price").union(asked).groupBy("symbol", "price_date").agg(F.max("close_price").alias("close"))
    before = Window.partitionBy("symbol").orderBy("price_date").rowsBetween(Window.unboundedPreceding, -1)
    previous = days.select(
        "symbol", F.col("price_date").alias("trade_date"), F.last("close", ignorenulls=True).over(before).alias("previous_close")
    ).where(F.col("previous_close").isNotNull())
    return (
        snapshots.join(previous, ["symbol", "trade_date"])
        .join(members.select("symbol", "sector_name"), "symbol")
        .groupBy("sector_name", "trade_date", "window_start")
        .agg(F.count("*").alias("n_members"), F.avg(F.col("last_price") / F.col("previous_close") - 1).alias("sector_return"))
    )


# Reference statement in DuckDB SQL.
LIVE_SECTOR_RETURNS_SQL = (
    "WITH q AS (SELECT symbol, trade_date, time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start, "
    "arg_max(last_price, (event_time, update_id)) AS last_price FROM quote_updates "
    "WHERE last_price > 0 AND NOT isnan(last_price) GROUP BY ALL), "
    "b AS (SELECT symbol, price_date, close_price FROM (" + MULTI_SOURCE_MERGE_SQL + ")), m AS (" + SECTOR_UNIVERSE_SQL + "), "
    "r AS (SELECT q.*, q.last_price / b.close_price - 1 AS r FROM q ASOF JOIN b ON q.symbol = b.symbol AND q.trade_date > b.price_date) "
    "SELECT m.sector_name, r.trade_date, r.window_start, count(*) AS n_members, avg(r.r) AS sector_return "
    "FROM r JOIN m USING (symbol) GROUP BY ALL"
)
