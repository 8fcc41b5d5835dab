"""The real-time bar: quote snapshots streamed into an upserted table of daily bars.

Messages are deduplicated on ``update_id`` and aggregated per (symbol,
trading day) by the same ``quote_bars`` function the batch jobs use.  The
aggregation runs in update mode, so each micro-batch emits the *current*
absolute bar of every key it touched; the sink writes those keys' trading days
anew and then names them complete.  Because the emitted values are absolute, replaying a micro-batch
after a failure writes the same rows again — the upsert is idempotent, and
the aggregation state itself is restored from the checkpoint.  Late
messages, however late, simply update their key.

Deduplication state keeps every ``update_id`` by default.  Since the feed is
delivered in arrival order and a redelivery repeats the whole row
(including ``received_at``), ``horizon`` may bound that state with a
watermark on ``received_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from sectorscope.operators.quotes import quote_bars
from sectorscope.sources.day_runs import days_of, merge_days, read_days
from sectorscope.sources.schemas import QUOTE_UPDATES
from sectorscope.sources.tables import checkpoint_root

BAR_TABLE = StructType(
    [
        StructField("symbol", StringType()),
        StructField("open_price", DoubleType()),
        StructField("high_price", DoubleType()),
        StructField("low_price", DoubleType()),
        StructField("close_price", DoubleType()),
        StructField("volume", LongType()),
        StructField("last_event_time", TimestampType()),
        StructField("n_updates", LongType()),
        StructField("trade_date", DateType()),
    ]
)
COLUMNS = ["symbol", "trade_date", "open_price", "high_price", "low_price", "close_price", "volume", "last_event_time", "n_updates"]


def quote_bar_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, horizon: str | None = None
) -> DataFrame:
    reader = spark.readStream.schema(QUOTE_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    quotes = reader.parquet(source)
    if horizon:
        messages = quotes.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(["update_id"])
    else:
        messages = quotes.dropDuplicates(["update_id"])
    return quote_bars(messages)


def read_bars(spark: SparkSession, table: str) -> DataFrame:
    return read_days(spark, table, BAR_TABLE, "trade_date").select(*COLUMNS)


def upsert_bars(changed: DataFrame, table: str) -> None:
    """Replace the rows of ``changed``'s keys in ``table``, writing only the trading days they touch."""
    spark = changed.sparkSession
    checkpoint_root(spark)
    changed = changed.select(*COLUMNS).checkpoint()
    touched = days_of(changed, "trade_date")
    if touched:
        existing = read_days(spark, table, BAR_TABLE, "trade_date", touched).select(*COLUMNS)
        kept = existing.join(changed.select("symbol", "trade_date"), ["symbol", "trade_date"], "left_anti")
        merge_days(kept.unionByName(changed), table, "trade_date", touched)


def start_quote_upsert(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _batch_id: upsert_bars(batch, table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
