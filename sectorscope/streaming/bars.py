"""Continuous staging of arriving raw bar files.

The stream applies the batch staging rule unchanged (same function).  Each
micro-batch adds the rows that its trading days do not hold yet, so a repeated
delivery counts once after any delay, replayed batches change nothing, and the
stream keeps no state beside the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sectorscope.operators.bars import stg_stock_prices
from sectorscope.sources.day_runs import days_of, merge_days, read_days
from sectorscope.sources.schemas import STOCK_PRICES
from sectorscope.sources.tables import checkpoint_root


def staged_bar_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The typed bars of arriving files, repeated deliveries included."""
    reader = spark.readStream.schema(STOCK_PRICES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return stg_stock_prices(reader.parquet(source))


def read_bars(spark: SparkSession, table: str) -> DataFrame:
    """Every different bar staged so far."""
    return read_days(spark, table, stg_stock_prices(spark.createDataFrame([], STOCK_PRICES)).schema, "price_date")


def merge_bars(staged: DataFrame, table: str) -> None:
    """Add the rows of ``staged`` that ``table`` lacks, writing only the trading days they touch."""
    spark = staged.sparkSession
    checkpoint_root(spark)
    fresh = staged.distinct().checkpoint()
    held = read_days(spark, table, staged.schema, "price_date", days_of(fresh, "price_date"))
    added = fresh.subtract(held).checkpoint()
    touched = days_of(added, "price_date")
    if touched:
        merge_days(read_days(spark, table, staged.schema, "price_date", touched).union(added), table, "price_date", touched)


def start_bar_ingest(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge the staged stream into the table, with its progress in ``checkpoint``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _batch_id: merge_bars(batch, table))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
