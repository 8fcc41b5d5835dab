"""Price alerts during the trading day, from the stream of quote snapshots.

A message is alarming if its price is unusually far from the stock's previous
close, measured by the stock's latest thirty daily returns.  The stream keeps only
the alarming messages, one copy of each, in folders by trading day.  Alerts are read
from that table, so late messages correct them and replayed ones change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sectorscope.functions.columns import trailing, usable_close
from sectorscope.operators.bars import CLEAN_BARS_SQL
from sectorscope.operators.features import by_symbol, daily_returns
from sectorscope.operators.quality import ANOMALY_LOOKBACK, ANOMALY_Z
from sectorscope.sources.day_runs import days_of, merge_days, read_days
from sectorscope.sources.schemas import QUOTE_UPDATES
from sectorscope.sources.tables import checkpoint_root

ALARMING = "update_id bigint, symbol string, event_time timestamp, last_price double, move double, z_score double, trade_date date"


def usual_moves(bars: DataFrame, lookback: int = ANOMALY_LOOKBACK) -> DataFrame:
    """After each bar: its close, and the mean and deviation of the latest ``lookback`` returns where all exist."""
    w, r = trailing(by_symbol(), lookback), F.col("daily_return")
    full = F.count(r).over(w) == lookback
    return daily_returns(bars).select(
        "symbol", "price_date", F.struct("close_price", F.when(full, F.avg(r).over(w)).alias("mean"), F.when(full, F.stddev_samp(r).over(w)).alias("deviation")).alias("usual")
    )


def alarming_messages(messages: DataFrame, usual: DataFrame, z_limit: float = ANOMALY_Z) -> DataFrame:
    """The priced messages that are more than ``z_limit`` deviations from the usual move since the previous close."""
    priced = messages.where(usable_close("last_price", bounded=False))
    asked = priced.select("symbol", F.col("trade_date").alias("price_date")).distinct()
    # Bars and asked days on one time line per symbol; a day's own bar must not count.
    line = usual.unionByName(asked, allowMissingColumns=True).groupBy("symbol", "price_date").agg(F.max("usual").alias("usual"))
    before = by_symbol().rowsBetween(Window.unboundedPreceding, -1)
    previous = line.select("symbol", F.col("price_date").alias("trade_date"), F.last("usual", ignorenulls=True).over(before).alias("usual"))
    move = F.col("last_price") / F.col("usual.close_price") - 1
    z_score = F.when(F.col("usual.deviation") > 0, (move - F.col("usual.mean")) / F.col("usual.deviation"))
    found = priced.join(previous, ["symbol", "trade_date"]).withColumns({"move": move, "z_score": z_score})
    return found.where(F.abs("z_score") > z_limit).select("update_id", "symbol", "event_time", "last_price", "move", "z_score", "trade_date")


def merge_alarms(messages: DataFrame, usual: DataFrame, table: str) -> None:
    """Add the alarming ones of ``messages`` to ``table``; those it holds already stay as they are."""
    spark = messages.sparkSession
    checkpoint_root(spark)
    fresh = alarming_messages(messages, usual).checkpoint()
    touched = days_of(fresh, "trade_date")
    if touched:
        held = read_days(spark, table, fresh.schema, "trade_date", touched)
        merge_days(held.union(fresh).dropDuplicates(["update_id"]), table, "trade_date", touched)


def start_alarm_stream(
    spark: SparkSession, source: str, usual: DataFrame, table: str, checkpoint: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Stream the quote messages of ``source`` into the table of alarming ones."""
    reader = spark.readStream.schema(QUOTE_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _batch_id: merge_alarms(batch, usual, table)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def price_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One alert per symbol and trading day: its first alarming message, and how many there were."""
    alarming = read_days(spark, table, spark.createDataFrame([], ALARMING).schema, "trade_date")
    first = F.min(F.struct("event_time", "update_id", "last_price", "move", "z_score")).alias("first")
    return alarming.groupBy("symbol", "trade_date").agg(first, F.count("*").alias("n_messages")).select(
        "symbol", "trade_date", *[f"first.{c}" for c in ("event_time", "last_price", "move", "z_score")], "n_messages"
    )


# Reference statement in DuckDB SQL.
LIVE_PRICE_ALERTS_SQL = (
    "WITH q AS (SELECT DISTINCT ON (update_id) * FROM quote_updates WHERE last_price > 0 AND NOT isnan(last_price)), "
    "c AS (SELECT symbol, price_date, close_price, close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY price_date) - 1 AS r "
    "FROM (" + CLEAN_BARS_SQL + ")), "
    "b AS (SELECT symbol, price_date, close_price, count(r) OVER w AS n, avg(r) OVER w AS mu, stddev_samp(r) OVER w AS sd FROM c "
    "WINDOW w AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)), "
    "a AS (SELECT q.*, q.last_price / b.close_price - 1 AS move, (q.last_price / b.close_price - 1 - mu) / sd AS z_score "
    "FROM q ASOF JOIN b ON q.symbol = b.symbol AND q.trade_date > b.price_date WHERE n = 30 AND sd > 0) "
    "SELECT symbol, trade_date, arg_min(event_time, (event_time, update_id)) AS event_time, arg_min(last_price, (event_time, update_id)) AS last_price, "
    "arg_min(move, (event_time, update_id)) AS move, arg_min(z_score, (event_time, update_id)) AS z_score, count(*) AS n_messages "
    "FROM a WHERE abs(z_score) > 3 GROUP BY ALL"
)
