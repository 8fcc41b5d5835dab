"""Real-time quote snapshots: the current daily bar, feed lateness and reconciliation with batch bars.

``quote_bars`` is a plain aggregation, so the same code runs on a static
table and on a stream (see :mod:`sectorscope.streaming.quotes`).  The chosen
snapshot per (symbol, trading day) is the maximum of a struct led by the
event time, which Spark combines map-side: a hot symbol (the benchmark fund
sends a large share of all messages) is pre-aggregated on every task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.columns import whole_seconds_between
from sectorscope.operators.bars import MULTI_SOURCE_MERGE_SQL

# A snapshot counts as late when it arrives more than an hour after its event time.
LATE_AFTER_SECONDS = 3600
# The closing snapshot is stamped 21:00:00 UTC.
CLOSE_SECOND_OF_DAY = 21 * 3600
MATCH_TOLERANCE = 0.005


def distinct_messages(quotes: DataFrame) -> DataFrame:
    """One row per ``update_id`` (a redelivered message repeats its whole row)."""
    return quotes.dropDuplicates(["update_id"])


def quote_bars(messages: DataFrame) -> DataFrame:
    """Current bar per (symbol, trade_date) from distinct messages: the latest event, then highest id."""
    best = F.max(
        F.struct(
            F.col("event_time").alias("t"),
            F.col("update_id").alias("id"),
            "open_price",
            "high_price",
            "low_price",
            "last_price",
            "cum_volume",
        )
    ).alias("best")
    return (
        messages.groupBy("symbol", "trade_date")
        .agg(best, F.count(F.lit(1)).alias("n_updates"))
        .select(
            "symbol",
            "trade_date",
            F.col("best.open_price").alias("open_price"),
            F.col("best.high_price").alias("high_price"),
            F.col("best.low_price").alias("low_price"),
            F.col("best.last_price").alias("close_price"),
            F.col("best.cum_volume").alias("volume"),
            F.col("best.t").alias("last_event_time"),
            "n_updates",
        )
    )


def quote_feed_lateness(quotes: DataFrame, late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per trading day: messages, late messages, largest delay, symbols, and symbols without a closing snapshot."""
    msgs = distinct_messages(quotes).select(
        "trade_date",
        "symbol",
        whole_seconds_between("event_time", "received_at").alias("delay"),
        (F.pmod(F.unix_micros("event_time"), F.lit(86_400_000_000)) >= F.lit(CLOSE_SECOND_OF_DAY * 1_000_000)).alias(
            "closing"
        ),
    )
    per_symbol = msgs.groupBy("trade_date", "symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("delay") > late_after).alias("n_late"),
        F.max("delay").alias("max_delay"),
        F.bool_or("closing").alias("has_close"),
    )
    return per_symbol.groupBy("trade_date").agg(
        F.sum("n").cast("bigint").alias("n_messages"),
        F.sum("n_late").cast("bigint").alias("n_late"),
        F.max("max_delay").alias("max_delay_seconds"),
        F.count(F.lit(1)).alias("n_symbols"),
        F.count_if(~F.col("has_close")).alias("n_without_close"),
    )


def stream_batch_reconciliation(stream_bars: DataFrame, merged: DataFrame, tolerance: float = MATCH_TOLERANCE) -> DataFrame:
    """Full outer match of quote-built bars and merged batch bars on (symbol, day), with a status."""
    s = stream_bars.select("symbol", F.col("trade_date").alias("price_date"), F.col("close_price").alias("stream_close"), F.lit(True).alias("in_stream"))
    b = merged.select("symbol", "price_date", F.col("close_price").alias("batch_close"), F.lit(True).alias("in_batch"))
    j = s.join(b, ["symbol", "price_date"], "full_outer")
    diff = F.abs(F.col("stream_close") - F.col("batch_close"))
    status = (
        F.when(F.col("in_batch").isNull(), "stream_only")
        .when(F.col("in_stream").isNull(), "batch_only")
        .when(diff <= F.lit(tolerance), "match")
        .otherwise("mismatch")
    )
    return j.select("symbol", "price_date", "stream_close", "batch_close", diff.alias("abs_diff"), status.alias("status"))


# Reference statements in DuckDB SQL.

QUOTE_BARS_SQL = (
    "WITH m AS (SELECT DISTINCT ON (update_id) * FROM quote_updates) "
    "SELECT symbol, trade_date, arg_max_null(open_price, (event_time, update_id)) AS open_price, "
    "arg_max_null(high_price, (event_time, update_id)) AS high_price, arg_max_null(low_price, (event_time, update_id)) AS low_price, "
    "arg_max_null(last_price, (event_time, update_id)) AS close_price, "
    "arg_max_null(cum_volume, (event_time, update_id)) AS volume, max(event_time) AS last_event_time, "
    "count(*) AS n_updates FROM m GROUP BY ALL"
)

QUOTE_FEED_LATENESS_SQL = (
    "WITH m AS (SELECT DISTINCT ON (update_id) *, CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1e6) "
    "AS BIGINT) AS delay, (epoch_us(event_time) % 86400000000) >= 75600000000 AS closing FROM quote_updates), "
    "s AS (SELECT trade_date, symbol, bool_or(closing) AS has_close FROM m GROUP BY ALL) "
    "SELECT trade_date, count(*) AS n_messages, count(*) FILTER (WHERE delay > 3600) AS n_late, "
    "max(delay) AS max_delay_seconds, count(DISTINCT symbol) AS n_symbols, "
    "(SELECT count(*) FROM s WHERE s.trade_date = m.trade_date AND NOT has_close) AS n_without_close "
    "FROM m GROUP BY trade_date"
)

STREAM_BATCH_RECONCILIATION_SQL = (
    "WITH q AS (" + QUOTE_BARS_SQL + "), b AS (" + MULTI_SOURCE_MERGE_SQL + ") "
    "SELECT coalesce(q.symbol, b.symbol) AS symbol, coalesce(q.trade_date, b.price_date) AS price_date, "
    "q.close_price AS stream_close, b.close_price AS batch_close, abs(q.close_price - b.close_price) AS abs_diff, "
    "CASE WHEN b.symbol IS NULL THEN 'stream_only' WHEN q.symbol IS NULL THEN 'batch_only' "
    "WHEN abs(q.close_price - b.close_price) <= 0.005 THEN 'match' ELSE 'mismatch' END AS status "
    "FROM q FULL OUTER JOIN b ON q.symbol = b.symbol AND q.trade_date = b.price_date"
)
