"""Raw daily bars: typing, staging, feed merging and the clean one-bar-per-day panel.

Bars arrive from two vendor feeds with repeats, revisions, late landings and
dirty values.  Every later computation works on *clean bars*: one row per
(symbol, day), chosen by feed priority, then the latest landing, then the
highest close.

Scale notes
-----------
* The day is stored as text.  Valid ``yyyy-MM-dd`` texts sort like days, so
  a window on days is also sent to the Parquet scan as a string range
  (row-group skipping) before the exact parsed-day filter.
* The one-bar-per-day choice is an aggregation, not a window: Spark combines
  repeats map-side before the shuffle, so a symbol or a group of copies that
  holds a large share of the rows never lands whole in one task.  After it
  each symbol has at most one row per calendar day, which bounds every
  per-symbol window that follows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.columns import (
    LOOKBACK_DAYS,
    PRIMARY_FEED,
    as_date,
    day_text_between,
    in_window,
    nan_to_null,
    parse_day,
    to_price,
    usable_bar,
)

PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "adjusted_close"]

STAGING_CUTOFF = "2020-01-01"

RAW_COLUMNS = [
    "symbol",
    "date",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "adjusted_close",
    "created_at",
    "source",
]


def window_bounds(as_of, lookback_days: int = LOOKBACK_DAYS) -> tuple[str, str]:
    """First and end (exclusive) day texts of the analysis period ending before ``as_of``."""
    end = dt.date.fromisoformat(str(as_of))
    return (end - dt.timedelta(days=lookback_days)).isoformat(), end.isoformat()


def with_day(raw: DataFrame) -> DataFrame:
    """Add ``price_date``, the strictly parsed day text (NULL when invalid)."""
    return raw.withColumn("price_date", parse_day("date"))


def cast_raw_prices(raw: DataFrame) -> DataFrame:
    """Type every raw bar; a malformed value becomes NULL instead of failing the query."""
    return raw.select(
        "symbol",
        parse_day("date").alias("price_date"),
        *[to_price(c).alias(c) for c in ["open_price", "high_price", "low_price", "close_price"]],
        "volume",
        to_price("adjusted_close").alias("adjusted_close"),
        F.col("created_at").alias("ingestion_timestamp"),
        "source",
    )


def staging_filter(cutoff: str = STAGING_CUTOFF) -> Column:
    """Raw-value filter of the staging view: positive close and volume, valid day from ``cutoff``."""
    return (
        usable_bar(bounded=False)
        & day_text_between("date", cutoff, None)
        & (parse_day("date") >= as_date(cutoff))
    )


def stg_stock_prices(raw: DataFrame, cutoff: str = STAGING_CUTOFF) -> DataFrame:
    """Staging view: filter on raw values first, then type.  Nothing is deduplicated."""
    return cast_raw_prices(raw.where(staging_filter(cutoff)))


def usable_bars(raw: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Raw rows with a valid day and a usable close and volume, optionally limited to ``start <= day < end``."""
    rows = raw
    if start is not None or end is not None:
        rows = rows.where(day_text_between("date", start, end))
    rows = with_day(rows).where(F.col("price_date").isNotNull() & usable_bar())
    if start is not None:
        rows = rows.where(F.col("price_date") >= as_date(start))
    if end is not None:
        rows = rows.where(F.col("price_date") < as_date(end))
    return rows


def _pick_key() -> list:
    return [
        (F.col("source") == PRIMARY_FEED).alias("rank_primary"),
        F.col("created_at").alias("rank_landed"),
        F.col("close_price").alias("rank_close"),
    ]


def pick_bar(rows: DataFrame, keys: list[str], count_as: str | None = None) -> DataFrame:
    """Keep one row per ``keys``: primary feed first, then latest landing, then highest close.

    The choice is ``max`` over a struct led by the ranking fields, an
    aggregation Spark combines map-side before shuffling.
    """
    carry = [c for c in rows.columns if c not in keys]
    ranked = F.struct(*_pick_key(), *[F.col(c).alias(c) for c in carry])
    aggs = [F.max(ranked).alias("best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = rows.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, *[F.col(f"best.{c}").alias(c) for c in carry], *extra)


BAR_VALUES = ["open_price", "high_price", "low_price", "close_price", "volume", "adjusted_close", "created_at", "source"]


def clean_bars(
    raw: DataFrame,
    start: str | None = None,
    end: str | None = None,
    values: list[str] | None = None,
) -> DataFrame:
    """One usable bar per (symbol, price_date).

    ``values`` names the raw columns to carry (default: the close only), so
    the scan reads no column the caller does not use.
    """
    values = values if values is not None else ["close_price"]
    needed = {"symbol", "date", "close_price", "volume", "created_at", "source", *values}
    rows = usable_bars(raw.select(*[c for c in raw.columns if c in needed]), start, end)
    rows = rows.select("symbol", "price_date", *values, *[c for c in ["created_at", "source"] if c not in values])
    picked = pick_bar(rows, ["symbol", "price_date"])
    return picked.select("symbol", "price_date", *values)


def multi_source_merge(raw: DataFrame) -> DataFrame:
    """Merge both feeds into one bar per symbol and day, counting the candidates."""
    rows = usable_bars(raw).select(
        "symbol",
        "price_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "source",
        "created_at",
    )
    return pick_bar(rows, ["symbol", "price_date"], count_as="n_candidates")


def price_history_scan(raw: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """Raw rows of universe symbols inside the analysis period, as stored, with the parsed day.

    No value filter and no deduplication; rows with an invalid day are left out.
    """
    start, end = window_bounds(as_of)
    rows = with_day(raw.where(day_text_between("date", start, end)))
    rows = rows.where(in_window("price_date", as_date(as_of)))
    rows = rows.join(universe.select("symbol"), "symbol", "left_semi")
    return rows.select(
        "symbol",
        "price_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "adjusted_close",
        "created_at",
        "source",
    )


def staged_bars(raw: DataFrame, cutoff: str = STAGING_CUTOFF) -> DataFrame:
    """Staged, typed bars with one row per (symbol, price_date)."""
    return pick_staged(stg_stock_prices(raw, cutoff))


def pick_staged(staged: DataFrame) -> DataFrame:
    """One row per (symbol, price_date) of the staging view.

    A close that does not fit decimal(10,2) drops the row.  The choice among a
    day's rows follows the clean-bar rule on the rounded close.
    """
    staged = staged.where(F.col("close_price").isNotNull()).withColumnRenamed("ingestion_timestamp", "created_at")
    return pick_bar(staged, ["symbol", "price_date"]).withColumnRenamed(
        "created_at", "ingestion_timestamp"
    )


def feed_disagreement(raw: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Symbol-days where the two feeds' closes differ by more than ``threshold`` (relative).

    Within each feed the latest landing, then the highest close, is the
    feed's bar.  Both picks happen in one aggregation per (symbol, day).
    """
    rows = usable_bars(raw)
    pick = F.struct("created_at", "close_price")
    a = F.max(F.when(F.col("source") == "feed_a", pick)).alias("a")
    b = F.max(F.when(F.col("source") == "feed_b", pick)).alias("b")
    pairs = rows.groupBy("symbol", "price_date").agg(a, b).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    close_a, close_b = F.col("close_a"), F.col("close_b")
    return (
        pairs.select(
            "symbol",
            "price_date",
            F.col("a.close_price").alias("close_a"),
            F.col("b.close_price").alias("close_b"),
        )
        .withColumn("rel_diff", F.abs(close_b - close_a) / close_a)
        .where(F.col("rel_diff") > F.lit(threshold))
    )


def landing_bars(raw: DataFrame) -> DataFrame:
    """Staged double-valued bars for the incremental table, NaN prices as NULL."""
    rows = raw.where(staging_filter()).withColumn("price_date", parse_day("date"))
    return rows.select(
        "symbol",
        "price_date",
        "source",
        *[nan_to_null(c).alias(c) for c in ["open_price", "high_price", "low_price"]],
        "close_price",
        "volume",
        nan_to_null("adjusted_close").alias("adjusted_close"),
        "created_at",
    )



# Reference statements of the bar rules in DuckDB SQL, over a ``stock_prices`` view.
# The tests run them next to the Spark jobs and compare the results.

# Raw rows with a strictly valid yyyy-MM-dd day, the day parsed.
DAY_ROWS_SQL = """
SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS price_date
FROM stock_prices
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
"""

# Usable rows: valid day, positive finite close below 1e8, positive volume.
USABLE_ROWS_SQL = (
    "SELECT * FROM (" + DAY_ROWS_SQL + ") d "
    "WHERE close_price > 0 AND close_price < 1e8 AND NOT isnan(close_price) AND volume > 0"
)

# Rows equal in feed, landing and close are told apart by their remaining values,
# larger first and NULL last, the order Spark's struct maximum uses.
TIE_ORDER_SQL = (
    "open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST, "
    "volume DESC NULLS LAST, adjusted_close DESC NULLS LAST"
)

# One usable bar per (symbol, day): primary feed, latest landing, highest close.
CLEAN_BARS_SQL = (
    "SELECT * EXCLUDE (pick) FROM (SELECT *, row_number() OVER ("
    "PARTITION BY symbol, price_date "
    "ORDER BY (source = 'feed_a') DESC, created_at DESC, close_price DESC, " + TIE_ORDER_SQL + ") AS pick "
    "FROM (" + USABLE_ROWS_SQL + ") u) WHERE pick = 1"
)

CAST_RAW_PRICES_SQL = """
SELECT symbol,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS price_date,
       TRY_CAST(CAST(CASE WHEN NOT isnan(open_price) THEN open_price END AS VARCHAR) AS DECIMAL(10,2)) AS open_price,
       TRY_CAST(CAST(CASE WHEN NOT isnan(high_price) THEN high_price END AS VARCHAR) AS DECIMAL(10,2)) AS high_price,
       TRY_CAST(CAST(CASE WHEN NOT isnan(low_price) THEN low_price END AS VARCHAR) AS DECIMAL(10,2)) AS low_price,
       TRY_CAST(CAST(CASE WHEN NOT isnan(close_price) THEN close_price END AS VARCHAR) AS DECIMAL(10,2)) AS close_price,
       volume,
       TRY_CAST(CAST(CASE WHEN NOT isnan(adjusted_close) THEN adjusted_close END AS VARCHAR) AS DECIMAL(10,2)) AS adjusted_close,
       created_at AS ingestion_timestamp,
       source
FROM stock_prices
"""

STG_STOCK_PRICES_SQL = (
    "SELECT * FROM (" + CAST_RAW_PRICES_SQL.replace("FROM stock_prices",
    "FROM stock_prices WHERE close_price > 0 AND NOT isnan(close_price) AND volume > 0 "
    "AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(date, '%Y-%m-%d') >= DATE '2020-01-01'") + ")"
)

MULTI_SOURCE_MERGE_SQL = (
    "SELECT symbol, price_date, open_price, high_price, low_price, close_price, volume, source, created_at, "
    "n_candidates FROM (SELECT *, count(*) OVER (PARTITION BY symbol, price_date) AS n_candidates, "
    "row_number() OVER (PARTITION BY symbol, price_date "
    "ORDER BY (source = 'feed_a') DESC, created_at DESC, close_price DESC, " + TIE_ORDER_SQL + ") AS pick "
    "FROM (" + USABLE_ROWS_SQL + ") u) WHERE pick = 1"
)

# The streamed staging table: staged rows with repeated deliveries counted once.
STREAM_STAGED_BARS_SQL = "SELECT DISTINCT * FROM (" + STG_STOCK_PRICES_SQL + ")"

PRICE_HISTORY_SCAN_SQL = (
    "SELECT symbol, price_date, open_price, high_price, low_price, close_price, volume, adjusted_close, "
    "created_at, source FROM (" + DAY_ROWS_SQL + ") d "
    "WHERE price_date >= DATE '2025-01-01' - INTERVAL 365 DAY AND price_date < DATE '2025-01-01' "
    "AND symbol IN (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) FROM sector_map)"
)

FEED_DISAGREEMENT_SQL = (
    "WITH per_feed AS (SELECT symbol, price_date, source, arg_max(close_price, (created_at, close_price)) AS close "
    "FROM (" + USABLE_ROWS_SQL + ") u GROUP BY ALL), "
    "pairs AS (SELECT a.symbol, a.price_date, a.close AS close_a, b.close AS close_b "
    "FROM per_feed a JOIN per_feed b USING (symbol, price_date) "
    "WHERE a.source = 'feed_a' AND b.source = 'feed_b') "
    "SELECT *, abs(close_b - close_a) / close_a AS rel_diff FROM pairs WHERE abs(close_b - close_a) / close_a > 0.001"
)
