"""Per-symbol daily features over the analysis period.

All five features share one window specification (partition by symbol,
order by day), so Spark plans a single exchange and a single sort for them.
Per-symbol partitions hold at most one clean bar per calendar day, so their
size is bounded by the period length whatever the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import (
    SQRT_TRADING_DAYS,
    as_date,
    full_frame,
    in_window,
    masked_running_compound,
)
from sectorscope.operators.bars import CLEAN_BARS_SQL, clean_bars, window_bounds

def by_symbol():
    """Each symbol's rows in day order."""
    return Window.partitionBy("symbol").orderBy("price_date")


def daily_returns(bars: DataFrame, w=None) -> DataFrame:
    """``daily_return = close / previous close - 1``; NULL on each symbol's first bar."""
    w = w if w is not None else by_symbol()
    prev = F.lag("close_price").over(w)
    return bars.withColumn("daily_return", F.try_divide(F.col("close_price"), prev) - F.lit(1.0))


def with_features(bars: DataFrame, w=None) -> DataFrame:
    """Add return, compounded cumulative return, 30-row volatility and 20/50-row averages."""
    w = w if w is not None else by_symbol()
    out = daily_returns(bars, w)
    return out.select(
        *bars.columns,
        "daily_return",
        masked_running_compound("daily_return", w).alias("cumulative_return"),
        (full_frame(F.stddev_samp, "daily_return", w, 30) * F.lit(SQRT_TRADING_DAYS)).alias(
            "volatility_30d"
        ),
        full_frame(F.avg, "close_price", w, 20).alias("ma_20"),
        full_frame(F.avg, "close_price", w, 50).alias("ma_50"),
    )


def period_bars(raw: DataFrame, universe: DataFrame | None, as_of, values: list[str] | None = None) -> DataFrame:
    """Clean bars inside the analysis period, optionally of universe symbols only.

    The period filter comes before any lag, so each symbol's first return in
    the period is NULL.
    """
    start, end = window_bounds(as_of)
    bars = clean_bars(raw, start, end, values).where(in_window("price_date", as_date(as_of)))
    if universe is not None:
        bars = bars.join(universe.select("symbol"), "symbol", "left_semi")
    return bars


def symbol_features(raw: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """Daily features of universe symbols over the period ending before ``as_of``."""
    bars = period_bars(raw, universe, as_of)
    feats = with_features(bars)
    return feats.select(
        "symbol",
        "price_date",
        "close_price",
        "daily_return",
        "cumulative_return",
        "volatility_30d",
        "ma_20",
        "ma_50",
    )


def enriched_bars(raw: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """The kept bars' raw columns with the five features, symbol last (the export layout)."""
    values = ["open_price", "high_price", "low_price", "close_price", "volume", "adjusted_close"]
    feats = with_features(period_bars(raw, universe, as_of, values))
    return feats.select(
        "price_date",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "adjusted_close",
        "daily_return",
        "cumulative_return",
        "volatility_30d",
        "ma_20",
        "ma_50",
        "symbol",
    )


def period_returns_all_symbols(raw: DataFrame, as_of) -> DataFrame:
    """Daily returns of every symbol's clean bars in the period (no universe restriction)."""
    return daily_returns(period_bars(raw, None, as_of)).select(
        "symbol", "price_date", "close_price", "daily_return"
    )


# Reference statements in DuckDB SQL over ``stock_prices`` and ``sector_map`` views,
# for the default ``as_of`` of 2025-01-01.  The tests compare the jobs with them.
UNIVERSE_SYMBOLS_SQL = "SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM sector_map"

PERIOD_SQL = "price_date >= DATE '2025-01-01' - INTERVAL 365 DAY AND price_date < DATE '2025-01-01'"

_FEATURES_BODY_SQL = (
    "r AS (SELECT *, close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY price_date) - 1 "
    "AS daily_return FROM bars) "
    "SELECT symbol, price_date, close_price, daily_return, "
    "CASE WHEN daily_return IS NOT NULL THEN product(1 + daily_return) OVER (PARTITION BY symbol "
    "ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 END AS cumulative_return, "
    "CASE WHEN count(daily_return) OVER w30 = 30 THEN stddev_samp(daily_return) OVER w30 * sqrt(252) END "
    "AS volatility_30d, "
    "CASE WHEN count(close_price) OVER w20 = 20 THEN avg(close_price) OVER w20 END AS ma_20, "
    "CASE WHEN count(close_price) OVER w50 = 50 THEN avg(close_price) OVER w50 END AS ma_50 "
    "FROM r WINDOW "
    "w30 AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW), "
    "w20 AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), "
    "w50 AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"
)

# Daily features of universe symbols over the year before 2025-01-01.
SYMBOL_FEATURES_SQL = (
    "WITH clean AS (" + CLEAN_BARS_SQL + "), "
    "bars AS (SELECT symbol, price_date, close_price FROM clean WHERE " + PERIOD_SQL + " "
    "AND symbol IN (" + UNIVERSE_SYMBOLS_SQL + ")), " + _FEATURES_BODY_SQL
)

# Daily returns of every symbol (no universe restriction) over the same year.
ALL_SYMBOL_RETURNS_SQL = (
    "WITH clean AS (" + CLEAN_BARS_SQL + ") "
    "SELECT symbol, price_date, close_price, close_price / lag(close_price) OVER "
    "(PARTITION BY symbol ORDER BY price_date) - 1 AS daily_return FROM clean WHERE " + PERIOD_SQL
)
