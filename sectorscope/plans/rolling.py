"""One-year sector metrics recomputed at every month end of the price history.

Running the one-year study once per month would read and window every bar
about twelve times.  Instead the member returns are computed once over the
whole history.  A window ending before ``as_of`` differs from the whole history
in one way only: a symbol's first bar inside the window has no return, because
its previous close lies outside.  So each return carries the last ``as_of``
whose window still holds its previous close, and the returns are summed per
(sector, day, last ``as_of``).  The rows that are spread over the windows are
sectors x days and the few gaps in trading, whatever the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.columns import LOOKBACK_DAYS
from sectorscope.operators.bars import CLEAN_BARS_SQL, clean_bars, usable_bars
from sectorscope.operators.features import by_symbol
from sectorscope.operators.sectors import metric_columns
from sectorscope.operators.universe import SECTOR_UNIVERSE_SQL


def _month_starts_after(day, until):
    """Month starts strictly after ``day`` and on or before ``until`` (an array column)."""
    first = F.add_months(F.trunc(day, "month"), 1)
    return F.when(first <= until, F.sequence(first, until, F.expr("INTERVAL 1 MONTH")))


def month_end_as_ofs(raw: DataFrame) -> DataFrame:
    """as_of = first day of the month after M, for every month M from the first to the last with a clean bar.

    Clean bars cover exactly the days of the usable rows (the choice among a
    day's rows keeps the day), so the span is a plain aggregate over the scan
    with no shuffle of rows.
    """
    span = usable_bars(raw).agg(
        F.trunc(F.min("price_date"), "month").alias("m0"), F.trunc(F.max("price_date"), "month").alias("m1")
    )
    return span.select(
        F.explode(F.sequence(F.add_months("m0", 1), F.add_months("m1", 1), F.expr("INTERVAL 1 MONTH"))).alias("as_of")
    )


def member_returns(bars: DataFrame) -> DataFrame:
    """Each clean bar's return over the whole history, with the last as_of whose window still holds its previous close."""
    w = by_symbol()
    return bars.select(
        "symbol",
        "price_date",
        (F.try_divide(F.col("close_price"), F.lag("close_price").over(w)) - F.lit(1.0)).alias("r"),
        F.trunc(F.date_add(F.lag("price_date").over(w), LOOKBACK_DAYS), "month").alias("last_as_of"),
    )


def sector_day_sums(raw: DataFrame, members: DataFrame) -> DataFrame:
    """Sum ``s`` and number ``n`` of the member returns per (sector, day, last as_of); a day with any member bar keeps its row."""
    bars = clean_bars(raw).join(members.select("symbol").distinct(), "symbol", "left_semi")
    return (
        member_returns(bars).join(members.select("symbol", "sector_name"), "symbol")
        .groupBy("sector_name", "price_date", "last_as_of")
        .agg(F.sum("r").alias("s"), F.count("r").alias("n"))
    )


def window_as_ofs() -> Column:
    """The as_of values whose one-year window holds ``price_date``: month starts in (price_date, price_date + 365]."""
    return _month_starts_after(F.col("price_date"), F.date_add("price_date", LOOKBACK_DAYS))


def window_daily_returns(sums: DataFrame, as_ofs: DataFrame) -> DataFrame:
    """(as_of, sector_name, price_date, sector_return): the daily series of every window, from :func:`sector_day_sums`."""
    windows = sums.select("*", F.explode(window_as_ofs()).alias("as_of")).join(as_ofs, "as_of", "left_semi")
    inside = F.col("as_of") <= F.col("last_as_of")
    return windows.groupBy("as_of", "sector_name", "price_date").agg(
        F.try_divide(F.sum(F.when(inside, F.col("s"))), F.sum(F.when(inside, F.col("n")))).alias("sector_return")
    )


def rolling_sector_metrics(raw: DataFrame, members: DataFrame) -> DataFrame:
    """(as_of, sector_name, total_return_1y, volatility_1y, sharpe_ratio) for every month-end as_of."""
    # The month-end dates stay in the plan (a semi join, broadcast once measured)
    # rather than being fetched to the driver, so the bars are scanned once.
    daily = window_daily_returns(sector_day_sums(raw, members), month_end_as_ofs(raw))
    return daily.groupBy("as_of", "sector_name").agg(*metric_columns())


# Reference statement in DuckDB SQL: the one-year metrics computed separately for each as_of.
ROLLING_SECTOR_METRICS_SQL = (
    "WITH clean AS (" + CLEAN_BARS_SQL + "), members AS (" + SECTOR_UNIVERSE_SQL + "), "
    "span AS (SELECT date_trunc('month', min(price_date)) AS m0, date_trunc('month', max(price_date)) AS m1 FROM clean), "
    "a AS (SELECT CAST(unnest(generate_series(m0 + INTERVAL 1 MONTH, m1 + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) "
    "AS as_of FROM span), "
    "b AS (SELECT a.as_of, c.symbol, c.price_date, c.close_price FROM clean c JOIN a "
    "ON c.price_date >= a.as_of - INTERVAL 365 DAY AND c.price_date < a.as_of "
    "WHERE c.symbol IN (SELECT symbol FROM members)), "
    "r AS (SELECT *, close_price / lag(close_price) OVER (PARTITION BY as_of, symbol ORDER BY price_date) - 1 AS r FROM b), "
    "d AS (SELECT r.as_of, m.sector_name, r.price_date, avg(r.r) AS sr FROM r JOIN members m USING (symbol) GROUP BY ALL) "
    "SELECT as_of, sector_name, CASE WHEN arg_max_null(sr, price_date) IS NOT NULL THEN product(1 + sr) - 1 END "
    "AS total_return_1y, stddev_samp(sr) * sqrt(252) AS volatility_1y, "
    "avg(sr) * 252 / NULLIF(stddev_samp(sr) * sqrt(252), 0) AS sharpe_ratio FROM d GROUP BY ALL"
)
