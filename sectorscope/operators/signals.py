"""Trend signals of the sector series: index level, momentum, rotation, drawdown and month-end trades.

All windows here partition sector-day rows by sector, so each partition holds
one sector's days — a size set by the period length, not by the number of
symbols.  Monthly ranks partition by month and hold one row per sector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import compound, full_frame, running
from sectorscope.operators.sectors import SECTOR_DAILY_SERIES_SQL


def _by_sector():
    return Window.partitionBy("sector_name").orderBy("price_date")


def with_level(series: DataFrame) -> DataFrame:
    """Add ``level``: 100 times the running product of (1 + return), a NULL return counting as 0."""
    growth = F.lit(1.0) + F.coalesce(F.col("sector_return"), F.lit(0.0))
    return series.withColumn("level", F.lit(100.0) * F.product(growth).over(running(_by_sector())))


def sector_index(series: DataFrame) -> DataFrame:
    return with_level(series).select("sector_name", "price_date", "level")


def with_drawdown(series: DataFrame) -> DataFrame:
    """Add level, drawdown from the running peak, and the worst drawdown so far."""
    w = running(_by_sector())
    lv = with_level(series)
    dd = lv.withColumn("drawdown", F.col("level") / F.max("level").over(w) - F.lit(1.0))
    return dd.withColumn("max_drawdown", F.min("drawdown").over(w))


def drawdown(series: DataFrame) -> DataFrame:
    return with_drawdown(series).select("sector_name", "price_date", "level", "drawdown", "max_drawdown")


def sector_momentum(series: DataFrame) -> DataFrame:
    """20-row over 50-row mean level minus one, with 'up' and 'down' crossover days."""
    w = _by_sector()
    lv = with_level(series)
    m = lv.select(
        "sector_name",
        "price_date",
        full_frame(F.avg, "level", w, 20).alias("ma_20"),
        full_frame(F.avg, "level", w, 50).alias("ma_50"),
    ).withColumn("momentum", F.try_divide(F.col("ma_20"), F.col("ma_50")) - F.lit(1.0))
    prev = F.lag("momentum").over(w)
    now = F.col("momentum")
    cross = F.when(prev.isNotNull() & (prev <= 0) & (now > 0), "up").when(
        prev.isNotNull() & (prev >= 0) & (now < 0), "down"
    )
    return m.withColumn("crossover", cross)


def sector_rotation(series: DataFrame) -> DataFrame:
    """Monthly return rank per sector, its change from the previous calendar month and an in/out signal."""
    monthly = (
        series.where(F.col("sector_return").isNotNull())
        .groupBy("sector_name", "sector_order", F.trunc("price_date", "month").alias("month_start"))
        .agg(compound("sector_return").alias("month_return"))
    )
    by_month = Window.partitionBy("month_start").orderBy(F.desc("month_return"), "sector_order", "sector_name")
    ranked = monthly.withColumn("rank_no", F.row_number().over(by_month).cast("int"))
    w = Window.partitionBy("sector_name").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_rank = F.lag("rank_no").over(w)
    change = F.when(prev_month == F.add_months(F.col("month_start"), -1), prev_rank - F.col("rank_no"))
    out = ranked.withColumn("rank_change", change.cast("int"))
    signal = F.when(F.col("rank_change") > 0, "in").when(F.col("rank_change") < 0, "out").otherwise("hold")
    return out.select("sector_name", "month_start", "month_return", "rank_no", "rank_change", signal.alias("signal"))


def trading_signals(rotation: DataFrame, momentum: DataFrame) -> DataFrame:
    """Month-end signal: buy on positive momentum rotating in, sell on negative momentum rotating out."""
    month_end = momentum.groupBy("sector_name", F.trunc("price_date", "month").alias("month_start")).agg(
        F.max_by("momentum", "price_date").alias("momentum")
    )
    joined = rotation.select("sector_name", "month_start", F.col("signal").alias("rotation")).join(
        month_end, ["sector_name", "month_start"], "left"
    )
    m, rot = F.col("momentum"), F.col("rotation")
    signal = F.when((m > 0) & (rot == "in"), "buy").when((m < 0) & (rot == "out"), "sell").otherwise("hold")
    return joined.select("sector_name", "month_start", "momentum", "rotation", signal.alias("signal"))


# Reference statements in DuckDB SQL (as_of 2025-01-01).

SECTOR_INDEX_SQL = (
    "SELECT sector_name, price_date, sector_return, 100 * product(1 + coalesce(sector_return, 0)) OVER ("
    "PARTITION BY sector_name ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS level "
    "FROM (" + SECTOR_DAILY_SERIES_SQL + ")"
)

DRAWDOWN_SQL = (
    "WITH d AS (" + SECTOR_INDEX_SQL + "), dd AS (SELECT sector_name, price_date, level, level / max(level) OVER w - 1 "
    "AS drawdown FROM d WINDOW w AS (PARTITION BY sector_name ORDER BY price_date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
    "SELECT *, min(drawdown) OVER (PARTITION BY sector_name ORDER BY price_date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_drawdown FROM dd"
)

SECTOR_MOMENTUM_SQL = (
    "WITH d AS (" + SECTOR_INDEX_SQL + "), m AS (SELECT sector_name, price_date, "
    "CASE WHEN count(level) OVER w20 = 20 THEN avg(level) OVER w20 END AS ma_20, "
    "CASE WHEN count(level) OVER w50 = 50 THEN avg(level) OVER w50 END AS ma_50 FROM d "
    "WINDOW w20 AS (PARTITION BY sector_name ORDER BY price_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), "
    "w50 AS (PARTITION BY sector_name ORDER BY price_date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)), "
    "mm AS (SELECT *, ma_20 / NULLIF(ma_50, 0) - 1 AS momentum FROM m), "
    "pm AS (SELECT *, lag(momentum) OVER (PARTITION BY sector_name ORDER BY price_date) AS prev FROM mm) "
    "SELECT sector_name, price_date, ma_20, ma_50, momentum, "
    "CASE WHEN prev IS NOT NULL AND prev <= 0 AND momentum > 0 THEN 'up' "
    "WHEN prev IS NOT NULL AND prev >= 0 AND momentum < 0 THEN 'down' END AS crossover FROM pm"
)

SECTOR_ROTATION_SQL = (
    "WITH s AS (" + SECTOR_DAILY_SERIES_SQL + "), "
    "mo AS (SELECT sector_name, sector_order, CAST(date_trunc('month', price_date) AS DATE) AS month_start, "
    "product(1 + sector_return) - 1 AS month_return FROM s WHERE sector_return IS NOT NULL GROUP BY ALL), "
    "rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY month_return DESC, sector_order, "
    "sector_name) AS INTEGER) AS rank_no FROM mo), "
    "ch AS (SELECT a.*, CAST(b.rank_no - a.rank_no AS INTEGER) AS rank_change FROM rk a LEFT JOIN rk b "
    "ON a.sector_name = b.sector_name AND b.month_start = a.month_start - INTERVAL 1 MONTH) "
    "SELECT sector_name, month_start, month_return, rank_no, rank_change, "
    "CASE WHEN rank_change > 0 THEN 'in' WHEN rank_change < 0 THEN 'out' ELSE 'hold' END AS signal FROM ch"
)

MART_TRADING_SIGNALS_SQL = (
    "WITH r AS (" + SECTOR_ROTATION_SQL + "), m AS (" + SECTOR_MOMENTUM_SQL + "), "
    "me AS (SELECT sector_name, CAST(date_trunc('month', price_date) AS DATE) AS month_start, "
    "arg_max_null(momentum, price_date) AS momentum FROM m GROUP BY ALL) "
    "SELECT r.sector_name, r.month_start, me.momentum, r.signal AS rotation, "
    "CASE WHEN me.momentum > 0 AND r.signal = 'in' THEN 'buy' "
    "WHEN me.momentum < 0 AND r.signal = 'out' THEN 'sell' ELSE 'hold' END AS signal "
    "FROM r LEFT JOIN me USING (sector_name, month_start)"
)
