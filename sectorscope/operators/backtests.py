"""Checks of the risk figures, signals and index levels against what happened.

All inputs are sector-day rows, so every window here holds one sector's days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import TRADING_DAYS, running
from sectorscope.operators.features import PERIOD_SQL
from sectorscope.operators.sectors import SECTOR_DAILY_SERIES_SQL, by_sector
from sectorscope.operators.signals import MART_TRADING_SIGNALS_SQL, SECTOR_INDEX_SQL, SECTOR_ROTATION_SQL


def value_at_risk_backtest(daily: DataFrame, confidence: float = 0.95, n: int = TRADING_DAYS) -> DataFrame:
    """How often each sector's loss exceeded the value at risk of the ``n`` returns before it."""
    before = by_sector().rowsBetween(-n, -1)
    r = F.col("sector_return")
    forecast = daily.where(r.isNotNull()).select(
        "sector_name",
        r,
        F.count(r).over(before).alias("n_before"),
        F.percentile(r, 1.0 - confidence).over(before).alias("low_return"),
    )
    counts = forecast.where(F.col("n_before") == n).groupBy("sector_name").agg(
        F.count("*").alias("n_days"), F.count_if(r < F.col("low_return")).alias("n_breaches")
    )
    return counts.withColumn("breach_rate", F.col("n_breaches") / F.col("n_days"))


def signal_backtest(rotation: DataFrame, signals: DataFrame) -> DataFrame:
    """Value of holding each month the sectors signalled 'buy' the month before, beside holding all sectors.

    A month without a held sector earns nothing; trading costs are left out.
    """
    bought = signals.where("signal = 'buy'").select(
        "sector_name", F.add_months("month_start", 1).alias("month_start"), F.lit(True).alias("held")
    )
    held_return = F.when(F.col("held"), F.col("month_return"))
    months = rotation.join(bought, ["sector_name", "month_start"], "left").groupBy("month_start").agg(
        F.count(held_return).alias("n_held"),
        F.coalesce(F.avg(held_return), F.lit(0.0)).alias("strategy_return"),
        F.avg("month_return").alias("benchmark_return"),
    )
    so_far = running(Window.partitionBy(F.lit(0)).orderBy("month_start"))  # one row per calendar month
    return months.select(
        "*",
        F.product(1 + F.col("strategy_return")).over(so_far).alias("strategy_value"),
        F.product(1 + F.col("benchmark_return")).over(so_far).alias("benchmark_value"),
    )


def sector_index_check(levels: DataFrame, published: DataFrame) -> DataFrame:
    """Computed sector levels beside each published index of the sector, scaled to agree on their first shared day.

    Of restated levels the latest counts.  Days without a published level, and
    indices without any shared day, keep their rows with NULLs.
    """
    indices = published.select("index_symbol", "sector_name").distinct()
    close = F.col("close_level")
    latest = (
        published.where((close > 0) & ~F.isnan(close))
        .groupBy("index_symbol", "sector_name", "price_date")
        .agg(F.max(F.struct("created_at", "close_level"))["close_level"].alias("published"))
    )
    rows = levels.join(indices, "sector_name").join(latest, ["index_symbol", "sector_name", "price_date"], "left")
    by_index = running(Window.partitionBy("index_symbol", "sector_name").orderBy("price_date"))
    scale = F.first(F.col("level") / F.col("published"), ignorenulls=True).over(by_index)
    return rows.withColumn("published_level", F.col("published") * scale).select(
        "index_symbol", "sector_name", "price_date", "level", "published_level",
        (F.col("level") / F.col("published_level")).alias("ratio"),
    )


# Reference statements in DuckDB SQL; the first two use the whole price history.

VALUE_AT_RISK_BACKTEST_SQL = (
    "WITH s AS (" + SECTOR_DAILY_SERIES_SQL.replace(PERIOD_SQL, "TRUE") + "), "
    "r AS (SELECT sector_name, sector_return, row_number() OVER (PARTITION BY sector_name ORDER BY price_date) AS k "
    "FROM s WHERE sector_return IS NOT NULL), "
    "f AS (SELECT a.sector_name, a.k, any_value(a.sector_return) AS r, quantile_cont(b.sector_return, 0.05) AS low "
    "FROM r a JOIN r b ON a.sector_name = b.sector_name AND b.k BETWEEN a.k - 252 AND a.k - 1 WHERE a.k > 252 GROUP BY ALL) "
    "SELECT sector_name, count(*) AS n_days, count(*) FILTER (r < low) AS n_breaches, "
    "count(*) FILTER (r < low) / count(*) AS breach_rate FROM f GROUP BY 1"
)

SIGNAL_BACKTEST_SQL = (
    "WITH ro AS (" + SECTOR_ROTATION_SQL.replace(PERIOD_SQL, "TRUE") + "), "
    "sg AS (" + MART_TRADING_SIGNALS_SQL.replace(PERIOD_SQL, "TRUE") + "), "
    "h AS (SELECT ro.month_start, ro.month_return, sg.signal IS NOT NULL AS held FROM ro LEFT JOIN sg ON "
    "sg.sector_name = ro.sector_name AND sg.signal = 'buy' AND ro.month_start = sg.month_start + INTERVAL 1 MONTH), "
    "m AS (SELECT month_start, count(*) FILTER (held) AS n_held, coalesce(avg(month_return) FILTER (held), 0) AS strategy_return, "
    "avg(month_return) AS benchmark_return FROM h GROUP BY 1) "
    "SELECT *, product(1 + strategy_return) OVER w AS strategy_value, product(1 + benchmark_return) OVER w AS benchmark_value "
    "FROM m WINDOW w AS (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)

SECTOR_INDEX_CHECK_SQL = (
    "WITH l AS (" + SECTOR_INDEX_SQL + "), i AS (SELECT DISTINCT index_symbol, sector_name FROM sector_indices), "
    "p AS (SELECT index_symbol, sector_name, price_date, arg_max(close_level, (created_at, close_level)) AS published "
    "FROM sector_indices WHERE close_level > 0 AND NOT isnan(close_level) GROUP BY ALL), "
    "j AS (SELECT i.index_symbol, l.sector_name, l.price_date, l.level, p.published FROM l JOIN i USING (sector_name) "
    "LEFT JOIN p ON p.index_symbol = i.index_symbol AND p.sector_name = l.sector_name AND p.price_date = l.price_date), "
    "c AS (SELECT index_symbol, sector_name, arg_min(level / published, price_date) AS scale FROM j "
    "WHERE published IS NOT NULL GROUP BY ALL) "
    "SELECT j.index_symbol, j.sector_name, price_date, level, published * scale AS published_level, "
    "level / (published * scale) AS ratio FROM j LEFT JOIN c ON c.index_symbol = j.index_symbol AND c.sector_name = j.sector_name"
)
