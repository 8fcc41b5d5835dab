"""The warehouse layer: the daily fact table and the sector marts.

Facts are built per symbol over all staged days; marts join sector-level
tables (one row per sector), so their joins are tiny whatever the bar count.
A written table replaces the previous one once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import SQRT_TRADING_DAYS, running, trailing
from sectorscope.operators import findings, market, periods, risk, signals
from sectorscope.operators.bars import STG_STOCK_PRICES_SQL, TIE_ORDER_SQL, pick_staged, stg_stock_prices
from sectorscope.operators.sectors import SECTOR_METRICS_SQL
from sectorscope.operators.universe import DIM_SECTORS_SQL
from sectorscope.sources.kept_runs import KeptRuns

VOLATILITY_ROWS = 30


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the new content of the table at ``path`` and return the folder of its files.

    Earlier contents stay beside it, and :func:`read_table` gives the last one that
    was written to its end.
    """
    table = KeptRuns(df.sparkSession, path)
    table.write("rows", df)
    table.complete()
    return table.path("rows")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new content of the table at ``path`` and return it read back."""
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a table written by :func:`write_version`."""
    return KeptRuns(spark, path).latest("rows")


def _price_return(p: str):
    """(p - previous p) / previous p in double; NULL for the first row, a NULL price or a zero previous price."""
    w = Window.partitionBy("symbol").orderBy("price_date")
    cur = F.col(p).cast("double")
    prev = F.lag(F.col(p)).over(w).cast("double")
    return F.when(prev != 0, (cur - prev) / prev)


def fact_daily_performance(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Per symbol and staged day: sector, close, return, partial-window 30-row volatility, additive return.

    ``staged`` holds one typed bar per (symbol, price_date); ``dim`` one
    sector per symbol.  Unmapped symbols keep their rows with a NULL sector.
    """
    w = Window.partitionBy("symbol").orderBy("price_date")
    facts = staged.select("symbol", "price_date", "close_price").withColumn("daily_return", _price_return("close_price"))
    facts = facts.select(
        "symbol",
        "price_date",
        "close_price",
        "daily_return",
        (F.stddev_samp("daily_return").over(trailing(w, VOLATILITY_ROWS)) * F.lit(SQRT_TRADING_DAYS)).alias(
            "volatility_30d"
        ),
        F.sum("daily_return").over(running(w)).alias("cumulative_return"),
    )
    labelled = facts.join(dim.select("symbol", "sector_name"), "symbol", "left")
    return labelled.select(
        "symbol", "sector_name", "price_date", "close_price", "daily_return", "volatility_30d", "cumulative_return"
    )


def mart_volatility(staged: DataFrame, price_column: str = "adjusted_close", n: int = VOLATILITY_ROWS) -> DataFrame:
    """Return of any staged price column and its sample volatility over up to ``n`` rows (NULL below 2)."""
    w = Window.partitionBy("symbol").orderBy("price_date")
    out = staged.select("symbol", "price_date", price_column).withColumn("ret", _price_return(price_column))
    return out.select(
        "symbol",
        "price_date",
        "ret",
        (F.stddev_samp("ret").over(trailing(w, n)) * F.lit(SQRT_TRADING_DAYS)).alias("volatility"),
    )


def stage_view(spark: SparkSession, raw: DataFrame, name: str = "stg_stock_prices") -> DataFrame:
    """Register the typed staging view and return its one-bar-per-day selection."""
    stg_stock_prices(raw).createOrReplaceTempView(name)
    return pick_staged(spark.table(name))


def mart_risk_metrics(metrics: DataFrame, daily: DataFrame, mkt: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Volatility, VaR, maximum drawdown, beta and Sortino ratio, one row per sector of ``metrics``."""
    var = risk.value_at_risk(daily, confidence).select("sector_name", F.col("var").alias("var_95"))
    dd = signals.with_drawdown(daily).groupBy("sector_name").agg(F.min("drawdown").alias("max_drawdown"))
    beta = market.alpha_beta(daily, mkt).select("sector_name", "beta")
    sortino = risk.risk_adjusted_returns(daily).select("sector_name", "sortino")
    out = metrics.select("sector_name", "volatility_1y")
    for part in (var, dd, beta, sortino):
        out = out.join(part, "sector_name", "left")
    return out.select("sector_name", "volatility_1y", "var_95", "max_drawdown", "beta", "sortino")


def mart_sector_performance(metrics: DataFrame, daily: DataFrame, mkt: DataFrame, as_of) -> DataFrame:
    """One-year metrics, period returns, excess over the market and rank, one row per sector of ``metrics``."""
    per = periods.period_returns(daily, as_of).select("sector_name", "ret_ytd", "ret_1m", "ret_3m")
    excess = market.relative_performance(daily, mkt).select("sector_name", "excess")
    rank = findings.sector_ranking(metrics).select("sector_name", "rank_no")
    out = metrics.select("sector_name", "total_return_1y", "volatility_1y", "sharpe_ratio")
    for part in (per, excess, rank):
        out = out.join(part, "sector_name", "left")
    return out.select(
        "sector_name", "total_return_1y", "volatility_1y", "sharpe_ratio", "ret_ytd", "ret_1m", "ret_3m", "excess", "rank_no"
    )


def mart_trading_signals(daily: DataFrame) -> DataFrame:
    return signals.trading_signals(signals.sector_rotation(daily), signals.sector_momentum(daily))


# Reference statements in DuckDB SQL.

_STAGED_ONE_SQL = (
    "SELECT * EXCLUDE (pick) FROM (SELECT *, row_number() OVER (PARTITION BY symbol, price_date "
    "ORDER BY (source = 'feed_a') DESC, ingestion_timestamp DESC, close_price DESC, " + TIE_ORDER_SQL + ") AS pick "
    "FROM (" + STG_STOCK_PRICES_SQL + ") WHERE close_price IS NOT NULL) WHERE pick = 1"
)

FACT_DAILY_PERFORMANCE_SQL = (
    "WITH s AS (" + _STAGED_ONE_SQL + "), d AS (" + DIM_SECTORS_SQL + "), "
    "r AS (SELECT symbol, price_date, close_price, CASE WHEN lag(close_price) OVER w <> 0 THEN "
    "(CAST(close_price AS DOUBLE) - CAST(lag(close_price) OVER w AS DOUBLE)) / CAST(lag(close_price) OVER w AS DOUBLE) "
    "END AS daily_return FROM s WINDOW w AS (PARTITION BY symbol ORDER BY price_date)) "
    "SELECT r.symbol, d.sector_name, r.price_date, r.close_price, r.daily_return, "
    "stddev_samp(daily_return) OVER (PARTITION BY r.symbol ORDER BY r.price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) "
    "* sqrt(252) AS volatility_30d, sum(daily_return) OVER (PARTITION BY r.symbol ORDER BY r.price_date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_return FROM r LEFT JOIN d USING (symbol)"
)

MART_VOLATILITY_SQL = (
    "WITH s AS (" + _STAGED_ONE_SQL + "), "
    "r AS (SELECT symbol, price_date, CASE WHEN lag(adjusted_close) OVER w <> 0 THEN "
    "(CAST(adjusted_close AS DOUBLE) - CAST(lag(adjusted_close) OVER w AS DOUBLE)) / "
    "CAST(lag(adjusted_close) OVER w AS DOUBLE) END AS ret FROM s WINDOW w AS (PARTITION BY symbol ORDER BY price_date)) "
    "SELECT symbol, price_date, ret, stddev_samp(ret) OVER (PARTITION BY symbol ORDER BY price_date "
    "ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(252) AS volatility FROM r"
)

MART_RISK_METRICS_SQL = (
    "WITH m AS (" + SECTOR_METRICS_SQL + "), v AS (" + risk.VALUE_AT_RISK_SQL + "), "
    "dd AS (SELECT sector_name, min(drawdown) AS max_drawdown FROM (" + signals.DRAWDOWN_SQL + ") GROUP BY 1), "
    "ab AS (" + market.ALPHA_BETA_SQL + "), ra AS (" + risk.RISK_ADJUSTED_RETURNS_SQL + ") "
    "SELECT m.sector_name, m.volatility_1y, v.var AS var_95, dd.max_drawdown, ab.beta, ra.sortino FROM m "
    "LEFT JOIN v USING (sector_name) LEFT JOIN dd USING (sector_name) LEFT JOIN ab USING (sector_name) "
    "LEFT JOIN ra USING (sector_name)"
)

MART_SECTOR_PERFORMANCE_SQL = (
    "WITH m AS (" + SECTOR_METRICS_SQL + "), p AS (" + periods.PERIOD_RETURNS_SQL + "), "
    "x AS (" + market.RELATIVE_PERFORMANCE_SQL + "), k AS (" + findings.SECTOR_RANKING_SQL + ") "
    "SELECT m.sector_name, m.total_return_1y, m.volatility_1y, m.sharpe_ratio, p.ret_ytd, p.ret_1m, p.ret_3m, "
    "x.excess, k.rank_no FROM m LEFT JOIN p USING (sector_name) LEFT JOIN x USING (sector_name) "
    "LEFT JOIN k USING (sector_name)"
)

MART_TRADING_SIGNALS_SQL = signals.MART_TRADING_SIGNALS_SQL
