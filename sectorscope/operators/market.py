"""Market index staging and sector-versus-market measures.

The index table has one row per index and day, so the market return series
is at most a few thousand rows.  Sector rows are joined to it on the day;
adaptive execution broadcasts it once its size is measured.  Every measure
aggregates the sector's rows on *shared days* (both returns non-NULL) in a
single pass, and a sector with no shared day still gets its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import TRADING_DAYS, annualised_vol, compound, not_nan, pearson
from sectorscope.operators.sectors import SECTOR_DAILY_SERIES_SQL

DEFAULT_INDEX = "MKT"
EQUAL_WEIGHT_INDEX = "MKTEW"


def stg_market_indices(indices: DataFrame) -> DataFrame:
    """Positive levels, one per index and day (latest landing, then highest level), with the daily return."""
    kept = (
        indices.where(not_nan("close_level") & (F.col("close_level") > 0))
        .groupBy("index_symbol", "price_date")
        .agg(F.max(F.struct("created_at", "close_level")).alias("best"))
        .select("index_symbol", "price_date", F.col("best.close_level").alias("close_level"))
    )
    w = Window.partitionBy("index_symbol").orderBy("price_date")
    return kept.withColumn(
        "index_return", F.try_divide(F.col("close_level"), F.lag("close_level").over(w)) - F.lit(1.0)
    )


def market_returns(staged: DataFrame, index: str = DEFAULT_INDEX) -> DataFrame:
    """(price_date, m): the chosen index's daily return."""
    return staged.where(F.col("index_symbol") == index).select(
        "price_date", F.col("index_return").alias("m")
    )


def with_market(daily: DataFrame, market: DataFrame) -> DataFrame:
    """Sector rows with the market return of the same day and a ``shared`` flag."""
    rows = daily.select("sector_name", "price_date", F.col("sector_return").alias("r"))
    joined = rows.join(market, "price_date", "left")
    shared = F.col("r").isNotNull() & F.col("m").isNotNull()
    return joined.select(
        "sector_name",
        "price_date",
        F.when(shared, F.col("r")).alias("r"),
        F.when(shared, F.col("m")).alias("m"),
        shared.alias("shared"),
    )


def relative_performance(daily: DataFrame, market: DataFrame) -> DataFrame:
    n = F.count_if("shared")
    stats = with_market(daily, market).groupBy("sector_name").agg(
        n.alias("n_days"),
        F.when(n > 0, compound("r")).alias("sector_total"),
        F.when(n > 0, compound("m")).alias("market_total"),
    )
    excess = F.col("sector_total") - F.col("market_total")
    label = (
        F.when(excess > 0, "outperform").when(excess < 0, "underperform").when(excess == 0, "level")
    )
    return stats.select("sector_name", "n_days", "sector_total", "market_total", excess.alias("excess"), label.alias("label"))


def relative_volatility(daily: DataFrame, market: DataFrame) -> DataFrame:
    stats = with_market(daily, market).groupBy("sector_name").agg(
        F.count_if("shared").alias("n_days"),
        F.try_divide(F.stddev_samp("r"), F.stddev_samp("m")).alias("ratio"),
    )
    return stats


def alpha_beta(daily: DataFrame, market: DataFrame) -> DataFrame:
    """Least-squares beta of r on m and the intercept annualised by 252."""
    return with_market(daily, market).groupBy("sector_name").agg(
        F.count_if("shared").alias("n_days"),
        (F.regr_intercept("r", "m") * F.lit(float(TRADING_DAYS))).alias("alpha"),
        F.regr_slope("r", "m").alias("beta"),
    ).select(
        "sector_name",
        "n_days",
        F.when(F.col("beta").isNotNull(), F.col("alpha")).alias("alpha"),
        "beta",
    )


def market_correlation(daily: DataFrame, market: DataFrame) -> DataFrame:
    return with_market(daily, market).groupBy("sector_name").agg(
        F.count_if("shared").alias("n_days"),
        pearson("r", "m").alias("correlation"),
    )


def tracking_error(daily: DataFrame, market: DataFrame) -> DataFrame:
    """Annualised deviation of the sector return from the market return on shared days."""
    return with_market(daily, market).groupBy("sector_name").agg(
        F.count_if("shared").alias("n_days"),
        annualised_vol(F.col("r") - F.col("m")).alias("tracking_error"),
    )


# Reference statements in DuckDB SQL (as_of 2025-01-01, index MKT).

STG_MARKET_INDICES_SQL = (
    "WITH k AS (SELECT index_symbol, price_date, arg_max(close_level, (created_at, close_level)) AS close_level "
    "FROM market_indices WHERE close_level > 0 AND NOT isnan(close_level) GROUP BY ALL) "
    "SELECT index_symbol, price_date, close_level, close_level / lag(close_level) OVER "
    "(PARTITION BY index_symbol ORDER BY price_date) - 1 AS index_return FROM k"
)

_SHARED_SQL = (
    "WITH s AS (" + SECTOR_DAILY_SERIES_SQL + "), mk AS (SELECT price_date, index_return AS m FROM ("
    + STG_MARKET_INDICES_SQL + ") WHERE index_symbol = 'MKT'), "
    "j AS (SELECT s.sector_name, CASE WHEN s.sector_return IS NOT NULL AND mk.m IS NOT NULL THEN s.sector_return END AS r, "
    "CASE WHEN s.sector_return IS NOT NULL AND mk.m IS NOT NULL THEN mk.m END AS m "
    "FROM s LEFT JOIN mk USING (price_date)) "
)

RELATIVE_PERFORMANCE_SQL = (
    _SHARED_SQL + ", t AS (SELECT sector_name, count(r) AS n_days, product(1 + r) - 1 AS st, "
    "product(1 + m) - 1 AS mt FROM j GROUP BY 1) "
    "SELECT sector_name, n_days, CASE WHEN n_days > 0 THEN st END AS sector_total, "
    "CASE WHEN n_days > 0 THEN mt END AS market_total, "
    "CASE WHEN n_days > 0 THEN st - mt END AS excess, "
    "CASE WHEN n_days = 0 THEN NULL WHEN st - mt > 0 THEN 'outperform' WHEN st - mt < 0 THEN 'underperform' "
    "ELSE 'level' END AS label FROM t"
)

RELATIVE_VOLATILITY_SQL = (
    _SHARED_SQL + "SELECT sector_name, count(r) AS n_days, "
    "stddev_samp(r) / NULLIF(stddev_samp(m), 0) AS ratio FROM j GROUP BY 1"
)

ALPHA_BETA_SQL = (
    _SHARED_SQL + "SELECT sector_name, count(r) AS n_days, "
    "CASE WHEN count(r) >= 2 AND var_samp(m) > 0 THEN regr_intercept(r, m) * 252 END AS alpha, "
    "CASE WHEN count(r) >= 2 AND var_samp(m) > 0 THEN regr_slope(r, m) END AS beta FROM j GROUP BY 1"
)

SECTOR_TRACKING_ERROR_SQL = (
    _SHARED_SQL.replace("'MKT'", "'MKTEW'") + "SELECT sector_name, count(r) AS n_days, "
    "stddev_samp(r - m) * sqrt(252) AS tracking_error FROM j GROUP BY 1"
)

MARKET_CORRELATION_SQL = (
    _SHARED_SQL + "SELECT sector_name, count(r) AS n_days, "
    "CASE WHEN count(r) >= 2 AND regr_sxx(r, m) > 0 AND regr_syy(r, m) > 0 "
    "THEN greatest(-1.0, least(1.0, regr_sxy(r, m) / sqrt(regr_sxx(r, m) * regr_syy(r, m)))) END AS correlation "
    "FROM j GROUP BY 1"
)
