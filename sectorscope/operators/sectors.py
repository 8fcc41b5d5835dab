"""Equal-weight sector series and the one-year sector metrics.

The member returns are first reduced to one row per (sector, day) — an
aggregation with map-side combining, so a sector holding a large share of the
symbols is pre-aggregated before the shuffle.  Everything after that works on
sectors x days rows, a size that does not grow with the number of symbols;
the sector windows therefore stay small even though they partition by only a
handful of sector names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import (
    SQRT_TRADING_DAYS,
    TRADING_DAYS,
    annualised_vol,
    full_frame,
    masked_running_compound,
)
from sectorscope.operators.features import SYMBOL_FEATURES_SQL
from sectorscope.operators.universe import SECTOR_UNIVERSE_SQL, sector_orders

def by_sector():
    """Each sector's rows in day order."""
    return Window.partitionBy("sector_name").orderBy("price_date")


def sector_daily_returns(features: DataFrame, members: DataFrame) -> DataFrame:
    """Mean of the members' non-NULL returns per sector and day with any member bar.

    ``members`` holds (symbol, sector_name, sector_order); a symbol in two
    sectors counts in both.
    """
    joined = features.select("symbol", "price_date", "daily_return").join(
        members.select("symbol", "sector_name"), "symbol"
    )
    daily = joined.groupBy("sector_name", "price_date").agg(
        F.count("daily_return").alias("n_members"),
        F.avg("daily_return").alias("sector_return"),
    )
    return daily.join(sector_orders(members), "sector_name")


def sector_daily_series(features: DataFrame, members: DataFrame) -> DataFrame:
    """Sector return with its compounded cumulative return and 30-row rolling volatility."""
    return with_sector_windows(sector_daily_returns(features, members))


def with_sector_windows(daily: DataFrame) -> DataFrame:
    """Add the running compounded return and the 30-row rolling volatility to sector-day rows."""
    w = by_sector()
    return daily.select(
        "sector_name",
        "sector_order",
        "price_date",
        "n_members",
        "sector_return",
        masked_running_compound("sector_return", w).alias("cumulative_return"),
        (full_frame(F.stddev_samp, "sector_return", w, 30) * F.lit(SQRT_TRADING_DAYS)).alias(
            "rolling_volatility"
        ),
    )


def metric_columns(r: str = "sector_return") -> list:
    """Aggregates of the three one-year metrics over a sector's daily rows.

    The total return is the compounded return on the last day, NULL when that
    day's return is NULL (the series ends on a gap).
    """
    last_r = F.max_by(F.col(r), F.col("price_date"))
    total = F.when(last_r.isNotNull(), F.product(F.lit(1.0) + F.col(r)) - F.lit(1.0))
    vol = annualised_vol(r)
    sharpe = F.try_divide(F.avg(r) * F.lit(float(TRADING_DAYS)), vol)
    return [
        total.alias("total_return_1y"),
        vol.alias("volatility_1y"),
        sharpe.alias("sharpe_ratio"),
    ]


def sector_metrics(series: DataFrame) -> DataFrame:
    """One row per sector: total return, annualised volatility and Sharpe ratio (no risk-free rate)."""
    return series.groupBy("sector_name", "sector_order").agg(*metric_columns())


def sector_list(series: DataFrame) -> list[str]:
    """Sector names in declaration order (sector_order, then name).

    The list is the distinct sector dimension — a handful of names — and is
    used to name pivot columns explicitly.
    """
    rows = (
        series.select("sector_name", "sector_order")
        .distinct()
        .orderBy("sector_order", "sector_name")
        .collect()
    )
    names = [r.sector_name for r in rows]
    if len(names) != len(set(names)):
        raise ValueError("a sector name carries two declaration orders")
    return names


def sector_return_panel(series: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Dates x sectors: each sector's return on every date any sector has (NULL where absent)."""
    names = names if names is not None else sector_list(series)
    return (
        series.groupBy("price_date")
        .pivot("sector_name", names)
        .agg(F.first("sector_return"))
        .orderBy("price_date")
    )


def member_return_panel(features: DataFrame, members: DataFrame, sector: str | None = None) -> DataFrame:
    """Each sector's member returns on every date any member has, one ``{sector}_{symbol}`` column each.

    With ``sector`` set, only that sector's panel is built.  Columns are named
    from the member list, which is bounded by the classification's size.
    """
    m = members.select("symbol", "sector_name", "sector_order")
    if sector is not None:
        m = m.where(F.col("sector_name") == sector)
    m = m.withColumn("member", F.concat_ws("_", "sector_name", "symbol"))
    labels = [
        r.member
        for r in m.select("member", "sector_order", "symbol").distinct().orderBy("sector_order", "symbol").collect()
    ]
    joined = features.select("symbol", "price_date", "daily_return").join(m, "symbol")
    return (
        joined.groupBy("sector_name", "price_date")
        .pivot("member", labels)
        .agg(F.first("daily_return"))
        .orderBy("sector_name", "price_date")
    )


# Reference statements in DuckDB SQL (views ``stock_prices`` and ``sector_map``, as_of 2025-01-01).

SECTOR_DAILY_SERIES_SQL = (
    "WITH feats AS (" + SYMBOL_FEATURES_SQL + "), members AS (" + SECTOR_UNIVERSE_SQL + "), "
    "orders AS (SELECT sector_name, min(sector_order) AS sector_order FROM members GROUP BY 1), "
    "daily AS (SELECT m.sector_name, f.price_date, count(f.daily_return) AS n_members, "
    "avg(f.daily_return) AS sector_return FROM feats f JOIN members m USING (symbol) GROUP BY ALL) "
    "SELECT d.sector_name, o.sector_order, d.price_date, n_members, sector_return, "
    "CASE WHEN sector_return IS NOT NULL THEN product(1 + sector_return) OVER (PARTITION BY d.sector_name "
    "ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 END AS cumulative_return, "
    "CASE WHEN count(sector_return) OVER w = 30 THEN stddev_samp(sector_return) OVER w * sqrt(252) END "
    "AS rolling_volatility FROM daily d JOIN orders o USING (sector_name) "
    "WINDOW w AS (PARTITION BY d.sector_name ORDER BY price_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)"
)

SECTOR_METRICS_SQL = (
    "SELECT sector_name, sector_order, "
    "CASE WHEN arg_max_null(sector_return, price_date) IS NOT NULL THEN product(1 + sector_return) - 1 END "
    "AS total_return_1y, stddev_samp(sector_return) * sqrt(252) AS volatility_1y, "
    "avg(sector_return) * 252 / NULLIF(stddev_samp(sector_return) * sqrt(252), 0) AS sharpe_ratio "
    "FROM (" + SECTOR_DAILY_SERIES_SQL + ") s GROUP BY ALL"
)
