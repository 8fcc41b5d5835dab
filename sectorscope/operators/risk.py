"""Risk measures of the sector series: value at risk, drawdown ratios, volatility clustering and
diversification weights.

Inputs are sector-day rows (sectors x days), except the per-symbol value at
risk, which uses a mergeable quantile sketch so no symbol's returns are ever
gathered in one place.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import TRADING_DAYS, pearson
from sectorscope.operators.features import ALL_SYMBOL_RETURNS_SQL
from sectorscope.operators.sectors import SECTOR_DAILY_SERIES_SQL, sector_list
from sectorscope.operators.signals import SECTOR_INDEX_SQL, with_drawdown

MAX_LAG = 5


def value_at_risk(daily: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Historical one-day VaR per sector, loss positive: minus the (1 - confidence) quantile, linear interpolation.

    The exact percentile keeps one sector's daily returns in memory, a set
    bounded by the number of days in the period.
    """
    r = F.col("sector_return")
    return (
        daily.where(r.isNotNull())
        .groupBy("sector_name")
        .agg(F.count(r).alias("n_returns"), F.percentile(r, 1.0 - confidence).alias("q"))
        .select("sector_name", "n_returns", (-F.col("q")).alias("var"))
    )


def symbol_value_at_risk(returns: DataFrame, confidence: float = 0.95, accuracy: int = 10_000) -> DataFrame:
    """Approximate one-day VaR per symbol from a mergeable quantile sketch.

    ``percentile_approx`` combines partial sketches across tasks, so the
    work per symbol stays bounded however many returns it has; the rank
    error is at most n / ``accuracy``.
    """
    r = F.col("daily_return")
    return (
        returns.where(r.isNotNull())
        .groupBy("symbol")
        .agg(
            F.count(r).alias("n_returns"),
            F.percentile_approx(r, 1.0 - confidence, accuracy).alias("q"),
        )
        .select("symbol", "n_returns", (-F.col("q")).alias("var_95"))
    )


def risk_adjusted_returns(series: DataFrame) -> DataFrame:
    """Sortino ratio (target 0) and annualised mean over the absolute maximum drawdown, per sector."""
    dd = with_drawdown(series)
    r = F.col("sector_return")
    downside = F.when(r.isNotNull(), F.least(r, F.lit(0.0)))
    mean_annual = F.avg(r) * F.lit(float(TRADING_DAYS))
    sortino = F.try_divide(mean_annual, F.sqrt(F.avg(downside * downside) * F.lit(float(TRADING_DAYS))))
    calmar = F.try_divide(mean_annual, F.abs(F.min("drawdown")))
    return (
        dd.groupBy("sector_name")
        .agg(F.count(r).alias("n"), sortino.alias("sortino"), calmar.alias("calmar"))
        .where(F.col("n") > 0)
        .drop("n")
    )


def volatility_clustering(series: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Correlation of squared sector returns with themselves 1..max_lag rows earlier."""
    w = Window.partitionBy("sector_name").orderBy("price_date")
    sq = F.col("sector_return") * F.col("sector_return")
    lagged = series.select(
        "sector_name",
        sq.alias("y"),
        *[F.lag(sq, k).over(w).alias(f"x{k}") for k in range(1, max_lag + 1)],
    )
    pairs = lagged.select(
        "sector_name",
        "y",
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"x{k}").alias("x")) for k in range(1, max_lag + 1)])
        ).alias("p"),
    ).select("sector_name", F.col("p.lag").alias("lag"), "y", F.col("p.x").alias("x"))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    return pairs.groupBy("sector_name", "lag").agg(
        F.count_if(both).alias("n_pairs"), pearson("y", "x").alias("correlation")
    )


def diversification_weights(daily: DataFrame) -> DataFrame:
    """Inverse-variance weights: (1 / v) over the sum of 1 / v, sectors with positive variance only.

    The normalising sum runs over a sector-level table (one row per sector).
    """
    v = daily.groupBy("sector_name").agg(F.var_samp("sector_return").alias("variance"))
    v = v.where(F.col("variance").isNotNull() & (F.col("variance") > 0))
    inv = F.lit(1.0) / F.col("variance")
    return v.select("sector_name", "variance", (inv / F.sum(inv).over(Window.partitionBy())).alias("weight"))


def min_variance_solver():
    """A solver for long-only minimum-variance weights (w >= 0, sum 1), by a primal active-set method.

    Built as a closure so that Spark ships it to the Python workers by value.
    """

    def solve_qp(cov: np.ndarray) -> np.ndarray:
        n = len(cov)
        w = np.full(n, 1.0 / n)
        free = np.ones(n, dtype=bool)
        for _ in range(50 * n + 50):
            idx = np.flatnonzero(free)
            k = len(idx)
            kkt = np.zeros((k + 1, k + 1))
            kkt[:k, :k] = 2.0 * cov[np.ix_(idx, idx)]
            kkt[:k, k] = 1.0
            kkt[k, :k] = 1.0
            rhs = np.zeros(k + 1)
            rhs[k] = 1.0
            sol = np.linalg.lstsq(kkt, rhs, rcond=None)[0]
            target = np.zeros(n)
            target[idx] = sol[:k]
            if (target[idx] >= -1e-14).all():
                w = np.clip(target, 0.0, None)
                w /= w.sum()
                grad = 2.0 * cov @ w
                mu = grad[idx].mean() if k else 0.0
                slack = grad - mu
                blocked = np.flatnonzero(~free)
                if len(blocked) == 0 or slack[blocked].min() >= -1e-12 * max(1.0, abs(mu)):
                    return w
                free[blocked[np.argmin(slack[blocked])]] = True
            else:
                step = target - w
                ratios = np.full(n, np.inf)
                neg = free & (step < 0)
                ratios[neg] = -w[neg] / step[neg]
                j = int(np.argmin(ratios))
                alpha = min(1.0, ratios[j])
                w = w + alpha * step
                w[j] = 0.0
                free[j] = False
                w = np.clip(w, 0.0, None)
                w /= w.sum()
        raise ArithmeticError("the minimum-variance weights did not converge")

    return solve_qp


def min_variance_weights(daily: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Long-only minimum-variance portfolio of the sectors from the covariance over complete days.

    Spark builds the dates x sectors panel, keeps days on which every sector
    has a return and computes the sector-by-sector covariance in one
    aggregation; the resulting one-row matrix is solved in a single
    ``mapInPandas`` task.  No rows with fewer than two complete days.
    """
    names = names if names is not None else sector_list(daily)
    n = len(names)
    spark = daily.sparkSession
    schema = "sector_name string, weight double, portfolio_variance double"
    if n == 0:
        return spark.createDataFrame([], schema)
    slots = [f"s{i}" for i in range(n)]
    panel = (
        daily.groupBy("price_date").pivot("sector_name", names).agg(F.first("sector_return")).toDF("price_date", *slots)
    )
    complete = panel.where(reduce(lambda a, b: a & b, [F.col(s).isNotNull() for s in slots]))
    aggs = [F.count(F.lit(1)).alias("n_days")]
    for i in range(n):
        for j in range(i, n):
            aggs.append(F.covar_samp(slots[i], slots[j]).alias(f"c_{i}_{j}"))
    stats = complete.agg(*aggs)
    solve_qp = min_variance_solver()

    def solve(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                if row["n_days"] < 2:
                    continue
                cov = np.zeros((n, n))
                for i in range(n):
                    for j in range(i, n):
                        cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"]
                w = solve_qp(cov)
                var = float(w @ cov @ w)
                yield pd.DataFrame({"sector_name": names, "weight": w, "portfolio_variance": var})

    return stats.mapInPandas(solve, schema)


# Reference statements in DuckDB SQL (as_of 2025-01-01).

_SERIES_CTE_SQL = "WITH s AS (" + SECTOR_DAILY_SERIES_SQL + ") "

VALUE_AT_RISK_SQL = (
    _SERIES_CTE_SQL + "SELECT sector_name, count(sector_return) AS n_returns, "
    "-quantile_cont(sector_return, 0.05) AS var FROM s WHERE sector_return IS NOT NULL GROUP BY 1"
)

RISK_ADJUSTED_RETURNS_SQL = (
    "WITH d AS (" + SECTOR_INDEX_SQL + "), dd AS (SELECT *, level / max(level) OVER (PARTITION BY sector_name "
    "ORDER BY price_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown FROM d) "
    "SELECT sector_name, avg(sector_return) * 252 / NULLIF(sqrt(avg(CASE WHEN sector_return IS NOT NULL "
    "THEN least(sector_return, 0) END ^ 2) * 252), 0) AS sortino, "
    "avg(sector_return) * 252 / NULLIF(abs(min(drawdown)), 0) AS calmar "
    "FROM dd GROUP BY 1 HAVING count(sector_return) > 0"
)

VOLATILITY_CLUSTERING_SQL = (
    _SERIES_CTE_SQL + ", sq AS (SELECT sector_name, price_date, sector_return * sector_return AS y FROM s), "
    "l AS (SELECT sector_name, y, lag(y, 1) OVER w AS x1, lag(y, 2) OVER w AS x2, lag(y, 3) OVER w AS x3, "
    "lag(y, 4) OVER w AS x4, lag(y, 5) OVER w AS x5 FROM sq "
    "WINDOW w AS (PARTITION BY sector_name ORDER BY price_date)), "
    "p AS (SELECT sector_name, 1 AS lag, y, x1 AS x FROM l UNION ALL SELECT sector_name, 2, y, x2 FROM l "
    "UNION ALL SELECT sector_name, 3, y, x3 FROM l UNION ALL SELECT sector_name, 4, y, x4 FROM l "
    "UNION ALL SELECT sector_name, 5, y, x5 FROM l) "
    "SELECT sector_name, lag, count(x * y) AS n_pairs, "
    "CASE WHEN count(x * y) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
    "THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS correlation "
    "FROM p GROUP BY ALL"
)

DIVERSIFICATION_WEIGHTS_SQL = (
    _SERIES_CTE_SQL + ", v AS (SELECT sector_name, var_samp(sector_return) AS variance FROM s GROUP BY 1) "
    "SELECT sector_name, variance, (1 / variance) / sum(1 / variance) OVER () AS weight FROM v "
    "WHERE variance IS NOT NULL AND variance > 0"
)

SYMBOL_VALUE_AT_RISK_SQL = (
    "SELECT symbol, count(daily_return) AS n_returns, -quantile_disc(daily_return, 0.05) AS var_95 "
    "FROM (" + ALL_SYMBOL_RETURNS_SQL + ") WHERE daily_return IS NOT NULL GROUP BY 1"
)
