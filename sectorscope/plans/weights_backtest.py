"""Sector weightings held month by month, each learnt from the year before.

The bars are reduced once to sector-day sums; the weights of every month and the
returns they earned both come from that small table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import LOOKBACK_DAYS, annualised_vol
from sectorscope.operators.bars import usable_bars
from sectorscope.operators.risk import min_variance_solver
from sectorscope.plans.rolling import window_daily_returns

WEIGHTS = "as_of date, sector_name string, weight double"


def held_months(raw: DataFrame) -> DataFrame:
    """``as_of``: the first day of every month with a clean bar and a full year of history before it."""
    months = usable_bars(raw).groupBy(F.trunc("price_date", "month").alias("as_of")).agg(F.min("price_date").alias("day"))
    start = F.min("day").over(Window.partitionBy(F.lit(0)))  # one row per calendar month
    return months.select("as_of", F.date_add(start, LOOKBACK_DAYS).alias("ready")).where("as_of >= ready").select("as_of")


def _min_variance() -> Callable[[pd.DataFrame], pd.DataFrame]:
    solve = min_variance_solver()

    def weights(year: pd.DataFrame) -> pd.DataFrame:
        complete = year.pivot(index="price_date", columns="sector_name", values="sector_return").dropna()
        if len(complete) < 2:
            return pd.DataFrame({"as_of": [], "sector_name": [], "weight": []})
        found = solve(np.atleast_2d(np.cov(complete.to_numpy(), rowvar=False)))
        return pd.DataFrame({"as_of": year["as_of"].iloc[0], "sector_name": complete.columns, "weight": found})

    return weights


def monthly_weights(daily: DataFrame) -> DataFrame:
    """(as_of, weighting, sector_name, weight) from the one-year daily returns before each ``as_of``.

    'equal' holds every sector alike, 'inverse_variance' in proportion to 1 / variance,
    and 'min_variance' is the long-only portfolio of least variance over the days on
    which all sectors have a return.  A weighting without such data has no rows.
    """
    month = Window.partitionBy("as_of")
    sectors = daily.groupBy("as_of", "sector_name").agg(F.var_samp("sector_return").alias("variance"))
    inverse = F.lit(1.0) / F.col("variance")
    weightings = {
        "equal": sectors.select("as_of", "sector_name", (F.lit(1.0) / F.count("*").over(month)).alias("weight")),
        "inverse_variance": sectors.where("variance > 0").select("as_of", "sector_name", (inverse / F.sum(inverse).over(month)).alias("weight")),
        # A group holds one year of sector-day rows.
        "min_variance": daily.groupBy("as_of").applyInPandas(_min_variance(), WEIGHTS),
    }
    equal, *others = (rows.withColumn("weighting", F.lit(name)) for name, rows in weightings.items())
    return equal.unionByName(others[0]).unionByName(others[1])


def diversification_backtest(sums: DataFrame, months: DataFrame) -> DataFrame:
    """Return and volatility of each weighting in each of ``months``, without trading costs.

    ``sums`` are the stored sector-day sums of the whole history.  A sector without
    a return on a day earns nothing that day; a month without any return has no days
    and a return of zero.
    """
    weights = monthly_weights(window_daily_returns(sums, months))
    held = weights.groupBy("as_of", "weighting").agg(F.map_from_entries(F.collect_list(F.struct("sector_name", "weight"))).alias("weights"))
    earned = (
        sums.groupBy("sector_name", "price_date").agg(F.try_divide(F.sum("s"), F.sum("n")).alias("sector_return"))
        .where("sector_return is not null").withColumn("as_of", F.trunc("price_date", "month"))
    )
    part = F.coalesce(F.try_element_at("weights", F.col("sector_name")), F.lit(0.0)) * F.col("sector_return")
    days = held.join(earned, "as_of", "left").groupBy("as_of", "weighting", "price_date").agg(F.sum(part).alias("day_return"))
    return days.groupBy(F.col("as_of").alias("month_start"), "weighting").agg(
        F.count("price_date").alias("n_days"),
        F.coalesce(F.product(1 + F.col("day_return")) - 1, F.lit(0.0)).alias("month_return"),
        annualised_vol("day_return").alias("volatility"),
    )
