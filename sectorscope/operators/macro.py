"""Macro indicators: staging, the as-of join to trading days, and monthly factor studies.

Macro readings are a small table with release dates and revisions.  The
as-of join turns the readings into validity ranges — for each indicator, the
best reading released so far, valid from one release date to the next — and
expands each range into its calendar days, so trading days find their
reading by an equi-join on the day.  The expansion is bounded by the
calendar span of the readings, not by the number of bars, and no range or
cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import annualised_vol, as_date, compound, not_nan, pearson
from sectorscope.operators.sectors import SECTOR_DAILY_SERIES_SQL


def valid_readings(readings: DataFrame) -> DataFrame:
    return readings.where(not_nan("value"))


def stg_macro_indicators(readings: DataFrame) -> DataFrame:
    """Latest release per (indicator, obs_date) and the change from the previous period."""
    kept = (
        valid_readings(readings)
        .groupBy("indicator", "obs_date")
        .agg(F.max(F.struct("release_date", "value")).alias("best"))
        .select("indicator", "obs_date", "best.release_date", "best.value")
    )
    w = Window.partitionBy("indicator").orderBy("obs_date")
    return kept.withColumn("change", F.col("value") - F.lag("value").over(w))


def macro_asof_join(days: DataFrame, readings: DataFrame, as_of) -> DataFrame:
    """For each day and indicator: among readings released on or before the day, the latest obs_date,
    then the latest release, then the larger value.

    ``days`` holds a ``price_date`` column with days before ``as_of``.
    """
    best_per_release = (
        valid_readings(readings)
        .groupBy("indicator", "release_date")
        .agg(F.max(F.struct("obs_date", "release_date", "value")).alias("best"))
    )
    w = Window.partitionBy("indicator").orderBy("release_date")
    ranges = best_per_release.select(
        "indicator",
        F.col("release_date").alias("valid_from"),
        F.coalesce(F.date_sub(F.lead("release_date").over(w), 1), F.date_sub(as_date(as_of), 1)).alias("valid_to"),
        F.max("best").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("reading"),
    ).where(F.col("valid_from") <= F.col("valid_to"))
    per_day = ranges.select(
        "indicator",
        F.explode(F.sequence("valid_from", "valid_to")).alias("price_date"),
        "reading",
    )
    return (
        days.select("price_date")
        .distinct()
        .join(per_day, "price_date")
        .select(
            "price_date",
            "indicator",
            F.col("reading.obs_date").alias("obs_date"),
            F.col("reading.release_date").alias("release_date"),
            F.col("reading.value").alias("value"),
        )
    )


def regime_returns(daily: DataFrame, readings: DataFrame, as_of, indicator: str = "VIX") -> DataFrame:
    """Mean return and volatility per sector on days when ``indicator`` is above its median, and on the others.

    A day's reading is the latest one released by then; days without one are
    left out.  The median counts every day once.
    """
    known = macro_asof_join(daily, readings, as_of).where(F.col("indicator") == indicator)
    median = known.agg(F.median("value")).scalar()
    days = known.select("price_date", "value").withColumn("median", median)
    regime = F.when(F.col("value") > F.col("median"), "above").otherwise("below")
    return (
        daily.where(F.col("sector_return").isNotNull())
        .join(days, "price_date")
        .groupBy("sector_name", regime.alias("regime"))
        .agg(
            F.count("*").alias("n_days"),
            F.avg("sector_return").alias("mean_return"),
            annualised_vol("sector_return").alias("volatility"),
            F.max("median").alias("vix_median"),
        )
    )


def sector_month_returns(daily: DataFrame) -> DataFrame:
    """Compounded sector return per calendar month over its non-NULL daily returns."""
    return (
        daily.where(F.col("sector_return").isNotNull())
        .groupBy("sector_name", F.trunc("price_date", "month").alias("month"))
        .agg(compound("sector_return").alias("y"))
    )


def indicator_month_changes(staged: DataFrame) -> DataFrame:
    """Each indicator's month value (latest obs_date in the month) minus the previous calendar month's."""
    monthly = staged.groupBy("indicator", F.trunc("obs_date", "month").alias("month")).agg(
        F.max_by("value", "obs_date").alias("value")
    )
    w = Window.partitionBy("indicator").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_value = F.lag("value").over(w)
    change = F.when(prev_month == F.add_months(F.col("month"), -1), F.col("value") - prev_value)
    return monthly.select("indicator", "month", change.alias("x"))


def monthly_pairs(daily: DataFrame, staged: DataFrame) -> DataFrame:
    """Monthly sector returns (``y``) beside indicator changes (``x``).

    A sector and indicator without a shared month have no row, here and in the studies built on it.
    """
    pairs = sector_month_returns(daily).join(indicator_month_changes(staged), "month")
    return pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def macro_correlation(daily: DataFrame, staged: DataFrame) -> DataFrame:
    return monthly_pairs(daily, staged).groupBy("sector_name", "indicator").agg(
        F.count(F.lit(1)).alias("n_months"), pearson("y", "x").alias("correlation")
    )


def macro_factor_exposure(daily: DataFrame, staged: DataFrame) -> DataFrame:
    """Slope of monthly sector return on the indicator's change, and the fit's R-squared."""
    stats = monthly_pairs(daily, staged).groupBy("sector_name", "indicator").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.regr_slope("y", "x").alias("slope"),
        pearson("y", "x").alias("corr"),
    )
    return stats.select(
        "sector_name",
        "indicator",
        "n_months",
        "slope",
        F.when(F.col("slope").isNotNull(), F.col("corr") * F.col("corr")).alias("r2"),
    )


# Reference statements in DuckDB SQL (as_of 2025-01-01).

STG_MACRO_INDICATORS_SQL = (
    "WITH k AS (SELECT indicator, obs_date, max(release_date) AS release_date, "
    "arg_max(value, (release_date, value)) AS value FROM macro_readings "
    "WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL) "
    "SELECT *, value - lag(value) OVER (PARTITION BY indicator ORDER BY obs_date) AS change FROM k"
)

MACRO_ASOF_JOIN_SQL = (
    "WITH s AS (" + SECTOR_DAILY_SERIES_SQL + "), d AS (SELECT DISTINCT price_date FROM s), "
    "r AS (SELECT * FROM macro_readings WHERE value IS NOT NULL AND NOT isnan(value)), "
    "c AS (SELECT d.price_date, r.indicator, r.obs_date, r.release_date, r.value, row_number() OVER ("
    "PARTITION BY d.price_date, r.indicator ORDER BY r.obs_date DESC, r.release_date DESC, r.value DESC) AS k "
    "FROM d JOIN r ON r.release_date <= d.price_date) "
    "SELECT price_date, indicator, obs_date, release_date, value FROM c WHERE k = 1"
)

VIX_REGIME_RETURNS_SQL = (
    "WITH v AS (SELECT price_date, value FROM (" + MACRO_ASOF_JOIN_SQL + ") WHERE indicator = 'VIX'), "
    "q AS (SELECT median(value) AS vix_median FROM v), s AS (" + SECTOR_DAILY_SERIES_SQL + ") "
    "SELECT sector_name, CASE WHEN value > vix_median THEN 'above' ELSE 'below' END AS regime, count(*) AS n_days, "
    "avg(sector_return) AS mean_return, stddev_samp(sector_return) * sqrt(252) AS volatility, vix_median "
    "FROM s JOIN v USING (price_date), q WHERE sector_return IS NOT NULL GROUP BY ALL"
)

_MONTHLY_PAIRS_SQL = (
    "WITH s AS (" + SECTOR_DAILY_SERIES_SQL + "), "
    "sm AS (SELECT sector_name, date_trunc('month', price_date) AS month, product(1 + sector_return) - 1 AS y "
    "FROM s WHERE sector_return IS NOT NULL GROUP BY ALL), "
    "st AS (" + STG_MACRO_INDICATORS_SQL + "), "
    "im AS (SELECT indicator, date_trunc('month', obs_date) AS month, arg_max(value, obs_date) AS value "
    "FROM st GROUP BY ALL), "
    "ix AS (SELECT a.indicator, a.month, a.value - b.value AS x FROM im a JOIN im b "
    "ON a.indicator = b.indicator AND b.month = a.month - INTERVAL 1 MONTH), "
    "p AS (SELECT sm.sector_name, ix.indicator, sm.y, ix.x FROM sm JOIN ix USING (month) "
    "WHERE x IS NOT NULL AND y IS NOT NULL) "
)

MACRO_CORRELATION_SQL = (
    _MONTHLY_PAIRS_SQL + "SELECT sector_name, indicator, count(*) AS n_months, "
    "CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
    "THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS correlation "
    "FROM p GROUP BY ALL"
)

MACRO_FACTOR_EXPOSURE_SQL = (
    _MONTHLY_PAIRS_SQL + "SELECT sector_name, indicator, count(*) AS n_months, "
    "CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 THEN regr_slope(y, x) END AS slope, "
    "CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
    "THEN power(greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))), 2) END AS r2 "
    "FROM p GROUP BY ALL"
)
