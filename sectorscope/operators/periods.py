"""Calendar views of the sector returns: period-to-date returns and Monday-based weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.columns import annualised_vol, as_date, compound
from sectorscope.operators.sectors import SECTOR_DAILY_SERIES_SQL


def period_returns(daily: DataFrame, as_of) -> DataFrame:
    """Compounded year-to-date, one-, three- and twelve-month returns before ``as_of``.

    All four periods are conditional products in one aggregation pass; a
    period with no return gives NULL.
    """
    end = as_date(as_of)
    starts = {
        "ret_ytd": F.trunc(F.date_sub(end, 1), "year"),
        "ret_1m": F.add_months(end, -1),
        "ret_3m": F.add_months(end, -3),
        "ret_1y": F.add_months(end, -12),
    }
    day, r = F.col("price_date"), F.col("sector_return")
    aggs = [
        compound(F.when((day >= start) & (day < end), r)).alias(name) for name, start in starts.items()
    ]
    return daily.groupBy("sector_name").agg(*aggs)


def weekly_sector_analysis(daily: DataFrame) -> DataFrame:
    """Return, annualised volatility and day count per sector and Monday-based week."""
    r = F.col("sector_return")
    return (
        daily.where(r.isNotNull())
        .groupBy("sector_name", F.to_date(F.date_trunc("week", "price_date")).alias("week_start"))
        .agg(
            F.count(r).alias("n_days"),
            compound(r).alias("week_return"),
            annualised_vol(r).alias("week_volatility"),
        )
    )


# Reference statements in DuckDB SQL (as_of 2025-01-01).

PERIOD_RETURNS_SQL = (
    "WITH s AS (" + SECTOR_DAILY_SERIES_SQL + ") SELECT sector_name, "
    "product(1 + sector_return) FILTER (WHERE price_date >= date_trunc('year', DATE '2025-01-01' - 1)) - 1 AS ret_ytd, "
    "product(1 + sector_return) FILTER (WHERE price_date >= DATE '2025-01-01' - INTERVAL 1 MONTH) - 1 AS ret_1m, "
    "product(1 + sector_return) FILTER (WHERE price_date >= DATE '2025-01-01' - INTERVAL 3 MONTH) - 1 AS ret_3m, "
    "product(1 + sector_return) FILTER (WHERE price_date >= DATE '2025-01-01' - INTERVAL 12 MONTH) - 1 AS ret_1y "
    "FROM s GROUP BY 1"
)

WEEKLY_SECTOR_ANALYSIS_SQL = (
    "WITH s AS (" + SECTOR_DAILY_SERIES_SQL + ") SELECT sector_name, "
    "CAST(date_trunc('week', price_date) AS DATE) AS week_start, count(sector_return) AS n_days, "
    "product(1 + sector_return) - 1 AS week_return, stddev_samp(sector_return) * sqrt(252) AS week_volatility "
    "FROM s WHERE sector_return IS NOT NULL GROUP BY ALL"
)
