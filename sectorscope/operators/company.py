"""Company reference data joined to the clean bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.operators.bars import CLEAN_BARS_SQL
from sectorscope.operators.features import PERIOD_SQL, period_bars


def latest_companies(companies: DataFrame) -> DataFrame:
    """One snapshot per symbol: the latest ``updated_at``, then the largest share count."""
    best = F.max(F.struct("updated_at", "shares_outstanding", "company_name")).alias("best")
    return companies.groupBy("symbol").agg(best).select(
        "symbol", "best.company_name", "best.shares_outstanding"
    )


def company_enrichment(raw: DataFrame, companies: DataFrame, as_of) -> DataFrame:
    """Each clean bar of the period (all symbols) with company name, shares and market cap.

    Bars without a company keep their row with NULL company columns.  The
    company side holds one row per symbol and is broadcast by adaptive
    execution when small.
    """
    bars = period_bars(raw, None, as_of)
    joined = bars.join(latest_companies(companies), "symbol", "left")
    return joined.select(
        "symbol",
        "price_date",
        "close_price",
        "company_name",
        "shares_outstanding",
        (F.col("close_price") * F.col("shares_outstanding")).alias("market_cap"),
    )


# Reference statement in DuckDB SQL (as_of 2025-01-01).
COMPANY_ENRICHMENT_SQL = (
    "WITH c AS (SELECT symbol, arg_max_null(company_name, (updated_at, shares_outstanding, company_name)) AS company_name, "
    "arg_max_null(shares_outstanding, (updated_at, shares_outstanding, company_name)) AS shares_outstanding "
    "FROM companies GROUP BY 1), b AS (" + CLEAN_BARS_SQL + ") "
    "SELECT b.symbol, b.price_date, b.close_price, c.company_name, c.shares_outstanding, "
    "b.close_price * c.shares_outstanding AS market_cap FROM b LEFT JOIN c USING (symbol) WHERE " + PERIOD_SQL
)
