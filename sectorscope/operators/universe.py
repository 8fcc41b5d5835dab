"""Sector classification: member rows and a one-sector-per-symbol dimension.

``sector_map`` is typed by hand, so symbols are normalised (white space
trimmed, upper-cased) before any join.  The table grows with the number of
symbols but stays tiny next to the bars, so joins against it are left to
adaptive execution, which broadcasts it once its measured size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.columns import normalize_symbol


def sector_universe(sector_map: DataFrame) -> DataFrame:
    """One row per distinct (normalised symbol, sector_name, sector_order).

    A symbol classified in two sectors gives two rows and counts in both.
    """
    return (
        sector_map.select(
            normalize_symbol("symbol").alias("symbol"), "sector_name", "sector_order"
        )
        .where(F.col("symbol").isNotNull() & F.col("sector_name").isNotNull())
        .distinct()
    )


def universe_symbols(sector_map: DataFrame) -> DataFrame:
    """The distinct normalised symbols of the classification."""
    return (
        sector_map.select(normalize_symbol("symbol").alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
    )


def dim_sectors(sector_map: DataFrame) -> DataFrame:
    """Exactly one sector per normalised symbol: lowest sector_order, then smallest name."""
    best = F.min(F.struct("sector_order", "sector_name")).alias("best")
    return (
        sector_map.select(normalize_symbol("symbol").alias("symbol"), "sector_name", "sector_order")
        .where(F.col("symbol").isNotNull() & F.col("sector_name").isNotNull())
        .groupBy("symbol")
        .agg(best)
        .select("symbol", "best.sector_name", "best.sector_order")
    )


def sector_orders(members: DataFrame) -> DataFrame:
    """Declaration order of each sector: the smallest order seen for its name."""
    return members.groupBy("sector_name").agg(F.min("sector_order").alias("sector_order"))


SECTOR_UNIVERSE_SQL = """
SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
       sector_name, sector_order
FROM sector_map
WHERE symbol IS NOT NULL AND sector_name IS NOT NULL
"""

DIM_SECTORS_SQL = """
SELECT symbol, arg_min(sector_name, (sector_order, sector_name)) AS sector_name,
       min(sector_order) AS sector_order
FROM (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
             sector_name, sector_order
      FROM sector_map WHERE symbol IS NOT NULL AND sector_name IS NOT NULL)
GROUP BY symbol
"""
