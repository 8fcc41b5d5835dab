"""Cross-sector return correlations.

The daily sector returns are pivoted into a dates x sectors panel (one row
per date, one column per sector), each row gives one entry per pair of sectors,
and the entries are grouped by pair.  Pairs without shared days have entries
too, so no cross join is needed to list them.  The panel's size depends on
neither the number of symbols nor the bar count; the sector list itself (a
handful of names) is read once to name the columns.

Each unordered pair is computed once and mirrored, so the result is exactly
symmetric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.columns import pearson
from sectorscope.operators.sectors import SECTOR_DAILY_SERIES_SQL, sector_list


def _panel(daily: DataFrame, names: list[str]) -> DataFrame:
    slots = [f"s{i}" for i in range(len(names))]
    panel = daily.groupBy("price_date").pivot("sector_name", names).agg(F.first("sector_return"))
    return panel.toDF("price_date", *slots)


def sector_correlations(daily: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Pearson correlation and shared-day count for every ordered pair of sectors.

    ``daily`` holds (sector_name, sector_order, price_date, sector_return).
    Days where either side is NULL are skipped pairwise; a constant side or
    fewer than two shared days gives a NULL correlation.
    """
    names = names if names is not None else sector_list(daily)
    panel = _panel(daily, names)
    if not names:
        return daily.sparkSession.createDataFrame(
            [], "sector_a string, sector_b string, n_days bigint, correlation double"
        )
    pairs = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"s{i}").alias("x"), F.col(f"s{j}").alias("y"))
        for i, a in enumerate(names)
        for j, b in enumerate(names)
        if i <= j
    ]
    stats = panel.select(F.explode(F.array(*pairs)).alias("p")).groupBy("p.a", "p.b").agg(
        F.count_if(F.col("p.x").isNotNull() & F.col("p.y").isNotNull()).alias("n_days"),
        pearson("p.y", "p.x").alias("correlation"),
    )
    one_way = F.struct(F.col("a").alias("sector_a"), F.col("b").alias("sector_b"))
    other_way = F.struct(F.col("b").alias("sector_a"), F.col("a").alias("sector_b"))
    sides = F.when(F.col("a") == F.col("b"), F.array(one_way)).otherwise(F.array(one_way, other_way))
    return stats.select(F.explode(sides).alias("side"), "n_days", "correlation").select("side.*", "n_days", "correlation")


def correlation_matrix(pairs: DataFrame, names: list[str]) -> DataFrame:
    """The pairs as a square matrix: a ``sector`` column, then one column per sector, rows in declaration order."""
    order = {n: i for i, n in enumerate(names)}
    rank = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return (
        pairs.groupBy("sector_a")
        .pivot("sector_b", names)
        .agg(F.first("correlation"))
        .withColumn("_pos", rank[F.col("sector_a")])
        .orderBy("_pos")
        .drop("_pos")
        .withColumnRenamed("sector_a", "sector")
    )


# Reference statement in DuckDB SQL (as_of 2025-01-01).  DuckDB's corr gives NaN
# for a constant side, mapped to NULL here.
SECTOR_CORRELATIONS_SQL = (
    "WITH s AS (" + SECTOR_DAILY_SERIES_SQL + "), "
    "names AS (SELECT DISTINCT sector_name FROM s), "
    "pairs AS (SELECT a.sector_name AS sector_a, b.sector_name AS sector_b FROM names a, names b), "
    "joined AS (SELECT x.sector_name AS sector_a, y.sector_name AS sector_b, x.sector_return AS rx, "
    "y.sector_return AS ry FROM s x JOIN s y ON x.price_date = y.price_date "
    "WHERE x.sector_return IS NOT NULL AND y.sector_return IS NOT NULL), "
    "stats AS (SELECT sector_a, sector_b, count(*) AS n, regr_sxy(ry, rx) AS sxy, regr_sxx(ry, rx) AS sxx, "
    "regr_syy(ry, rx) AS syy FROM joined GROUP BY ALL) "
    "SELECT p.sector_a, p.sector_b, coalesce(n, 0) AS n_days, "
    "CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END "
    "AS correlation FROM pairs p LEFT JOIN stats USING (sector_a, sector_b)"
)
