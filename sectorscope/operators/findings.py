"""Rankings, the six headline findings and the executive summary.

All inputs here are sector-level tables (one row per sector or per pair of
sectors), so sorting them whole is cheap; top-1 picks are ``orderBy().limit(1)``,
which Spark runs as a bounded top-k.  Ties follow declaration order: the
first declared sector wins a maximum or minimum, the last declared loses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.operators.correlation import SECTOR_CORRELATIONS_SQL
from sectorscope.operators.sectors import SECTOR_METRICS_SQL

# Rank given to a missing Sharpe ratio when picking the best one.
MISSING_SHARPE_RANK = -999.0


def sector_ranking(metrics: DataFrame) -> DataFrame:
    """Sectors by one-year total return, highest first, NULL last; ties by declaration order."""
    w = Window.orderBy(F.desc_nulls_last("total_return_1y"), "sector_order", "sector_name")
    return metrics.select(
        F.row_number().over(w).cast("int").alias("rank_no"), "sector_name", "total_return_1y"
    )


def top_performer(metrics: DataFrame) -> DataFrame:
    return (
        metrics.where(F.col("total_return_1y").isNotNull())
        .orderBy(F.desc("total_return_1y"), "sector_order", "sector_name")
        .limit(1)
        .select("sector_name", "total_return_1y")
    )


def worst_performer(metrics: DataFrame) -> DataFrame:
    return (
        metrics.where(F.col("total_return_1y").isNotNull())
        .orderBy(F.asc("total_return_1y"), F.desc("sector_order"), F.desc("sector_name"))
        .limit(1)
        .select("sector_name", "total_return_1y")
    )


def least_volatile(metrics: DataFrame) -> DataFrame:
    return (
        metrics.where(F.col("volatility_1y").isNotNull())
        .orderBy(F.asc("volatility_1y"), "sector_order", "sector_name")
        .limit(1)
        .select("sector_name", "volatility_1y")
    )


def best_sharpe(metrics: DataFrame) -> DataFrame:
    """Highest Sharpe ratio, a missing ratio ranking as -999 but reported as missing."""
    key = F.coalesce(F.col("sharpe_ratio"), F.lit(MISSING_SHARPE_RANK))
    return metrics.orderBy(key.desc(), "sector_order", "sector_name").limit(1).select(
        "sector_name", "sharpe_ratio"
    )


def distinct_pairs(pairs: DataFrame, orders: DataFrame) -> DataFrame:
    """Each unordered pair of different sectors once, ``sector_a`` declared first, with a correlation."""
    a = orders.select(F.col("sector_name").alias("sector_a"), F.col("sector_order").alias("order_a"))
    b = orders.select(F.col("sector_name").alias("sector_b"), F.col("sector_order").alias("order_b"))
    labelled = pairs.join(a, "sector_a").join(b, "sector_b")
    first = (F.col("order_a") < F.col("order_b")) | (
        (F.col("order_a") == F.col("order_b")) & (F.col("sector_a") < F.col("sector_b"))
    )
    return labelled.where(first & F.col("correlation").isNotNull())


def highest_correlation(pairs: DataFrame, orders: DataFrame) -> DataFrame:
    return (
        distinct_pairs(pairs, orders)
        .orderBy(F.desc("correlation"), "order_a", "sector_a", "order_b", "sector_b")
        .limit(1)
        .select("sector_a", "sector_b", "correlation")
    )


def lowest_correlation(pairs: DataFrame, orders: DataFrame) -> DataFrame:
    """The lowest signed correlation (not the weakest in absolute value)."""
    return (
        distinct_pairs(pairs, orders)
        .orderBy(F.asc("correlation"), "order_a", "sector_a", "order_b", "sector_b")
        .limit(1)
        .select("sector_a", "sector_b", "correlation")
    )


def insights(metrics: DataFrame, pairs: DataFrame, orders: DataFrame) -> DataFrame:
    """The six findings in exactly one row; a finding without a row leaves its fields NULL.

    The findings are stacked as tagged rows and folded by one global
    aggregation, which yields a row even when every finding is empty.
    """
    def tagged(df, kind, a, b, v):
        return df.select(
            F.lit(kind).alias("kind"),
            F.col(a).alias("a"),
            (F.col(b) if b else F.lit(None).cast("string")).alias("b"),
            F.col(v).cast("double").alias("v"),
        )

    stacked = (
        tagged(top_performer(metrics), "top", "sector_name", None, "total_return_1y")
        .unionByName(tagged(worst_performer(metrics), "worst", "sector_name", None, "total_return_1y"))
        .unionByName(tagged(least_volatile(metrics), "calm", "sector_name", None, "volatility_1y"))
        .unionByName(tagged(best_sharpe(metrics), "sharpe", "sector_name", None, "sharpe_ratio"))
        .unionByName(tagged(highest_correlation(pairs, orders), "high", "sector_a", "sector_b", "correlation"))
        .unionByName(tagged(lowest_correlation(pairs, orders), "low", "sector_a", "sector_b", "correlation"))
    )

    def pick(kind, field):
        return F.max(F.when(F.col("kind") == kind, F.col(field)))

    return stacked.agg(
        pick("top", "a").alias("top_sector"),
        pick("top", "v").alias("top_return"),
        pick("worst", "a").alias("worst_sector"),
        pick("worst", "v").alias("worst_return"),
        pick("calm", "a").alias("calm_sector"),
        pick("calm", "v").alias("calm_volatility"),
        pick("sharpe", "a").alias("sharpe_sector"),
        pick("sharpe", "v").alias("sharpe_value"),
        pick("high", "a").alias("high_a"),
        pick("high", "b").alias("high_b"),
        pick("high", "v").alias("high_corr"),
        pick("low", "a").alias("low_a"),
        pick("low", "b").alias("low_b"),
        pick("low", "v").alias("low_corr"),
    )


def _pct(x, signed: bool):
    fmt = "%+.2f%%" if signed else "%.2f%%"
    return F.when(x.isNotNull(), F.format_string(fmt, F.round(x * F.lit(100.0), 2))).otherwise("n/a")


def _num(x):
    return F.when(x.isNotNull(), F.format_string("%.2f", F.round(x, 2))).otherwise("n/a")


def executive_summary(metrics: DataFrame, found: DataFrame) -> DataFrame:
    """Report text rows: (section, line_no, text).

    Sections: performance (best, worst), risk (least volatile, best Sharpe),
    correlation (highest, lowest pair) and one line per sector in
    declaration order.  A missing finding gives no line.
    """
    f = found
    lines = [
        ("performance", 1, "top_sector", F.concat(_pct(F.col("top_return"), True), F.lit(" over the year put "), "top_sector", F.lit(" ahead of all other sectors."))),
        ("performance", 2, "worst_sector", F.concat("worst_sector", F.lit(" came last with "), _pct(F.col("worst_return"), True), F.lit("."))),
        ("risk", 1, "calm_sector", F.concat(F.lit("The steadiest returns were those of "), "calm_sector", F.lit(", at an annual volatility of "), _pct(F.col("calm_volatility"), False), F.lit("."))),
        ("risk", 2, "sharpe_sector", F.concat("sharpe_sector", F.lit(" paid best for its risk: its Sharpe ratio is "), _num(F.col("sharpe_value")), F.lit("."))),
        ("correlation", 1, "high_a", F.concat("high_a", F.lit(" and "), "high_b", F.lit(" moved most alike (correlation "), _num(F.col("high_corr")), F.lit(")."))),
        ("correlation", 2, "low_a", F.concat(F.lit("To diversify, pair "), "low_a", F.lit(" with "), "low_b", F.lit(", whose correlation of "), _num(F.col("low_corr")), F.lit(" is the lowest."))),
    ]
    # One pass over the findings row: each present finding becomes one line.
    entries = F.array(
        *[
            F.when(
                F.col(present).isNotNull(),
                F.struct(F.lit(section).alias("section"), F.lit(no).cast("int").alias("line_no"), text.alias("text")),
            )
            for section, no, present, text in lines
        ]
    )
    found_lines = f.select(F.explode(entries).alias("e")).where(F.col("e").isNotNull()).select("e.*")
    w = Window.orderBy("sector_order", "sector_name")
    per_sector = metrics.select(
        F.lit("sectors").alias("section"),
        F.row_number().over(w).cast("int").alias("line_no"),
        F.concat(
            F.col("sector_name"),
            F.lit(" returned "), _pct(F.col("total_return_1y"), True),
            F.lit(" at "), _pct(F.col("volatility_1y"), False),
            F.lit(" volatility, a Sharpe ratio of "), _num(F.col("sharpe_ratio")), F.lit("."),
        ).alias("text"),
    )
    return found_lines.unionByName(per_sector)


# Reference statements in DuckDB SQL (as_of 2025-01-01).

_METRICS_CTE_SQL = "WITH m AS (" + SECTOR_METRICS_SQL + ") "

SECTOR_RANKING_SQL = (
    _METRICS_CTE_SQL + "SELECT CAST(row_number() OVER (ORDER BY total_return_1y DESC NULLS LAST, sector_order, "
    "sector_name) AS INTEGER) AS rank_no, sector_name, total_return_1y FROM m"
)

TOP_PERFORMER_SQL = (
    _METRICS_CTE_SQL + "SELECT sector_name, total_return_1y FROM m WHERE total_return_1y IS NOT NULL "
    "ORDER BY total_return_1y DESC, sector_order, sector_name LIMIT 1"
)

WORST_PERFORMER_SQL = (
    _METRICS_CTE_SQL + "SELECT sector_name, total_return_1y FROM m WHERE total_return_1y IS NOT NULL "
    "ORDER BY total_return_1y ASC, sector_order DESC, sector_name DESC LIMIT 1"
)

LEAST_VOLATILE_SQL = (
    _METRICS_CTE_SQL + "SELECT sector_name, volatility_1y FROM m WHERE volatility_1y IS NOT NULL "
    "ORDER BY volatility_1y ASC, sector_order, sector_name LIMIT 1"
)

BEST_SHARPE_SQL = (
    _METRICS_CTE_SQL + "SELECT sector_name, sharpe_ratio FROM m "
    "ORDER BY coalesce(sharpe_ratio, -999) DESC, sector_order, sector_name LIMIT 1"
)

_PAIRS_CTE_SQL = (
    "WITH c AS (" + SECTOR_CORRELATIONS_SQL + "), o AS (SELECT sector_name, sector_order FROM ("
    + SECTOR_METRICS_SQL + ")), "
    "p AS (SELECT c.*, oa.sector_order AS order_a, ob.sector_order AS order_b FROM c "
    "JOIN o oa ON oa.sector_name = c.sector_a JOIN o ob ON ob.sector_name = c.sector_b "
    "WHERE c.correlation IS NOT NULL AND (oa.sector_order < ob.sector_order OR "
    "(oa.sector_order = ob.sector_order AND c.sector_a < c.sector_b))) "
)

HIGHEST_CORRELATION_SQL = (
    _PAIRS_CTE_SQL + "SELECT sector_a, sector_b, correlation FROM p "
    "ORDER BY correlation DESC, order_a, sector_a, order_b, sector_b LIMIT 1"
)

LOWEST_CORRELATION_SQL = (
    _PAIRS_CTE_SQL + "SELECT sector_a, sector_b, correlation FROM p "
    "ORDER BY correlation ASC, order_a, sector_a, order_b, sector_b LIMIT 1"
)

INSIGHTS_SQL = (
    "SELECT t.sector_name AS top_sector, t.total_return_1y AS top_return, "
    "w.sector_name AS worst_sector, w.total_return_1y AS worst_return, "
    "v.sector_name AS calm_sector, v.volatility_1y AS calm_volatility, "
    "s.sector_name AS sharpe_sector, s.sharpe_ratio AS sharpe_value, "
    "h.sector_a AS high_a, h.sector_b AS high_b, h.correlation AS high_corr, "
    "l.sector_a AS low_a, l.sector_b AS low_b, l.correlation AS low_corr "
    "FROM (SELECT 1) one "
    "LEFT JOIN (" + TOP_PERFORMER_SQL + ") t ON TRUE "
    "LEFT JOIN (" + WORST_PERFORMER_SQL + ") w ON TRUE "
    "LEFT JOIN (" + LEAST_VOLATILE_SQL + ") v ON TRUE "
    "LEFT JOIN (" + BEST_SHARPE_SQL + ") s ON TRUE "
    "LEFT JOIN (" + HIGHEST_CORRELATION_SQL + ") h ON TRUE "
    "LEFT JOIN (" + LOWEST_CORRELATION_SQL + ") l ON TRUE"
)
