"""What each stock adds to its sector: contributions and size-weighted returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import pearson
from sectorscope.operators.bars import CLEAN_BARS_SQL
from sectorscope.operators.company import COMPANY_ENRICHMENT_SQL, latest_companies
from sectorscope.operators.features import ALL_SYMBOL_RETURNS_SQL, SYMBOL_FEATURES_SQL, by_symbol
from sectorscope.operators.sectors import SECTOR_DAILY_SERIES_SQL, sector_daily_returns
from sectorscope.operators.universe import DIM_SECTORS_SQL, SECTOR_UNIVERSE_SQL, sector_orders


def member_contribution(features: DataFrame, members: DataFrame) -> DataFrame:
    """Each member's share of its sector's summed daily returns, with the days it had a return.

    A day's return counts divided by the members with a return that day, so a
    sector's contributions add up to the sum of its equal-weight returns.  The
    member counts come from a small sector-day aggregate joined back, so no
    task gathers all members of a sector.
    """
    returns = features.where(F.col("daily_return").isNotNull()).select("symbol", "price_date", "daily_return")
    counts = sector_daily_returns(features, members).select("sector_name", "price_date", "n_members")
    rows = returns.join(members.select("symbol", "sector_name"), "symbol").join(counts, ["sector_name", "price_date"])
    return rows.groupBy("sector_name", "symbol").agg(
        F.count("*").alias("n_days"), F.sum(F.col("daily_return") / F.col("n_members")).alias("contribution")
    )


def money_flow(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Monthly traded value of each sector, its share of all sectors, and the net flow of rising over falling bars.

    ``bars`` has ``close_price``, ``volume`` and ``daily_return``.  Bars without a
    return or with a zero one count only in the traded value.
    """
    value = F.col("close_price") * F.col("volume")
    by_sector = (
        bars.select("symbol", F.trunc("price_date", "month").alias("month_start"), value.alias("value"), F.signum("daily_return").alias("direction"))
        .join(members.select("symbol", "sector_name").distinct(), "symbol")
        .groupBy("sector_name", "month_start")
        .agg(F.sum("value").alias("traded_value"), F.coalesce(F.sum(F.col("value") * F.col("direction")), F.lit(0.0)).alias("net_value"))
    )
    market = F.sum("traded_value").over(Window.partitionBy("month_start"))  # one row per sector
    return by_sector.select(
        "sector_name", "month_start", "traded_value",
        (F.col("traded_value") / market).alias("market_share"), (F.col("net_value") / F.col("traded_value")).alias("net_flow"),
    )


def sector_fit(returns: DataFrame, members: DataFrame, dim: DataFrame, min_days: int = 30) -> DataFrame:
    """The sector whose other members' mean return each stock follows most closely, beside its own sector.

    A member's own return is taken out of its sector's daily sum, so no pairs of
    stocks are formed.  Taking it out leaves rounding errors around 1e-17; the means
    are rounded above them, so that a constant sector counts as constant.
    """
    returns = returns.where(F.col("daily_return").isNotNull()).select("symbol", "price_date", "daily_return")
    belongs = members.select("symbol", "sector_name").distinct()
    days = returns.join(belongs, "symbol").groupBy("sector_name", "price_date").agg(
        F.sum("daily_return").alias("total"), F.count("*").alias("n")
    )
    own = F.col("member").isNotNull()
    others = F.try_divide(F.col("total") - F.when(own, F.col("daily_return")).otherwise(0.0), F.col("n") - own.cast("long"))
    pairs = (
        returns.join(days, "price_date")
        .join(belongs.withColumn("member", F.lit(True)), ["symbol", "sector_name"], "left")
        .select("symbol", "sector_name", "daily_return", F.round(others, 15).alias("others"))
    )
    fits = (
        pairs.groupBy("symbol", "sector_name")
        .agg(F.count("others").alias("n_days"), pearson("daily_return", "others").alias("correlation"))
        .where((F.col("n_days") >= min_days) & F.col("correlation").isNotNull())
        .join(sector_orders(members), "sector_name")
        .join(dim.select("symbol", F.col("sector_name").alias("own_sector")), "symbol", "left")
    )
    rank = F.struct(-F.round("correlation", 9), "sector_order", "sector_name", "correlation")
    return fits.groupBy("symbol", F.col("own_sector").alias("sector_name")).agg(
        F.max(F.when(fits.sector_name == F.col("own_sector"), F.col("correlation"))).alias("sector_correlation"), F.min(rank).alias("best")
    ).select("symbol", "sector_name", "sector_correlation", F.col("best.sector_name").alias("best_sector"), F.col("best.correlation").alias("best_correlation"))


def cap_weighted_returns(features: DataFrame, members: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily sector return weighted by market value, beside the equal-weight return.

    A member weighs its previous close times its shares outstanding, the value
    its return starts from.  Members without a return or a positive weight count
    only in the equal-weight return.
    """
    priced = features.select("symbol", "price_date", "daily_return", F.lag("close_price").over(by_symbol()).alias("start_price"))
    weight = F.col("start_price") * F.col("shares_outstanding")
    weighted = (
        priced.join(latest_companies(companies).select("symbol", "shares_outstanding"), "symbol", "left")
        .withColumn("weight", F.when(F.col("daily_return").isNotNull() & (weight > 0), weight))
        .join(members.select("symbol", "sector_name"), "symbol")
    )
    return weighted.groupBy("sector_name", "price_date").agg(
        F.count("weight").alias("n_weighted"),
        F.try_divide(F.sum(F.col("weight") * F.col("daily_return")), F.sum("weight")).alias("cap_weighted_return"),
        F.avg("daily_return").alias("equal_weighted_return"),
    )


# Reference statements in DuckDB SQL (as_of 2025-01-01).

MEMBER_CONTRIBUTION_SQL = (
    "WITH f AS (" + SYMBOL_FEATURES_SQL + "), s AS (" + SECTOR_DAILY_SERIES_SQL + "), m AS (" + SECTOR_UNIVERSE_SQL + ") "
    "SELECT m.sector_name, f.symbol, count(*) AS n_days, sum(f.daily_return / s.n_members) AS contribution "
    "FROM f JOIN m USING (symbol) JOIN s ON s.sector_name = m.sector_name AND s.price_date = f.price_date "
    "WHERE f.daily_return IS NOT NULL GROUP BY ALL"
)

SECTOR_CAP_WEIGHTED_RETURNS_SQL = (
    "WITH f AS (" + SYMBOL_FEATURES_SQL + "), s AS (" + SECTOR_DAILY_SERIES_SQL + "), m AS (" + SECTOR_UNIVERSE_SQL + "), "
    "e AS (SELECT symbol, price_date, lag(market_cap) OVER (PARTITION BY symbol ORDER BY price_date) AS weight "
    "FROM (" + COMPANY_ENRICHMENT_SQL + ")), "
    "w AS (SELECT m.sector_name, f.price_date, f.daily_return, e.weight FROM f JOIN m USING (symbol) "
    "JOIN e ON e.symbol = f.symbol AND e.price_date = f.price_date WHERE f.daily_return IS NOT NULL AND e.weight > 0), "
    "g AS (SELECT sector_name, price_date, count(*) AS n, sum(weight * daily_return) / sum(weight) AS r FROM w GROUP BY ALL) "
    "SELECT s.sector_name, s.price_date, coalesce(g.n, 0) AS n_weighted, g.r AS cap_weighted_return, "
    "s.sector_return AS equal_weighted_return FROM s LEFT JOIN g USING (sector_name, price_date)"
)

SECTOR_MONEY_FLOW_SQL = (
    "WITH c AS (" + CLEAN_BARS_SQL + "), m AS (SELECT DISTINCT symbol, sector_name FROM (" + SECTOR_UNIVERSE_SQL + ")), "
    "r AS (SELECT symbol, price_date, close_price * volume AS value, "
    "close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY price_date) - 1 AS r FROM c), "
    "s AS (SELECT sector_name, CAST(date_trunc('month', price_date) AS DATE) AS month_start, sum(value) AS traded_value, "
    "coalesce(sum(value) FILTER (WHERE r > 0), 0) - coalesce(sum(value) FILTER (WHERE r < 0), 0) AS net FROM r JOIN m USING (symbol) GROUP BY ALL) "
    "SELECT sector_name, month_start, traded_value, traded_value / sum(traded_value) OVER (PARTITION BY month_start) AS market_share, "
    "net / traded_value AS net_flow FROM s"
)

# Each stock against every sector, whose other members are averaged anew for it.
SECTOR_FIT_SQL = (
    "WITH r AS (SELECT * FROM (" + ALL_SYMBOL_RETURNS_SQL + ") WHERE daily_return IS NOT NULL), u AS (" + SECTOR_UNIVERSE_SQL + "), "
    "m AS (SELECT DISTINCT symbol, sector_name FROM u), o AS (SELECT sector_name, min(sector_order) AS sector_order FROM u GROUP BY 1), "
    "p AS (SELECT s.symbol, m.sector_name, s.price_date, any_value(s.daily_return) AS x, avg(t.daily_return) AS y "
    "FROM r s JOIN r t ON s.price_date = t.price_date AND s.symbol <> t.symbol JOIN m ON m.symbol = t.symbol GROUP BY ALL), "
    "c AS (SELECT symbol, sector_name, corr(x, y) AS c FROM p GROUP BY ALL "
    "HAVING count(*) >= 30 AND min(x) < max(x) AND max(y) - min(y) > 1e-15), "
    "k AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY round(c, 9) DESC, sector_order, sector_name) AS place FROM c JOIN o USING (sector_name)) "
    "SELECT k.symbol, d.sector_name, own.c AS sector_correlation, k.sector_name AS best_sector, k.c AS best_correlation FROM k "
    "LEFT JOIN (" + DIM_SECTORS_SQL + ") d ON d.symbol = k.symbol LEFT JOIN c own ON own.symbol = k.symbol AND own.sector_name = d.sector_name WHERE place = 1"
)
