"""How late and revised bars changed the sector metrics first reported at each month end.

A month's figures are first computed from the rows landed by its ``as_of``, and
later again from all rows.  Nearly every bar has landed by the first month end
after it, so both computations mostly agree.  The bars are therefore kept once per
month end from which they were visible, and only the windows of symbols with a row
that landed after an ``as_of`` are computed a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import LOOKBACK_DAYS, PRIMARY_FEED, utc_day
from sectorscope.operators.bars import TIE_ORDER_SQL, USABLE_ROWS_SQL, usable_bars
from sectorscope.operators.sectors import metric_columns
from sectorscope.operators.universe import SECTOR_UNIVERSE_SQL
from sectorscope.plans.rolling import ROLLING_SECTOR_METRICS_SQL, member_returns, window_as_ofs

NEVER = "9999-12-01"  # visible at no month end: rows without a landing time


def bar_versions(raw: DataFrame, members: DataFrame) -> DataFrame:
    """The preferred bar per (symbol, price_date) among the rows first visible at the same month start, ``visible_from``.

    A later version only counts where it beats the earlier ones, so the bar known
    at an ``as_of`` is the greatest ``bar`` of the versions visible by then.
    """
    landed = utc_day("created_at")
    month = F.trunc(landed, "month")
    visible = F.coalesce(F.when(month == landed, landed).otherwise(F.add_months(month, 1)), F.lit(NEVER).cast("date"))
    bar = F.struct((F.col("source") == PRIMARY_FEED).alias("primary"), "created_at", "close_price")
    return (
        usable_bars(raw).join(members.select("symbol").distinct(), "symbol", "left_semi")
        .groupBy("symbol", "price_date", visible.alias("visible_from")).agg(F.max(bar).alias("bar"))
    )


def sector_metrics_restatement(versions: DataFrame, members: DataFrame, as_ofs: DataFrame) -> DataFrame:
    """First and final one-year metrics per (as_of, sector), with the number of member bars that differ.

    ``versions`` comes from :func:`bar_versions`; it is read several times, so pass a
    stored table.  The first figures are NULL for a sector that had no bar by then.
    """
    sectors = members.select("symbol", "sector_name")
    # Windows to compute again: those holding a bar that had a version not yet visible.
    late = (
        versions.select("symbol", "visible_from", F.explode(window_as_ofs()).alias("as_of"))
        .where("as_of < visible_from").select("symbol", "as_of").distinct()
    )
    redone = late.groupBy("symbol").agg(F.collect_set("as_of").alias("redone"))  # at most one entry per month

    final_bars = versions.groupBy("symbol", "price_date").agg(F.max("bar")["close_price"].alias("close_price"))
    r = F.when(F.col("as_of") <= F.col("last_as_of"), F.col("r"))
    known = ~F.coalesce(F.array_contains("redone", F.col("as_of")), F.lit(False))
    final = (
        member_returns(final_bars).join(redone, "symbol", "left").join(sectors, "symbol")
        .select("*", F.explode(window_as_ofs()).alias("as_of"))
        .select("as_of", "sector_name", "price_date", r.alias("final_r"), F.when(known, r).alias("first_r"), known.alias("known"), F.lit(0).alias("changed"))
    )

    seen = F.when(F.col("visible_from") <= F.col("as_of"), F.col("bar"))
    in_window = (F.col("price_date") < F.col("as_of")) & (F.col("price_date") >= F.date_sub("as_of", LOOKBACK_DAYS))
    bars = (
        versions.join(late, "symbol").where(in_window).groupBy("as_of", "symbol", "price_date")
        .agg(F.max("bar")["close_price"].alias("final_close"), F.max(seen)["close_price"].alias("close"))
    )
    earlier = Window.partitionBy("as_of", "symbol").orderBy("price_date").rowsBetween(Window.unboundedPreceding, -1)
    again = bars.select(
        "as_of", "symbol", "price_date",
        (F.try_divide(F.col("close"), F.last("close", ignorenulls=True).over(earlier)) - 1).alias("first_r"),
        F.col("close").isNotNull().alias("known"),
        (~F.col("close").eqNullSafe(F.col("final_close"))).cast("int").alias("changed"),
    ).join(sectors, "symbol")

    columns = ["as_of", "sector_name", "price_date", "final_r", "first_r", "known", "changed"]
    daily = (
        final.unionByName(again.withColumn("final_r", F.lit(None).cast("double")).select(*columns))
        .join(as_ofs, "as_of", "left_semi")
        .groupBy("as_of", "sector_name", "price_date")
        .agg(F.avg("final_r").alias("final_r"), F.avg("first_r").alias("first_r"), F.max("known").alias("known"), F.sum("changed").alias("changed"))
    )
    reports = daily.select(
        "as_of", "sector_name", "price_date", "changed",
        F.inline(F.array(
            F.struct(F.lit("final").alias("report"), F.lit(True).alias("present"), F.col("final_r").alias("sector_return")),
            F.struct(F.lit("first").alias("report"), F.col("known").alias("present"), F.col("first_r").alias("sector_return")),
        )),
    ).where("present")
    metrics = reports.groupBy("as_of", "sector_name", "report").agg(*metric_columns(), F.sum("changed").alias("n_changed"))
    of = lambda report, name: F.max(F.when(F.col("report") == report, F.col(name)))
    names = {"return": "total_return_1y", "volatility": "volatility_1y", "sharpe": "sharpe_ratio"}
    n_changed = of("final", "n_changed")
    pairs = []
    for short, name in names.items():  # without a changed bar the figures are the same, to the last digit
        pairs.append(F.when(n_changed == 0, of("final", name)).otherwise(of("first", name)).alias(f"first_{short}"))
        pairs.append(of("final", name).alias(f"final_{short}"))
    return metrics.groupBy("as_of", "sector_name").agg(n_changed.alias("n_changed"), *pairs)


# Reference statement in DuckDB SQL: the bars known at each as_of picked and measured separately.
SECTOR_METRICS_RESTATEMENT_SQL = (
    "WITH final AS (" + ROLLING_SECTOR_METRICS_SQL + "), members AS (" + SECTOR_UNIVERSE_SQL + "), "
    "u AS (SELECT * FROM (" + USABLE_ROWS_SQL + ") x WHERE symbol IN (SELECT symbol FROM members)), "
    "a AS (SELECT DISTINCT as_of FROM final), "
    "c AS (SELECT a.as_of, u.*, CAST(created_at AT TIME ZONE 'UTC' AS DATE) <= a.as_of AS landed FROM u JOIN a "
    "ON price_date >= as_of - INTERVAL 365 DAY AND price_date < as_of), "
    "k AS (SELECT * FROM c WHERE landed QUALIFY row_number() OVER (PARTITION BY as_of, symbol, price_date "
    "ORDER BY (source = 'feed_a') DESC, created_at DESC, close_price DESC, " + TIE_ORDER_SQL + ") = 1), "
    "f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY as_of, symbol, price_date "
    "ORDER BY (source = 'feed_a') DESC, created_at DESC, close_price DESC, " + TIE_ORDER_SQL + ") = 1), "
    "n AS (SELECT f.as_of, m.sector_name, count(*) FILTER (k.close_price IS DISTINCT FROM f.close_price) AS n_changed "
    "FROM f LEFT JOIN k USING (as_of, symbol, price_date) JOIN members m ON m.symbol = f.symbol GROUP BY ALL), "
    "r AS (SELECT *, close_price / lag(close_price) OVER (PARTITION BY as_of, symbol ORDER BY price_date) - 1 AS r FROM k), "
    "d AS (SELECT r.as_of, m.sector_name, r.price_date, avg(r.r) AS sr FROM r JOIN members m USING (symbol) GROUP BY ALL), "
    "first AS (SELECT as_of, sector_name, CASE WHEN arg_max_null(sr, price_date) IS NOT NULL THEN product(1 + sr) - 1 END "
    "AS total_return_1y, stddev_samp(sr) * sqrt(252) AS volatility_1y, "
    "avg(sr) * 252 / NULLIF(stddev_samp(sr) * sqrt(252), 0) AS sharpe_ratio FROM d GROUP BY ALL) "
    "SELECT final.as_of, final.sector_name, n_changed, first.total_return_1y AS first_return, final.total_return_1y AS final_return, "
    "first.volatility_1y AS first_volatility, final.volatility_1y AS final_volatility, "
    "first.sharpe_ratio AS first_sharpe, final.sharpe_ratio AS final_sharpe "
    "FROM final JOIN n USING (as_of, sector_name) LEFT JOIN first USING (as_of, sector_name)"
)
