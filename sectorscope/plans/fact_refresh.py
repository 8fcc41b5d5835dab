"""The daily fact table kept current: each run takes in newly landed bars and refreshes only the facts they change.

A new bar needs its symbol's last thirty facts, not the whole history: returns and
volatilities look back that far, and running sums go on from the last fact before.
A late or revised bar changes its symbol's facts from its day on.  These are
written anew, and a *cut* (symbol, first day) tells readers to skip the facts of
earlier runs from that day on.  Facts lie in folders by month, so a usual run reads
the latest months; only symbols whose recent facts do not reach back far enough
are looked up in older ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sectorscope.functions.columns import SQRT_TRADING_DAYS, parse_day, running, to_price, trailing
from sectorscope.operators.bars import pick_bar, staging_filter
from sectorscope.plans.marts import FACT_DAILY_PERFORMANCE_SQL, VOLATILITY_ROWS
from sectorscope.sources.incremental import landed_rows
from sectorscope.sources.kept_runs import KeptRuns
from sectorscope.sources.tables import checkpoint_root

RECENT_DAYS = 75  # calendar days that hold thirty trading days even with holidays and short halts

FACTS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price_date", DateType()),
        StructField("close_price", DoubleType()),
        StructField("source", StringType()),
        StructField("created_at", TimestampType()),
        StructField("row_no", LongType()),
        StructField("daily_return", DoubleType()),
        StructField("volatility_30d", DoubleType()),
        StructField("cumulative_return", DoubleType()),
        StructField("month", StringType()),
    ]
)
CUTS = StructType([StructField("symbol", StringType()), StructField("from_day", DateType())])
BAR = ["symbol", "price_date", "close_price", "source", "created_at"]


def candidate_bars(raw: DataFrame) -> DataFrame:
    """The rows of ``raw`` that may become facts, with the day parsed and the close as landed."""
    usable = raw.where(staging_filter() & to_price("close_price").isNotNull())
    return usable.select("symbol", parse_day("date").alias("price_date"), "close_price", "source", "created_at")


def kept_facts(state: KeptRuns) -> DataFrame:
    """The current facts of all completed runs, with the bar that each one was made from."""
    rows, cuts = state.read("facts", FACTS), state.read("cuts", CUTS)
    later = cuts.select(F.col("symbol").alias("cut_symbol"), "from_day", F.col("run").alias("cut_run"))
    replaced = (
        (F.col("symbol") == F.col("cut_symbol")) & (F.col("price_date") >= F.col("from_day")) & (F.col("run") < F.col("cut_run"))
    )
    return rows.join(later, replaced, "left_anti").drop("run")


def facts_around(state: KeptRuns, fresh: DataFrame, first_day: dt.date) -> DataFrame:
    """The kept facts that new bars need: at least thirty before a symbol's first new bar, and all after it."""
    facts = kept_facts(state)
    if not state.done:
        return facts
    month = (first_day - dt.timedelta(days=RECENT_DAYS)).isoformat()[:7]
    symbols = fresh.groupBy("symbol").agg(F.min("price_date").alias("first_new"))
    recent = facts.where(F.col("month") >= month).join(symbols, "symbol").checkpoint()
    reach = recent.groupBy("symbol").agg(
        F.count_if(F.col("price_date") < F.col("first_new")).alias("n_before"), F.min("row_no").alias("first_row")
    )
    reaches_back = (F.col("first_row") == 1) | (F.col("n_before") >= VOLATILITY_ROWS)
    others = symbols.join(reach.where(reaches_back), "symbol", "left_anti").checkpoint()
    recent = recent.drop("first_new")
    if others.isEmpty():
        return recent
    return recent.unionByName(facts.where(F.col("month") < month).join(others, "symbol", "left_semi"))


def changed_facts(fresh: DataFrame, known: DataFrame) -> DataFrame:
    """The facts that ``fresh`` bars add or change, given the ``known`` facts around them.

    ``fresh`` may hold several bars of a symbol and day.  ``replaces`` says whether the
    symbol had facts from ``from_day`` on.  All rows are dealt by symbol once, which
    serves the choice of a bar per day as well as the windows over a symbol's days.
    """
    kept = F.struct("source", "created_at", "close_price", "row_no", "daily_return", "cumulative_return").alias("kept")
    rows = known.select(*BAR, kept).unionByName(fresh.select(*BAR), allowMissingColumns=True).repartition("symbol")
    bars = pick_bar(rows.withColumn("kept", F.max("kept").over(Window.partitionBy("symbol", "price_date"))), ["symbol", "price_date"])
    same = F.col("kept").isNotNull()
    for name in ("source", "created_at", "close_price"):
        same = same & F.col(name).eqNullSafe(F.col(f"kept.{name}"))
    symbol = Window.partitionBy("symbol")
    w = symbol.orderBy("price_date")
    anew = F.col("price_date") >= F.col("from_day")
    price = to_price("close_price").cast("double")
    rows = (
        bars.withColumn("from_day", F.min(F.when(~same, F.col("price_date"))).over(symbol))
        .where(F.col("from_day").isNotNull())
        .withColumn("replaces", F.max(anew & F.col("kept").isNotNull()).over(symbol))
        .withColumn("before", F.lag(price).over(w))
        .withColumn("last_kept", ~anew & (F.lead("price_date").over(w) >= F.col("from_day")))
        .withColumn("daily_return", F.when(~anew, F.col("kept.daily_return")).when(F.col("before") != 0, (price - F.col("before")) / F.col("before")))
    )

    def going_on(kept: str, step: Column) -> Column:
        """A running sum that starts from the last fact that stays."""
        return F.sum(F.when(anew, step).when(F.col("last_kept"), F.col(f"kept.{kept}"))).over(running(w))

    return rows.select(
        *BAR,
        going_on("row_no", F.lit(1).cast("long")).alias("row_no"),
        "daily_return",
        (F.stddev_samp("daily_return").over(trailing(w, VOLATILITY_ROWS)) * F.lit(SQRT_TRADING_DAYS)).alias("volatility_30d"),
        going_on("cumulative_return", F.col("daily_return")).alias("cumulative_return"),
        F.date_format("price_date", "yyyy-MM").alias("month"),
        "from_day",
        "replaces",
    ).where(anew)


def write_changed_facts(state: KeptRuns, fresh: DataFrame, known: DataFrame) -> None:
    """Write the facts that ``fresh`` bars change, and the cuts they make, into the new run of ``state``."""
    changed = changed_facts(fresh, known).checkpoint()
    state.write("facts", changed.select(*FACTS.names).sortWithinPartitions("month", "symbol", "price_date"), by="month")
    state.write("cuts", changed.where("replaces").select("symbol", "from_day").distinct())


def refresh_facts(raw: DataFrame, table: str, last_day: dt.date, first_day: dt.date | None = None) -> None:
    """Take the bars that landed up to ``last_day`` into the facts at ``table``, in one run.

    A run starts after the last landing day taken in, so repeating one changes
    nothing; without any earlier run it starts at ``first_day`` or the first landing.
    """
    checkpoint_root(raw.sparkSession)
    state = KeptRuns(raw.sparkSession, table)
    first_day = state.next_day() or first_day or dt.date(1970, 1, 1)
    if first_day > last_day:
        return
    fresh = pick_bar(candidate_bars(landed_rows(raw, first_day, last_day)), ["symbol", "price_date"]).checkpoint()
    write_changed_facts(state, fresh, facts_around(state, fresh, first_day))
    state.complete(first_day, last_day)


def read_facts(spark: SparkSession, table: str, dim: DataFrame) -> DataFrame:
    """The fact table as of the last completed run, each symbol with its sector in ``dim``."""
    facts = kept_facts(KeptRuns(spark, table)).join(dim.select("symbol", "sector_name"), "symbol", "left")
    return facts.select(
        "symbol", "sector_name", "price_date", to_price("close_price").alias("close_price"), "daily_return", "volatility_30d", "cumulative_return"
    )


# Reference statement in DuckDB SQL: the full build over what had landed by 2024-12-31.
FACT_DAILY_REFRESH_SQL = FACT_DAILY_PERFORMANCE_SQL.replace(
    "FROM stock_prices", "FROM (SELECT * FROM stock_prices WHERE created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00') stock_prices"
)
