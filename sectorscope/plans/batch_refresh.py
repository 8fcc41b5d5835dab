"""The weekday batch at the cost of the day's data.

A run takes in newly landed bars and what earlier runs kept: the facts, and short
summaries that the checks need.  It never reads the raw history again.  For each
landing day it reports the state right after that day:

- repeated keys: kept counts per bar key, in folders by month, give the day on
  which a key came a second time;
- unclassified symbols: each symbol is kept with the day it first landed;
- stale symbols: a usable bar keeps its symbol fresh for a few days, so only marks
  for days ahead are kept, and the others among the symbols seen are stale;
- new and revised bars: the best bar so far is followed from landing to landing,
  starting from the one in the facts.

Rejected bars go to a quarantine with their reasons.  Everything a run writes counts
from one moment on, so a stopped run leaves no trace and is done again in full.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from sectorscope.functions.columns import PRIMARY_FEED, as_date, in_window, normalize_symbol, parse_day, running, to_price, usable_bar, utc_day
from sectorscope.operators.bars import STG_STOCK_PRICES_SQL, pick_bar, window_bounds
from sectorscope.operators.features import daily_returns
from sectorscope.operators.quality import STALE_AFTER_DAYS, quality_alerts
from sectorscope.operators.sectors import sector_daily_returns, sector_metrics
from sectorscope.plans import marts
from sectorscope.plans.fact_refresh import candidate_bars, facts_around, kept_facts, write_changed_facts
from sectorscope.sources.incremental import landed_rows
from sectorscope.sources.kept_runs import KeptRuns
from sectorscope.sources.quarantine import RAW_BAR_VALIDATION_SQL, REASONS, any_reason, with_reasons
from sectorscope.sources.tables import checkpoint_root

KEY = ["symbol", "date", "source"]
COUNTS = ["n_rows", "n_rejected", "n_new", "n_revised", "n_repeated_keys", "n_unclassified", "n_stale"]

KEYS = StructType([*(StructField(c, StringType()) for c in KEY), StructField("n", LongType()), StructField("month", StringType())])
SYMBOLS = StructType([StructField("symbol", StringType()), StructField("landing_date", DateType())])
MARKS = StructType([StructField("symbol", StringType()), StructField("day", DateType())])
REPORT = StructType([StructField("landing_date", DateType()), *(StructField(c, LongType()) for c in COUNTS)])


def _per_day(rows: DataFrame, name: str, day: str = "landing_date") -> DataFrame:
    return rows.groupBy(F.col(day).alias("landing_date")).agg(F.count("*").alias(name))


def bar_changes(landings: DataFrame, known: DataFrame) -> DataFrame:
    """Landing days with the number of symbol-days that got their first fact, or another close.

    ``landings`` holds the best bar per symbol, day and landing day, ``known`` the
    facts that were there before.  A bar's landing time gives its landing day, so only
    the time is shuffled.
    """
    bar = F.struct((F.col("source") == PRIMARY_FEED).alias("primary"), "created_at", "close_price").alias("bar")
    key = Window.partitionBy("symbol", "price_date").orderBy(F.asc_nulls_first("landing_date"))
    before = known.select("symbol", "price_date", F.lit(False).alias("fresh"), bar)
    both = before.union(landings.select("symbol", "price_date", F.lit(True), bar)).repartition("symbol")
    all_bars = both.withColumn("landing_date", F.when(F.col("fresh"), utc_day("bar.created_at")))
    best = all_bars.select("landing_date", F.max("bar").over(running(key)).alias("now"), F.max("bar").over(key.rowsBetween(Window.unboundedPreceding, -1)).alias("then"))
    changed = to_price("now.close_price") != to_price("then.close_price")
    return best.where(F.col("landing_date").isNotNull()).groupBy("landing_date").agg(
        F.count_if(F.col("then").isNull()).alias("n_new"), F.count_if(changed).alias("n_revised")
    )


def repeated_keys(fresh: DataFrame, state: KeptRuns) -> DataFrame:
    """Landing days with the number of bar keys that came a second time on them.

    ``fresh`` has ``n`` rows per key and landing day.  Only months that occur in it
    are read from the kept counts; their number is bounded by the calendar.
    """
    months = [row.month for row in fresh.select("month").distinct().collect()]
    kept = state.read("keys", KEYS).where(F.col("month").isin(months))
    both = kept.select(*KEY, F.lit(None).cast("date").alias("landing_date"), "n").union(fresh.select(*KEY, "landing_date", "n"))
    upto = F.sum("n").over(running(Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("landing_date"))))
    second = both.withColumn("upto", upto).where((F.col("upto") > 1) & (F.col("upto") - F.col("n") < 2))
    return _per_day(second.where(F.col("landing_date").isNotNull()), "n_repeated_keys")


def fresh_marks(landed: DataFrame) -> DataFrame:
    """The days on which each symbol counts as fresh because of a usable bar that has landed, once per bar."""
    first, last = F.greatest("landing_date", F.date_add("price_date", 1)), F.date_add("price_date", STALE_AFTER_DAYS)
    usable = landed.withColumn("price_date", parse_day("date")).where(F.col("price_date").isNotNull() & usable_bar())
    return usable.where(first <= last).select("symbol", F.explode(F.sequence(first, last)).alias("day"))


def take_in(raw: DataFrame, sector_map: DataFrame, table: str, last_day: dt.date, first_day: dt.date | None = None) -> None:
    """Take in what landed after the last run and up to ``last_day``; days already taken in change nothing."""
    spark = raw.sparkSession
    checkpoint_root(spark)
    state = KeptRuns(spark, table)
    first_day = state.next_day() or first_day or dt.date(1970, 1, 1)
    if first_day > last_day:
        return
    landed = landed_rows(raw, first_day, last_day).withColumn("landing_date", utc_day("created_at")).checkpoint()

    checked = with_reasons(landed)
    state.write("quarantine", checked.where(any_reason()).select(*raw.columns, *REASONS))
    rows = checked.groupBy("landing_date").agg(F.count("*").alias("n_rows"), F.count_if(any_reason()).alias("n_rejected"))

    bars = pick_bar(candidate_bars(landed).withColumn("landing_date", utc_day("created_at")), ["symbol", "price_date", "landing_date"]).checkpoint()
    known = facts_around(state, bars, first_day).checkpoint()
    write_changed_facts(state, bars, known)

    month = F.when(parse_day("date").isNotNull(), F.substring("date", 1, 7)).otherwise("none")
    keys = landed.groupBy(*KEY, "landing_date").agg(F.count("*").alias("n")).withColumn("month", month).checkpoint()
    state.write("keys", keys.select(*KEYS.names), by="month")

    seen = state.read("symbols", SYMBOLS).drop("run")
    arrived = landed.groupBy("symbol").agg(F.min("landing_date").alias("landing_date")).join(seen, "symbol", "left_anti")
    symbols = seen.union(state.write("symbols", arrived))
    names = symbols.groupBy(normalize_symbol("symbol").alias("symbol")).agg(F.min("landing_date").alias("landing_date"))
    unclassified = names.join(sector_map.select(normalize_symbol("symbol").alias("symbol")), "symbol", "left_anti")

    # A mark reaches a few days ahead, so only the latest runs have some for these days.
    kept_marks = state.read("marks", MARKS, since=first_day - dt.timedelta(days=STALE_AFTER_DAYS)).drop("run")
    marks = kept_marks.where(F.col("day") >= as_date(first_day)).union(fresh_marks(landed)).distinct().checkpoint()
    state.write("marks", marks.where(F.col("day") > as_date(last_day)))

    earlier = state.read("report", REPORT)
    repeated = repeated_keys(keys, state).union(
        earlier.groupBy().agg((F.max("landing_date")).alias("landing_date"), F.max("n_repeated_keys").alias("n_repeated_keys"))
    )
    parts = [
        rows, bar_changes(bars, known), repeated, _per_day(unclassified, "n_unclassified"), _per_day(symbols, "n_symbols"),
        _per_day(marks, "n_fresh", "day"),
    ]
    days = parts[0]
    for part in parts[1:]:
        days = days.unionByName(part, allowMissingColumns=True)
    days = days.groupBy("landing_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in days.columns if c != "landing_date"])
    # One row per landing day from here on.
    so_far = running(Window.orderBy("landing_date"))
    totals = {c: F.sum(c).over(so_far) for c in ("n_repeated_keys", "n_unclassified", "n_symbols")}
    report = days.withColumns(totals).withColumn("n_stale", F.col("n_symbols") - F.col("n_fresh"))
    state.write("report", report.where((F.col("n_rows") > 0) & (F.col("landing_date") >= as_date(first_day))).select(*REPORT.names))
    state.complete(first_day, last_day)


def publish(spark: SparkSession, sector_members: DataFrame, table: str, out: str) -> dict[str, str]:
    """Write the sector metrics of the year before the last day taken in, and an alert per failed check.

    Returns the folder of each output.
    """
    state = KeptRuns(spark, table)
    as_of = state.done[-1].last_day
    start, _ = window_bounds(as_of)
    year = kept_facts(state).where((F.col("month") >= start[:7]) & in_window("price_date", as_date(as_of)))
    metrics = sector_metrics(sector_daily_returns(daily_returns(year.select("symbol", "price_date", "close_price")), sector_members))
    last = read_report(spark, table).orderBy(F.desc("landing_date")).limit(1)
    checks = [
        ("raw_bar_validation", "ERROR", "n_rejected"), ("check_unique", "ERROR", "n_repeated_keys"),
        ("check_relationships", "WARNING", "n_unclassified"), ("data_freshness", "WARNING", "n_stale"),
    ]
    counts = last.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.lit(s).alias("severity"), F.col(c).alias("n_failures")) for n, s, c in checks]))
    )
    return {
        "sector_metrics": marts.write_version(metrics, os.path.join(out, "sector_metrics")),
        "quality_alerts": marts.write_version(quality_alerts(counts), os.path.join(out, "quality_alerts")),
    }


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """One row per landing day taken in so far."""
    return KeptRuns(spark, table).read("report", REPORT).drop("run")


# Reference statement in DuckDB SQL, which looks at all rows landed so far anew for every landing day.
_LANDED_SQL = "SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS landed FROM stock_prices"
DAILY_BATCH_REFRESH_SQL = (
    "WITH p AS (" + _LANDED_SQL + "), d AS (SELECT DISTINCT landed AS day FROM p), "
    "n AS (SELECT landed AS day, count(*) AS n_rows FROM p GROUP BY 1), "
    "r AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_rejected FROM (" + RAW_BAR_VALIDATION_SQL + ") GROUP BY 1), "
    "k AS (SELECT day, count(*) AS n_repeated_keys FROM (SELECT d.day, symbol, date, source FROM d JOIN p ON p.landed <= d.day "
    "GROUP BY ALL HAVING count(*) > 1) GROUP BY 1), "
    "m AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM sector_map), "
    "u AS (SELECT d.day, count(DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))) AS n_unclassified FROM d JOIN p ON p.landed <= d.day "
    "WHERE upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) NOT IN (FROM m) GROUP BY 1), "
    "v AS (SELECT symbol, landed, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS price_date, "
    "regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND close_price > 0 AND close_price < 1e8 AND NOT isnan(close_price) AND volume > 0 AS usable FROM p), "
    "f AS (SELECT day, count(*) FILTER (WHERE last_day IS NULL OR day - last_day > 3) AS n_stale FROM ("
    "SELECT d.day, symbol, max(price_date) FILTER (WHERE usable AND price_date < d.day) AS last_day FROM d JOIN v ON v.landed <= d.day GROUP BY ALL) GROUP BY 1), "
    "b AS (SELECT symbol, price_date, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, close_price, "
    "(source = 'feed_a', ingestion_timestamp, close_price) AS choice FROM (" + STG_STOCK_PRICES_SQL + ") WHERE close_price IS NOT NULL), "
    "t AS (SELECT symbol, price_date, day, arg_max(close_price, choice) AS close_price, max(choice) AS choice FROM b GROUP BY ALL), "
    "s AS (SELECT day, arg_max(close_price, choice) OVER (PARTITION BY symbol, price_date ORDER BY day) AS now, "
    "arg_max(close_price, choice) OVER (PARTITION BY symbol, price_date ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM t), "
    "c AS (SELECT day, count(*) FILTER (WHERE before IS NULL) AS n_new, count(*) FILTER (WHERE before <> now) AS n_revised FROM s GROUP BY 1) "
    "SELECT day AS landing_date, n_rows, " + ", ".join(f"coalesce({c}, 0) AS {c}" for c in COUNTS[1:]) + " FROM n "
    "LEFT JOIN r USING (day) LEFT JOIN k USING (day) LEFT JOIN u USING (day) LEFT JOIN f USING (day) LEFT JOIN c USING (day)"
)
