"""Incremental load of landed bars into a staged table partitioned by trading day.

A run merges the rows that landed on a range of landing days into the table.
Only the trading days those rows touch are written anew, beside their previous
content, and count from the moment the run is complete.  The merge keeps, per (symbol, price_date, source), the row with the latest landing and
then the highest close — an associative and commutative choice, so runs may
come in any order, repeat, or stop midway and be rerun: the table ends the
same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from sectorscope.functions.columns import utc_day
from sectorscope.operators.bars import landing_bars
from sectorscope.sources.day_runs import days_of, merge_days, read_days
from sectorscope.sources.tables import checkpoint_root

KEY = ["symbol", "price_date", "source"]

STAGED_TABLE = StructType(
    [
        StructField("symbol", StringType()),
        StructField("source", StringType()),
        StructField("open_price", DoubleType()),
        StructField("high_price", DoubleType()),
        StructField("low_price", DoubleType()),
        StructField("close_price", DoubleType()),
        StructField("volume", LongType()),
        StructField("adjusted_close", DoubleType()),
        StructField("created_at", TimestampType()),
        StructField("price_date", DateType()),
    ]
)

COLUMNS = ["symbol", "price_date", "source", "open_price", "high_price", "low_price", "close_price", "volume", "adjusted_close", "created_at"]


def _latest(rows: DataFrame) -> DataFrame:
    carry = [c for c in COLUMNS if c not in KEY]
    best = F.max(F.struct(F.col("created_at").alias("k_landed"), F.col("close_price").alias("k_close"), *carry))
    return rows.groupBy(*KEY).agg(best.alias("b")).select(*KEY, *[F.col(f"b.{c}").alias(c) for c in carry])


def read_staged(spark: SparkSession, table: str) -> DataFrame:
    return read_days(spark, table, STAGED_TABLE, "price_date").select(*COLUMNS)


def day_start_micros(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def landed_rows(raw: DataFrame, first_day, last_day=None) -> DataFrame:
    """Raw rows whose ``created_at`` falls on the UTC days ``first_day`` .. ``last_day``.

    The landing-time range is a timestamp predicate the Parquet scan can use
    to skip row groups.
    """
    first = dt.date.fromisoformat(str(first_day))
    last = dt.date.fromisoformat(str(last_day)) if last_day is not None else first
    lo, hi = day_start_micros(first), day_start_micros(last + dt.timedelta(days=1))
    landed = raw.where(
        (F.col("created_at") >= F.timestamp_micros(F.lit(lo))) & (F.col("created_at") < F.timestamp_micros(F.lit(hi)))
    )
    return landed.where(
        utc_day("created_at").between(F.lit(first.isoformat()).cast("date"), F.lit(last.isoformat()).cast("date"))
    )


def load_landing_days(raw: DataFrame, table: str, first_day, last_day=None) -> None:
    """Merge the rows landed on ``first_day`` .. ``last_day`` (UTC days of ``created_at``) into ``table``."""
    spark = raw.sparkSession
    checkpoint_root(spark)
    # Checkpointed once: the touched days and the merge read it without rescanning the raw bars.
    fresh = _latest(landing_bars(landed_rows(raw, first_day, last_day))).checkpoint()
    touched = days_of(fresh, "price_date")
    if touched:
        kept = read_days(spark, table, STAGED_TABLE, "price_date", touched).select(*COLUMNS)
        merge_days(_latest(kept.unionByName(fresh)), table, "price_date", touched)


def landing_days(raw: DataFrame, last_day=None) -> list[dt.date]:
    """The UTC landing days in ``raw`` up to ``last_day``, in order; their number is bounded by the calendar."""
    days = raw.select(utc_day("created_at").alias("day")).distinct().collect()
    return sorted(row.day for row in days if last_day is None or row.day <= dt.date.fromisoformat(str(last_day)))


def landing_day_range(raw: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last UTC landing day present in ``raw`` (one small aggregate)."""
    row = raw.agg(F.min(utc_day("created_at")).alias("a"), F.max(utc_day("created_at")).alias("b")).first()
    if row is None or row.a is None:
        return None
    return row.a, row.b


# Reference statement in DuckDB SQL over a ``stock_prices`` view: the table after
# every landing day has been loaded at least once.
BARS_INCREMENTAL_LOAD_SQL = """
SELECT symbol, price_date, source, open_price, high_price, low_price, close_price, volume, adjusted_close, created_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, price_date, source
           ORDER BY created_at DESC, close_price DESC, open_price DESC NULLS LAST, high_price DESC NULLS LAST,
                    low_price DESC NULLS LAST, volume DESC NULLS LAST, adjusted_close DESC NULLS LAST) AS pick
  FROM (
    SELECT symbol, source, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS price_date,
           CASE WHEN NOT isnan(open_price) THEN open_price END AS open_price,
           CASE WHEN NOT isnan(high_price) THEN high_price END AS high_price,
           CASE WHEN NOT isnan(low_price) THEN low_price END AS low_price,
           close_price, volume,
           CASE WHEN NOT isnan(adjusted_close) THEN adjusted_close END AS adjusted_close,
           created_at
    FROM stock_prices
    WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
      AND CAST(try_strptime(date, '%Y-%m-%d') AS DATE) >= DATE '2020-01-01'
      AND close_price > 0 AND NOT isnan(close_price) AND volume > 0
  )
) WHERE pick = 1
"""
