"""Landed bars checked before any transformation: usable ones pass on, the others are set aside with reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.columns import parse_day, usable_close

REASONS = ["bad_date", "bad_close", "bad_volume"]


def with_reasons(raw: DataFrame) -> DataFrame:
    """``raw`` with one flag per reason to reject a bar; the flags are never NULL."""
    return raw.select(
        "*",
        parse_day("date").isNull().alias("bad_date"),
        (~F.coalesce(usable_close("close_price"), F.lit(False))).alias("bad_close"),
        (~F.coalesce(F.col("volume") > 0, F.lit(False))).alias("bad_volume"),
    )


def any_reason() -> Column:
    return F.col("bad_date") | F.col("bad_close") | F.col("bad_volume")


def split_bars(raw: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write usable bars and rejected bars to their own tables; return the rejected ones as written.

    Every input row lands unchanged in exactly one of the two, repeats included.
    A rerun replaces both tables.
    """
    checked = with_reasons(raw)
    checked.where(~any_reason()).drop(*REASONS).write.mode("overwrite").parquet(accepted_path)
    checked.where(any_reason()).write.mode("overwrite").parquet(quarantine_path)
    return raw.sparkSession.read.schema(checked.schema).parquet(quarantine_path)


# Reference statement in DuckDB SQL.
RAW_BAR_VALIDATION_SQL = (
    "SELECT * FROM (SELECT *, coalesce(NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "OR try_strptime(date, '%Y-%m-%d') IS NULL, true) AS bad_date, "
    "coalesce(NOT (close_price > 0 AND close_price < 1e8 AND NOT isnan(close_price)), true) AS bad_close, "
    "coalesce(NOT volume > 0, true) AS bad_volume FROM stock_prices) WHERE bad_date OR bad_close OR bad_volume"
)
