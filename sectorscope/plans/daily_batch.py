"""The weekday batch for one run date, as one Spark application.

Steps, in order: ingest the bars that landed on the run date into the staged
table (incremental, idempotent), validate that day's raw bars, stage them as a
typed view, rebuild the daily fact table, refresh the three sector marts,
run the quality tests, compute the ingestion metrics and raise alerts.
Every output is a table whose new content counts once it is complete, so a rerun of the same run date
leaves the same state.  The result is a report: one row per output with the
number of rows it holds, read from the written tables.

Every step sees only what had landed by the end of the run date, so a batch for
an earlier date gives the same result whenever it runs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorscope.operators import features, market, quality, sectors, universe
from sectorscope.plans import marts
from sectorscope.sources import incremental
from sectorscope.sources.tables import Tables, checkpoint_root


def run_daily_batch(spark: SparkSession, tables: Tables, run_date, out: str) -> DataFrame:
    checkpoint_root(spark)
    run_day = dt.date.fromisoformat(str(run_date))
    as_of = run_day.isoformat()
    day_after = F.timestamp_micros(F.lit(incremental.day_start_micros(run_day + dt.timedelta(days=1))))
    landed_by_then = F.col("created_at") < day_after
    raw, sector_map = tables.stock_prices.where(landed_by_then), tables.sector_map
    outputs: dict[str, str] = {}

    # 1. ingest: merge the day's landings into the staged table.
    staged_table = os.path.join(out, "staged_bars")
    incremental.load_landing_days(raw, staged_table, run_day)
    outputs["staged_bars"] = staged_table

    # 2. validate the bars that landed on the run date.
    landed = incremental.landed_rows(raw, run_day)
    for name, df in (
        ("schema_validation", quality.schema_validation(landed)),
        ("check_not_null", quality.check_not_null(landed)),
    ):
        outputs[name] = marts.write_version(df, os.path.join(out, name))

    # 3-4. stage and rebuild the fact table.
    staged = marts.stage_view(spark, raw)
    dim = universe.dim_sectors(sector_map)
    facts = marts.fact_daily_performance(staged, dim).sortWithinPartitions("price_date")
    outputs["fact_daily_performance"] = marts.write_version(facts, os.path.join(out, "fact_daily_performance"))

    # 5. sector marts for the year before the run date.
    members = universe.sector_universe(sector_map)
    symbols = universe.universe_symbols(sector_map)
    daily = sectors.sector_daily_returns(features.symbol_features(raw, symbols, as_of), members).checkpoint()
    metrics = sectors.sector_metrics(daily)
    mkt = market.market_returns(market.stg_market_indices(tables.market_indices.where(landed_by_then)))
    for name, df in (
        ("mart_sector_performance", marts.mart_sector_performance(metrics, daily, mkt, as_of)),
        ("mart_risk_metrics", marts.mart_risk_metrics(metrics, daily, mkt)),
        ("mart_trading_signals", marts.mart_trading_signals(daily)),
    ):
        outputs[name] = marts.write_version(df, os.path.join(out, name))

    # 6-8. quality tests, ingestion metrics and alerts.
    usage = quality.window_usage(raw, symbols, as_of)
    status = quality.ingest_status(symbols, usage)
    counts = quality.check_counts(raw, sector_map, symbols, as_of)
    for name, df in (
        ("ingestion_metrics", quality.ingestion_metrics(status, usage)),
        ("quality_alerts", quality.quality_alerts(counts)),
    ):
        outputs[name] = marts.write_version(df, os.path.join(out, name))

    report = None
    for name, path in outputs.items():
        rows = incremental.read_staged(spark, path) if path == staged_table else spark.read.parquet(path)
        part = rows.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(as_of).cast("date").alias("run_date"), F.lit(name).alias("output"), F.lit(path).alias("path"), "n_rows"
        )
        report = part if report is None else report.unionByName(part)
    return report
