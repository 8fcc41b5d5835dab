"""The whole one-year sector study as one Spark job graph.

Stages: read bars and classification with declared schemas, report each
symbol's load status, compute clean bars and symbol features, the sector
series, metrics and correlations, the six findings and the summary text, and
export three CSV files.  The bars with their features and the sector-day returns
feed several later stages, so both are checkpointed once into the shared
checkpoint folder: later stages reuse them without rescanning the raw bars, and a
lost executor recomputes from the checkpoint.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sectorscope.operators import correlation, features, findings, quality, sectors, universe
from sectorscope.plans.marts import write_table
from sectorscope.sources import exports
from sectorscope.sources.tables import checkpoint_root


@dataclass
class StudyOutputs:
    metrics: DataFrame
    load_status: DataFrame
    enriched_bars: DataFrame
    metrics_file: DataFrame
    correlation_file: DataFrame
    insights: DataFrame
    summary: DataFrame


def run_study(spark: SparkSession, raw: DataFrame, sector_map: DataFrame, as_of, out: str) -> StudyOutputs:
    checkpoint_root(spark)
    members = universe.sector_universe(sector_map)
    symbols = universe.universe_symbols(sector_map)

    usage = quality.window_usage(raw, symbols, as_of)
    load_status = write_table(quality.ingest_status(symbols, usage), os.path.join(out, "load_status"))

    bars = features.enriched_bars(raw, symbols, as_of).checkpoint()
    daily = sectors.sector_daily_returns(bars, members).checkpoint()

    metrics = sectors.sector_metrics(daily).checkpoint()
    names = sectors.sector_list(daily)
    pairs = correlation.sector_correlations(daily, names).checkpoint()
    orders = daily.select("sector_name", "sector_order").distinct()
    found = write_table(findings.insights(metrics, pairs, orders), os.path.join(out, "insights"))
    summary = write_table(findings.executive_summary(metrics, found), os.path.join(out, "summary"))

    enriched = exports.export_enriched_bars(bars, os.path.join(out, "sector_raw_data_csv"))
    metrics_file = exports.export_metrics(metrics, os.path.join(out, "sector_metrics_csv"))
    corr_file = exports.export_correlation_matrix(
        correlation.correlation_matrix(pairs, names), os.path.join(out, "sector_correlations_csv")
    )
    return StudyOutputs(metrics, load_status, enriched, metrics_file, corr_file, found, summary)
