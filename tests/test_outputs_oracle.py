"""Written outputs — exports, raw zones, staged tables, streams, facts and marts — against reference SQL."""

import pytest

from sectorscope import jobs
from sectorscope.operators import bars as B
from sectorscope.operators import quotes as QT
from sectorscope.operators import sectors as S
from sectorscope.plans import marts as MT
from sectorscope.plans import restatement as RS
from sectorscope.plans import rolling as RL
from sectorscope.sources import exports as EX
from sectorscope.sources import incremental as INC
from sectorscope.sources import raw_zone as RZ
from tests.frames import assert_matches_sql

CASES = [
    ("export_enriched_bars", jobs.export_enriched_bars, EX.EXPORT_ENRICHED_BARS_SQL),
    ("export_metrics_files", jobs.export_metrics_files, EX.EXPORT_METRICS_FILES_SQL),
    ("raw_zone_json", jobs.raw_zone_json, RZ.RAW_ZONE_JSON_SQL),
    ("raw_zone_parquet", jobs.raw_zone_parquet, RZ.RAW_ZONE_PARQUET_SQL),
    ("bars_incremental_load", jobs.bars_incremental_load, INC.BARS_INCREMENTAL_LOAD_SQL),
    ("stream_ingest_bars", jobs.stream_ingest_bars, B.STREAM_STAGED_BARS_SQL),
    ("quote_bar_stream", jobs.quote_bar_stream, QT.QUOTE_BARS_SQL),
    ("fact_daily_performance", jobs.fact_daily_performance, MT.FACT_DAILY_PERFORMANCE_SQL),
    ("mart_volatility", jobs.mart_volatility, MT.MART_VOLATILITY_SQL),
    ("mart_risk_metrics", jobs.mart_risk_metrics, MT.MART_RISK_METRICS_SQL),
    ("mart_sector_performance", jobs.mart_sector_performance, MT.MART_SECTOR_PERFORMANCE_SQL),
    ("mart_trading_signals", jobs.mart_trading_signals, MT.MART_TRADING_SIGNALS_SQL),
    ("rolling_sector_metrics", jobs.rolling_sector_metrics, RL.ROLLING_SECTOR_METRICS_SQL),
    ("sector_metrics_restatement", jobs.sector_metrics_restatement, RS.SECTOR_METRICS_RESTATEMENT_SQL),
    ("sector_analysis_run", jobs.sector_analysis_run, S.SECTOR_METRICS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_matches_sql(job(spark, folder), folder, sql)
