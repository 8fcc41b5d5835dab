"""The core chain — bars, features, sector series and metrics — against reference SQL."""

import pytest

from sectorscope import jobs
from sectorscope.operators import bars as B
from sectorscope.operators import features as FT
from sectorscope.operators import sectors as S
from sectorscope.operators import universe as U
from tests.frames import assert_matches_sql

CASES = [
    ("sector_universe", jobs.sector_universe, U.SECTOR_UNIVERSE_SQL),
    ("dim_sectors", jobs.dim_sectors, U.DIM_SECTORS_SQL),
    ("cast_raw_prices", jobs.cast_raw_prices, B.CAST_RAW_PRICES_SQL),
    ("stg_stock_prices", jobs.stg_stock_prices, B.STG_STOCK_PRICES_SQL),
    ("multi_source_merge", jobs.multi_source_merge, B.MULTI_SOURCE_MERGE_SQL),
    ("price_history_scan", jobs.price_history_scan, B.PRICE_HISTORY_SCAN_SQL),
    ("feed_disagreement", jobs.feed_disagreement, B.FEED_DISAGREEMENT_SQL),
    ("symbol_features", jobs.symbol_features, FT.SYMBOL_FEATURES_SQL),
    ("sector_daily_series", jobs.sector_daily_series, S.SECTOR_DAILY_SERIES_SQL),
    ("sector_metrics", jobs.sector_metrics, S.SECTOR_METRICS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_matches_sql(job(spark, folder), folder, sql)
