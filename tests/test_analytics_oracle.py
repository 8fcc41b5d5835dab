"""Periods, market, macro, risk and signal queries against reference SQL."""

import pytest

from sectorscope import jobs
from sectorscope.operators import backtests as BT
from sectorscope.operators import macro as MC
from sectorscope.operators import market as MK
from sectorscope.operators import members as MB
from sectorscope.operators import periods as P
from sectorscope.operators import risk as R
from sectorscope.operators import signals as SG
from sectorscope.sources import quarantine as QN
from sectorscope.streaming import alerts as SA
from tests.frames import assert_matches_sql

CASES = [
    ("period_returns", jobs.period_returns, P.PERIOD_RETURNS_SQL),
    ("weekly_sector_analysis", jobs.weekly_sector_analysis, P.WEEKLY_SECTOR_ANALYSIS_SQL),
    ("stg_market_indices", jobs.stg_market_indices, MK.STG_MARKET_INDICES_SQL),
    ("relative_performance", jobs.relative_performance, MK.RELATIVE_PERFORMANCE_SQL),
    ("relative_volatility", jobs.relative_volatility, MK.RELATIVE_VOLATILITY_SQL),
    ("alpha_beta", jobs.alpha_beta, MK.ALPHA_BETA_SQL),
    ("market_correlation", jobs.market_correlation, MK.MARKET_CORRELATION_SQL),
    ("stg_macro_indicators", jobs.stg_macro_indicators, MC.STG_MACRO_INDICATORS_SQL),
    ("macro_asof_join", jobs.macro_asof_join, MC.MACRO_ASOF_JOIN_SQL),
    ("macro_correlation", jobs.macro_correlation, MC.MACRO_CORRELATION_SQL),
    ("macro_factor_exposure", jobs.macro_factor_exposure, MC.MACRO_FACTOR_EXPOSURE_SQL),
    ("value_at_risk", jobs.value_at_risk, R.VALUE_AT_RISK_SQL),
    ("risk_adjusted_returns", jobs.risk_adjusted_returns, R.RISK_ADJUSTED_RETURNS_SQL),
    ("volatility_clustering", jobs.volatility_clustering, R.VOLATILITY_CLUSTERING_SQL),
    ("diversification_weights", jobs.diversification_weights, R.DIVERSIFICATION_WEIGHTS_SQL),
    ("sector_index", jobs.sector_index, SG.SECTOR_INDEX_SQL),
    ("drawdown", jobs.drawdown, SG.DRAWDOWN_SQL),
    ("sector_momentum", jobs.sector_momentum, SG.SECTOR_MOMENTUM_SQL),
    ("sector_rotation", jobs.sector_rotation, SG.SECTOR_ROTATION_SQL),
    ("member_contribution", jobs.member_contribution, MB.MEMBER_CONTRIBUTION_SQL),
    ("sector_cap_weighted_returns", jobs.sector_cap_weighted_returns, MB.SECTOR_CAP_WEIGHTED_RETURNS_SQL),
    ("sector_money_flow", jobs.sector_money_flow, MB.SECTOR_MONEY_FLOW_SQL),
    ("sector_fit", jobs.sector_fit, MB.SECTOR_FIT_SQL),
    ("live_price_alerts", jobs.live_price_alerts, SA.LIVE_PRICE_ALERTS_SQL),
    ("sector_tracking_error", jobs.sector_tracking_error, MK.SECTOR_TRACKING_ERROR_SQL),
    ("vix_regime_returns", jobs.vix_regime_returns, MC.VIX_REGIME_RETURNS_SQL),
    ("value_at_risk_backtest", jobs.value_at_risk_backtest, BT.VALUE_AT_RISK_BACKTEST_SQL),
    ("signal_backtest", jobs.signal_backtest, BT.SIGNAL_BACKTEST_SQL),
    ("sector_index_check", jobs.sector_index_check, BT.SECTOR_INDEX_CHECK_SQL),
    ("raw_bar_validation", jobs.raw_bar_validation, QN.RAW_BAR_VALIDATION_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, job, sql):
    folder = f"{data_root}/{folder_name}"
    df = job(spark, folder)
    cols = [c for c in df.columns]
    assert_matches_sql(df, folder, sql, cols)
