"""Ready-to-run jobs over a folder of landed tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``stock_prices.parquet``, ``sector_map.parquet``, ...), reads what it needs
with declared schemas and returns a lazy ``DataFrame``.  Jobs that write
files (exports, marts, raw zones, streams) write under a fresh folder inside
the session's ``spark.checkpoint.dir`` unless given ``out``, and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from sectorscope.operators import backtests as BT
from sectorscope.operators import bars as B
from sectorscope.operators import company as CO
from sectorscope.operators import correlation as C
from sectorscope.operators import findings as FD
from sectorscope.operators import features as FT
from sectorscope.operators import macro as MC
from sectorscope.operators import market as MK
from sectorscope.operators import members as MB
from sectorscope.operators import periods as P
from sectorscope.operators import quality as Q
from sectorscope.operators import quotes as QT
from sectorscope.operators import risk as R
from sectorscope.operators import runs as RN
from sectorscope.operators import sectors as S
from sectorscope.operators import signals as SG
from sectorscope.operators import universe as U
from sectorscope.plans import batch_refresh as BR
from sectorscope.plans import daily_batch as DB
from sectorscope.plans import fact_refresh as FR
from sectorscope.plans import marts as MT
from sectorscope.plans import restatement as RS
from sectorscope.plans import rolling as RL
from sectorscope.plans import study as ST
from sectorscope.plans import weights_backtest as WB
from sectorscope.sources import exports as EX
from sectorscope.sources import incremental as INC
from sectorscope.sources import quarantine as QN
from sectorscope.sources import raw_zone as RZ
from sectorscope.sources.tables import Tables, checkpoint_root, work_dir
from sectorscope.streaming import alerts as SA
from sectorscope.streaming import bars as SB
from sectorscope.streaming import live as SL
from sectorscope.streaming import quotes as SQ

DEFAULT_AS_OF = "2025-01-01"
SINGLE_DAYS = 2  # landing days that the refresh jobs take in one by one, after all earlier ones together


# ---------------------------------------------------------------- universe


def sector_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Member rows of the classification: one per cleaned symbol and sector it belongs to."""
    return U.sector_universe(Tables(spark, folder).sector_map)


def dim_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sector dimension with one sector per cleaned symbol, for left joins from bars."""
    return U.dim_sectors(Tables(spark, folder).sector_map)


# ---------------------------------------------------------------- bars


def cast_raw_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw bar typed: parsed day, decimal(10,2) prices, volume and landing time."""
    return B.cast_raw_prices(Tables(spark, folder).stock_prices)


def stg_stock_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Staging view of raw bars: positive close and volume from 2020 on, then typed; no deduplication."""
    return B.stg_stock_prices(Tables(spark, folder).stock_prices)


def multi_source_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per symbol and day from both vendor feeds, primary feed and latest revision first."""
    return B.multi_source_merge(Tables(spark, folder).stock_prices)


def price_history_scan(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw bars of universe symbols for the analysis year, as stored, with the day parsed."""
    t = Tables(spark, folder)
    return B.price_history_scan(t.stock_prices, U.universe_symbols(t.sector_map), as_of)


def feed_disagreement(spark: SparkSession, folder: str, threshold: float = 0.001) -> DataFrame:
    """Symbol-days whose two feed closes differ by more than ``threshold`` (relative)."""
    return B.feed_disagreement(Tables(spark, folder).stock_prices, threshold)


# ---------------------------------------------------------------- features and sectors


def symbol_features(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-symbol daily return, compounded cumulative return, 30-row volatility and 20/50-row averages."""
    t = Tables(spark, folder)
    return FT.symbol_features(t.stock_prices, U.universe_symbols(t.sector_map), as_of)


def _daily(t: Tables, as_of: str) -> DataFrame:
    members = U.sector_universe(t.sector_map)
    feats = FT.symbol_features(t.stock_prices, U.universe_symbols(t.sector_map), as_of)
    return S.sector_daily_returns(feats, members)


def _daily_saved(t: Tables, as_of: str) -> DataFrame:
    """The sector-day returns, checkpointed to the shared folder.

    Jobs that name pivot columns after the sectors present, or use the
    sector-day rows several times, compute them once: the bars are scanned a
    single time and the sector list is read from the small saved result.
    """
    checkpoint_root(t.spark)
    return _daily(t, as_of).checkpoint()


def _series(t: Tables, as_of: str) -> DataFrame:
    members = U.sector_universe(t.sector_map)
    feats = FT.symbol_features(t.stock_prices, U.universe_symbols(t.sector_map), as_of)
    return S.sector_daily_series(feats, members)


def sector_daily_series(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Equal-weight daily sector return with its compounded cumulative return and 30-row volatility."""
    return _series(Tables(spark, folder), as_of)


def sector_metrics(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The flagship: one-year total return, volatility and Sharpe ratio per sector."""
    return S.sector_metrics(_daily(Tables(spark, folder), as_of))


def sector_return_panel(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dates x sectors panel of daily sector returns, the input shape for correlations."""
    return S.sector_return_panel(_daily_saved(Tables(spark, folder), as_of))


def member_return_panel(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, sector: str | None = None
) -> DataFrame:
    """Per sector and date, each member's return in its own column (one sector only with ``sector``)."""
    t = Tables(spark, folder)
    feats = FT.symbol_features(t.stock_prices, U.universe_symbols(t.sector_map), as_of)
    return S.member_return_panel(feats, U.sector_universe(t.sector_map), sector)


def member_contribution(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Which stocks drove each sector: every member's part of the sector's summed daily returns."""
    t = Tables(spark, folder)
    feats = FT.symbol_features(t.stock_prices, U.universe_symbols(t.sector_map), as_of)
    return MB.member_contribution(feats, U.sector_universe(t.sector_map))


def sector_cap_weighted_returns(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily sector return weighted by the members' market value, beside the equal-weight return."""
    t = Tables(spark, folder)
    feats = FT.symbol_features(t.stock_prices, U.universe_symbols(t.sector_map), as_of)
    return MB.cap_weighted_returns(feats, U.sector_universe(t.sector_map), t.companies)


def sector_money_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Where the money goes: monthly traded value, market share and net flow of each sector, over the whole history."""
    t = Tables(spark, folder)
    bars = FT.daily_returns(B.clean_bars(t.stock_prices, values=["close_price", "volume"]))
    return MB.money_flow(bars, U.sector_universe(t.sector_map))


def sector_fit(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, min_days: int = 30) -> DataFrame:
    """Which sector each stock follows most closely, to check the classification and to place unclassified stocks."""
    t = Tables(spark, folder)
    returns = FT.period_returns_all_symbols(t.stock_prices, as_of)
    return MB.sector_fit(returns, U.sector_universe(t.sector_map), U.dim_sectors(t.sector_map), min_days)


# ---------------------------------------------------------------- correlations and findings


def _orders(daily: DataFrame) -> DataFrame:
    return daily.select("sector_name", "sector_order").distinct()


def sector_correlations(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pearson correlation of daily sector returns for every ordered pair, on shared days."""
    return C.sector_correlations(_daily_saved(Tables(spark, folder), as_of))


def correlation_matrix(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The pairwise correlations as a square matrix in declaration order."""
    daily = _daily_saved(Tables(spark, folder), as_of)
    names = S.sector_list(daily)
    return C.correlation_matrix(C.sector_correlations(daily, names), names)


def sector_ranking(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sectors ordered by one-year total return, highest first."""
    return FD.sector_ranking(sector_metrics(spark, folder, as_of))


def top_performer(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The sector with the highest one-year total return."""
    return FD.top_performer(sector_metrics(spark, folder, as_of))


def worst_performer(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The sector with the lowest one-year total return."""
    return FD.worst_performer(sector_metrics(spark, folder, as_of))


def least_volatile(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The sector with the lowest one-year volatility."""
    return FD.least_volatile(sector_metrics(spark, folder, as_of))


def best_sharpe(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The sector with the highest Sharpe ratio (a missing ratio ranks as -999)."""
    return FD.best_sharpe(sector_metrics(spark, folder, as_of))


def highest_correlation(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The most correlated pair of different sectors."""
    daily = _daily_saved(Tables(spark, folder), as_of)
    return FD.highest_correlation(C.sector_correlations(daily), _orders(daily))


def lowest_correlation(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The pair of different sectors with the lowest signed correlation."""
    daily = _daily_saved(Tables(spark, folder), as_of)
    return FD.lowest_correlation(C.sector_correlations(daily), _orders(daily))


def _findings(daily: DataFrame) -> tuple[DataFrame, DataFrame]:
    metrics = S.sector_metrics(daily)
    found = FD.insights(metrics, C.sector_correlations(daily), _orders(daily))
    return metrics, found


def insights(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The six headline findings in one row."""
    return _findings(_daily_saved(Tables(spark, folder), as_of))[1]


def executive_summary(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The findings and one line per sector as report text rows."""
    metrics, found = _findings(_daily_saved(Tables(spark, folder), as_of))
    return FD.executive_summary(metrics, found)


# ---------------------------------------------------------------- periods, market and macro


def period_returns(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Compounded sector returns year-to-date and over one, three and twelve months before ``as_of``."""
    return P.period_returns(_daily(Tables(spark, folder), as_of), as_of)


def weekly_sector_analysis(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weekly sector return, annualised volatility and day count per Monday-based week."""
    return P.weekly_sector_analysis(_daily(Tables(spark, folder), as_of))


def stg_market_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Staged index levels: positive levels, one per index and day, with the daily index return."""
    return MK.stg_market_indices(Tables(spark, folder).market_indices)


def _market(t: Tables, index: str) -> DataFrame:
    return MK.market_returns(MK.stg_market_indices(t.market_indices), index)


def relative_performance(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, index: str = MK.DEFAULT_INDEX
) -> DataFrame:
    """Sector minus market total return on shared days, labelled outperform, underperform or level."""
    t = Tables(spark, folder)
    return MK.relative_performance(_daily(t, as_of), _market(t, index))


def relative_volatility(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, index: str = MK.DEFAULT_INDEX
) -> DataFrame:
    """Sector volatility over market volatility on shared days."""
    t = Tables(spark, folder)
    return MK.relative_volatility(_daily(t, as_of), _market(t, index))


def alpha_beta(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, index: str = MK.DEFAULT_INDEX) -> DataFrame:
    """Least-squares beta and annualised alpha of each sector against the market index."""
    t = Tables(spark, folder)
    return MK.alpha_beta(_daily(t, as_of), _market(t, index))


def market_correlation(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, index: str = MK.DEFAULT_INDEX
) -> DataFrame:
    """Correlation of each sector's daily return with the market index return."""
    t = Tables(spark, folder)
    return MK.market_correlation(_daily(t, as_of), _market(t, index))


def sector_tracking_error(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, index: str = MK.EQUAL_WEIGHT_INDEX
) -> DataFrame:
    """Annualised deviation of each sector's daily return from the equal-weight market index."""
    t = Tables(spark, folder)
    return MK.tracking_error(_daily(t, as_of), _market(t, index))


def stg_macro_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Staged macro readings: latest release per period with the change from the previous period."""
    return MC.stg_macro_indicators(Tables(spark, folder).macro_readings)


def macro_asof_join(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each trading day with the latest macro reading already released, per indicator."""
    t = Tables(spark, folder)
    return MC.macro_asof_join(_daily(t, as_of), t.macro_readings, as_of)


def vix_regime_returns(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean return and volatility of each sector on days of high and of low market fear (VIX against its median)."""
    t = Tables(spark, folder)
    return MC.regime_returns(_daily_saved(t, as_of), t.macro_readings, as_of)


def macro_correlation(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Correlation of monthly sector returns with each indicator's monthly change."""
    t = Tables(spark, folder)
    return MC.macro_correlation(_daily(t, as_of), MC.stg_macro_indicators(t.macro_readings))


def macro_factor_exposure(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One-factor slope and R-squared of monthly sector returns on each indicator's change."""
    t = Tables(spark, folder)
    return MC.macro_factor_exposure(_daily(t, as_of), MC.stg_macro_indicators(t.macro_readings))


# ---------------------------------------------------------------- risk and signals


def value_at_risk(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, confidence: float = 0.95
) -> DataFrame:
    """Historical one-day value at risk of each sector's daily return, loss positive."""
    return R.value_at_risk(_daily(Tables(spark, folder), as_of), confidence)


def symbol_value_at_risk_approx(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Approximate one-day 95% value at risk of every symbol from a quantile sketch."""
    return R.symbol_value_at_risk(FT.period_returns_all_symbols(Tables(spark, folder).stock_prices, as_of))


def risk_adjusted_returns(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sortino ratio and annualised mean return over maximum drawdown, per sector."""
    return R.risk_adjusted_returns(_daily(Tables(spark, folder), as_of))


def volatility_clustering(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Autocorrelation of squared daily sector returns at lags one to five."""
    return R.volatility_clustering(_daily(Tables(spark, folder), as_of))


def diversification_weights(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Inverse-variance sector weights, ignoring covariance."""
    return R.diversification_weights(_daily(Tables(spark, folder), as_of))


def min_variance_weights(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Long-only minimum-variance sector weights from the full covariance matrix."""
    return R.min_variance_weights(_daily_saved(Tables(spark, folder), as_of))


def sector_index(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sector level series with base 100 on the sector's first day."""
    return SG.sector_index(_daily(Tables(spark, folder), as_of))


def drawdown(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sector drawdown from its running peak and the worst drawdown so far, per day."""
    return SG.drawdown(_daily(Tables(spark, folder), as_of))


def sector_momentum(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """20-day over 50-day mean level minus one, with crossover days marked."""
    return SG.sector_momentum(_daily(Tables(spark, folder), as_of))


def sector_rotation(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly sector return rank and its change; rising ranks rotate in, falling ones out."""
    return SG.sector_rotation(_daily(Tables(spark, folder), as_of))


def _daily_history(t: Tables) -> DataFrame:
    """Sector-day returns over all clean bars, so only a symbol's very first bar lacks a return."""
    return S.sector_daily_returns(FT.daily_returns(B.clean_bars(t.stock_prices)), U.sector_universe(t.sector_map))


def value_at_risk_backtest(spark: SparkSession, folder: str, confidence: float = 0.95, n: int = 252) -> DataFrame:
    """How often each sector's daily loss exceeded the value at risk of the ``n`` returns before it."""
    return BT.value_at_risk_backtest(_daily_history(Tables(spark, folder)), confidence, n)


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly value of following the trading signals over the whole history, beside holding all sectors."""
    checkpoint_root(spark)
    daily = _daily_history(Tables(spark, folder)).checkpoint()
    return BT.signal_backtest(SG.sector_rotation(daily), MT.mart_trading_signals(daily))


def sector_index_check(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The computed sector index against the published indices of the same sector, day by day."""
    t = Tables(spark, folder)
    return BT.sector_index_check(SG.sector_index(_daily(t, as_of)), t.sector_indices)


# ---------------------------------------------------------------- data quality and runs


def schema_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: missing values and values that fail their staged type."""
    return Q.schema_validation(Tables(spark, folder).stock_prices)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count of each required raw column."""
    return Q.check_not_null(Tables(spark, folder).stock_prices)


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Raw bar keys (symbol, date text, feed) delivered more than once, with counts."""
    return Q.check_unique(Tables(spark, folder).stock_prices)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Traded symbols without a sector classification."""
    t = Tables(spark, folder)
    return Q.check_relationships(t.stock_prices, t.sector_map)


def ingest_status(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each universe symbol as loaded (with its day count), empty or failed."""
    t = Tables(spark, folder)
    universe = U.universe_symbols(t.sector_map)
    return Q.ingest_status(universe, Q.window_usage(t.stock_prices, universe, as_of))


def ingestion_metrics(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of universe symbols loaded and usable bar rows processed, as one row."""
    t = Tables(spark, folder)
    universe = U.universe_symbols(t.sector_map)
    usage = Q.window_usage(t.stock_prices, universe, as_of)
    return Q.ingestion_metrics(Q.ingest_status(universe, usage), usage)


def missing_data(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of trading days each universe symbol lacks in the analysis year, flagged above 20%."""
    t = Tables(spark, folder)
    return Q.missing_data(t.stock_prices, U.universe_symbols(t.sector_map), as_of)


def data_freshness(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Days since each symbol's last clean bar, flagged stale above three days."""
    return Q.data_freshness(Tables(spark, folder).stock_prices, as_of)


def anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Daily returns over three deviations from the mean of the previous 30 returns."""
    return Q.anomaly_detection(Tables(spark, folder).stock_prices)


def quality_alerts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One alert row per failed data-quality check."""
    t = Tables(spark, folder)
    counts = Q.check_counts(t.stock_prices, t.sector_map, U.universe_symbols(t.sector_map), as_of)
    return Q.quality_alerts(counts)


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and business day: attempts, outcome, errors, duration and the two-hour target."""
    return RN.run_health(Tables(spark, folder).run_log)


def job_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per job: share of business days ending in success and mean busy time."""
    return RN.job_success_rates(RN.run_health(Tables(spark, folder).run_log))


def company_enrichment(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean bars of the analysis year with company name, shares outstanding and market cap."""
    t = Tables(spark, folder)
    return CO.company_enrichment(t.stock_prices, t.companies, as_of)


# ---------------------------------------------------------------- quotes


def quote_feed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per trading day, how many real-time snapshots arrived late and how late."""
    return QT.quote_feed_lateness(Tables(spark, folder).quote_updates)


def stream_batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Quote-built bars (the stream's aggregation, run over the table) against the merged batch bars."""
    t = Tables(spark, folder)
    stream_bars = QT.quote_bars(QT.distinct_messages(t.quote_updates))
    return QT.stream_batch_reconciliation(stream_bars, B.multi_source_merge(t.stock_prices))


# ---------------------------------------------------------------- sinks, streams and marts


def _out(spark: SparkSession, out: str | None, job: str) -> str:
    return out if out is not None else work_dir(spark, job)


def export_enriched_bars(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Write the analysis year's universe bars with their features as header CSV; return them read back."""
    t = Tables(spark, folder)
    bars = FT.enriched_bars(t.stock_prices, U.universe_symbols(t.sector_map), as_of)
    return EX.export_enriched_bars(bars, _out(spark, out, "enriched_bars"))


def export_metrics_files(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Write the metrics CSV and the correlation-matrix CSV; return the metrics file read back."""
    base = _out(spark, out, "metrics_files")
    daily = _daily_saved(Tables(spark, folder), as_of)
    names = S.sector_list(daily)
    EX.export_correlation_matrix(
        C.correlation_matrix(C.sector_correlations(daily, names), names), os.path.join(base, "sector_correlations_csv")
    )
    return EX.export_metrics(S.sector_metrics(daily), os.path.join(base, "sector_metrics_csv"))


def raw_zone_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land all raw bars as JSON lines by landing day and read them back; malformed lines go to quarantine."""
    base = _out(spark, out, "raw_zone_json")
    RZ.land_json(Tables(spark, folder).stock_prices, os.path.join(base, "zone"))
    rows, quarantine = RZ.read_json(spark, os.path.join(base, "zone"))
    quarantine.write.mode("overwrite").parquet(os.path.join(base, "quarantine"))
    return rows


def raw_zone_parquet(spark: SparkSession, folder: str, month: str = "2024-06", out: str | None = None) -> DataFrame:
    """Land all raw bars as month-partitioned compressed Parquet and read one month back."""
    path = _out(spark, out, "raw_zone_parquet")
    RZ.land_parquet(Tables(spark, folder).stock_prices, path)
    return RZ.read_month(spark, path, month)


def raw_bar_validation(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split the landed bars into usable ones and a quarantine with reasons; return the quarantine."""
    base = _out(spark, out, "raw_bar_validation")
    return QN.split_bars(Tables(spark, folder).stock_prices, os.path.join(base, "accepted"), os.path.join(base, "quarantine"))


def bars_incremental_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all landing days of the raw bars into the staged table in one merge."""
    table = _out(spark, out, "staged_bars")
    raw = Tables(spark, folder).stock_prices
    span = INC.landing_day_range(raw)
    if span is None:
        return spark.createDataFrame([], INC.STAGED_TABLE).select(*INC.COLUMNS)
    INC.load_landing_days(raw, table, *span)
    return INC.read_staged(spark, table)


def stream_ingest_bars(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage the raw bar files as a stream into a checkpointed Parquet table; return the table."""
    base = _out(spark, out, "stream_ingest_bars")
    table = os.path.join(base, "table")
    stream = SB.staged_bar_stream(spark, Tables(spark, folder).stream_path("stock_prices"))
    SB.start_bar_ingest(stream, table, os.path.join(base, "checkpoint")).awaitTermination()
    return SB.read_bars(spark, table)


def quote_bar_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the quote snapshots into the upserted daily-bar table; return the table."""
    base = _out(spark, out, "quote_bar_stream")
    table = os.path.join(base, "table")
    stream = SQ.quote_bar_stream(spark, Tables(spark, folder).stream_path("quote_updates"))
    SQ.start_quote_upsert(stream, table, os.path.join(base, "checkpoint")).awaitTermination()
    return SQ.read_bars(spark, table)


def live_sector_returns(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Half-hourly sector returns of the trading day against the previous close, from the quote stream."""
    base, t = _out(spark, out, "live_sector_returns"), Tables(spark, folder)
    table = os.path.join(base, "snapshots")
    SL.start_snapshot_merge(spark, t.stream_path("quote_updates"), table, os.path.join(base, "checkpoint")).awaitTermination()
    return SL.live_sector_returns(SL.read_snapshots(spark, table), B.multi_source_merge(t.stock_prices), U.sector_universe(t.sector_map))


def live_price_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stocks that moved unusually far from their previous close during a trading day, from the quote stream."""
    base, t = _out(spark, out, "live_price_alerts"), Tables(spark, folder)
    checkpoint_root(spark)
    usual, table = SA.usual_moves(B.clean_bars(t.stock_prices)).checkpoint(), os.path.join(base, "alarms")
    SA.start_alarm_stream(spark, t.stream_path("quote_updates"), usual, table, os.path.join(base, "checkpoint")).awaitTermination()
    return SA.price_alerts(spark, table)


def fact_daily_performance(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage raw bars as a typed view, build the daily fact table and write it, replacing the previous one."""
    t = Tables(spark, folder)
    staged = MT.stage_view(spark, t.stock_prices)
    facts = MT.fact_daily_performance(staged, U.dim_sectors(t.sector_map)).sortWithinPartitions("price_date")
    return MT.write_table(facts, _out(spark, out, "fact_daily_performance"))


def mart_volatility(
    spark: SparkSession, folder: str, price_column: str = "adjusted_close", n: int = MT.VOLATILITY_ROWS
) -> DataFrame:
    """Partial-window rolling volatility of any staged price column, per symbol and day."""
    return MT.mart_volatility(B.staged_bars(Tables(spark, folder).stock_prices), price_column, n)


def mart_risk_metrics(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Risk mart: volatility, value at risk, maximum drawdown, beta and Sortino ratio per sector."""
    t = Tables(spark, folder)
    daily = _daily_saved(t, as_of)
    mart = MT.mart_risk_metrics(S.sector_metrics(daily), daily, _market(t, MK.DEFAULT_INDEX))
    return MT.write_table(mart, _out(spark, out, "mart_risk_metrics"))


def mart_sector_performance(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Performance mart: metrics, period returns, excess over the market and rank per sector."""
    t = Tables(spark, folder)
    daily = _daily_saved(t, as_of)
    mart = MT.mart_sector_performance(S.sector_metrics(daily), daily, _market(t, MK.DEFAULT_INDEX), as_of)
    return MT.write_table(mart, _out(spark, out, "mart_sector_performance"))


def mart_trading_signals(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Month-end buy, sell or hold signal per sector from momentum and rotation."""
    mart = MT.mart_trading_signals(_daily_saved(Tables(spark, folder), as_of))
    return MT.write_table(mart, _out(spark, out, "mart_trading_signals"))


def rolling_sector_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The one-year sector metrics at every month end of the price history."""
    t = Tables(spark, folder)
    return RL.rolling_sector_metrics(t.stock_prices, U.sector_universe(t.sector_map))


def sector_metrics_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """The sector metrics first reported at every month end beside those of all bars landed since."""
    t = Tables(spark, folder)
    members = U.sector_universe(t.sector_map)
    checkpoint_root(spark)
    versions = RS.bar_versions(t.stock_prices, members).checkpoint()
    return RS.sector_metrics_restatement(versions, members, RL.month_end_as_ofs(t.stock_prices))


def diversification_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What each month's sector weights, learnt from the year before, earned in that month."""
    t = Tables(spark, folder)
    checkpoint_root(spark)
    sums = RL.sector_day_sums(t.stock_prices, U.sector_universe(t.sector_map)).checkpoint()
    return WB.diversification_backtest(sums, WB.held_months(t.stock_prices))


def sector_analysis_run(
    spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """The whole one-year study (load status, features, metrics, correlations, findings, three CSVs)."""
    t = Tables(spark, folder)
    result = ST.run_study(spark, t.stock_prices, t.sector_map, as_of, _out(spark, out, "sector_analysis_run"))
    return result.metrics


def daily_batch_run(
    spark: SparkSession, folder: str, run_date: str = "2024-12-31", out: str | None = None
) -> DataFrame:
    """The weekday batch for ``run_date``; returns one report row per written output."""
    return DB.run_daily_batch(spark, Tables(spark, folder), run_date, _out(spark, out, "daily_batch_run"))


def fact_daily_refresh(spark: SparkSession, folder: str, run_date: str = "2024-12-31", out: str | None = None) -> DataFrame:
    """Bring the fact table up to what landed by ``run_date``: the backlog in one run, then a run for each day."""
    t, table = Tables(spark, folder), _out(spark, out, "fact_daily_refresh")
    for day in INC.landing_days(t.stock_prices, run_date)[-SINGLE_DAYS - 1 :]:
        FR.refresh_facts(t.stock_prices, table, day)
    return FR.read_facts(spark, table, U.dim_sectors(t.sector_map))


def daily_batch_refresh(spark: SparkSession, folder: str, run_date: str | None = None, out: str | None = None) -> DataFrame:
    """Take in all landings up to ``run_date`` at the cost of what is new, and report the state after every landing day.

    Facts, sector metrics, alerts and the quarantine of rejected bars are written
    beside the report.
    """
    t, base = Tables(spark, folder), _out(spark, out, "daily_batch_refresh")
    table = os.path.join(base, "state")
    days = INC.landing_days(t.stock_prices, run_date)
    for day in days[-SINGLE_DAYS - 1 :]:
        BR.take_in(t.stock_prices, t.sector_map, table, day)
    if days:
        BR.publish(spark, U.sector_universe(t.sector_map), table, base)
    return BR.read_report(spark, table)
