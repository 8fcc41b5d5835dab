"""Properties the reference SQL cannot state alone: restart and rerun safety, optimiser exactness,
approximate-quantile bounds, file layouts and quarantines."""

import csv
import datetime as dt
import glob
import itertools
import os
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sectorscope import jobs
from sectorscope.operators import correlation as C
from sectorscope.operators import features as FT
from sectorscope.operators import periods as P
from sectorscope.operators import quality as Q
from sectorscope.operators import quotes as QT
from sectorscope.operators import runs as RN
from sectorscope.operators import sectors as S
from sectorscope.operators.bars import STREAM_STAGED_BARS_SQL
from sectorscope.operators.quotes import QUOTE_BARS_SQL
from sectorscope.sources import day_runs
from sectorscope.sources import incremental as INC
from sectorscope.sources import raw_zone as RZ
from sectorscope.sources.tables import Tables
from sectorscope.streaming import bars as SB
from sectorscope.streaming import quotes as SQ
from tests.frames import assert_matches_sql, assert_same_rows, duck, rows_of_duck, rows_of_spark


def _scratch():
    return tempfile.mkdtemp(prefix="sectorscope-test-")


def _table_rows(spark, table):
    return rows_of_spark(INC.read_staged(spark, table), INC.COLUMNS)


# ---------------------------------------------------------------- incremental load


def test_incremental_load_ignores_order_reruns_and_stops(spark, odd):
    raw = Tables(spark, odd).stock_prices
    days = [dt.date(2024, 6, 3) + dt.timedelta(days=i) for i in range(8)]

    one_shot = os.path.join(_scratch(), "one_shot")
    INC.load_landing_days(raw, one_shot, days[0], days[-1])

    shuffled = os.path.join(_scratch(), "shuffled")
    order = days[:]
    random.Random(7).shuffle(order)
    # A run that stops after half the days, then a full rerun in another order
    # with one day loaded twice.
    for d in order[:4]:
        INC.load_landing_days(raw, shuffled, d)
    for d in list(reversed(order)) + [order[2]]:
        INC.load_landing_days(raw, shuffled, d)

    assert_same_rows(_table_rows(spark, shuffled), _table_rows(spark, one_shot), label="incremental")
    # Partitioned by trading day.
    assert glob.glob(os.path.join(shuffled, "runs", "*", "price_date=*"))


def _stop_before_completion(monkeypatch):
    """Make the next merges stop after their data is written."""
    def stop(*_):
        raise InterruptedError("stopped")

    monkeypatch.setattr(day_runs, "complete_days", stop)


def test_incremental_load_stopped_during_the_write_loses_nothing(spark, odd, monkeypatch):
    raw = Tables(spark, odd).stock_prices
    table, whole = os.path.join(_scratch(), "stopped"), os.path.join(_scratch(), "whole")
    INC.load_landing_days(raw, table, "2024-06-03", "2024-06-07")
    before = _table_rows(spark, table)
    with monkeypatch.context() as stopping:
        _stop_before_completion(stopping)
        with pytest.raises(InterruptedError):
            INC.load_landing_days(raw, table, "2024-06-06", "2024-06-12")
    assert_same_rows(_table_rows(spark, table), before, label="after the stop")
    INC.load_landing_days(raw, table, "2024-06-06", "2024-06-12")
    INC.load_landing_days(raw, whole, "2024-06-03", "2024-06-12")
    assert_same_rows(_table_rows(spark, table), _table_rows(spark, whole), label="after the rerun")


def test_quote_upsert_stopped_during_the_write_loses_nothing(spark, odd, monkeypatch):
    bars = SQ.quote_bars(Tables(spark, odd).quote_updates.dropDuplicates(["update_id"]))
    table = os.path.join(_scratch(), "bars")
    early = F.col("symbol") < "M"
    SQ.upsert_bars(bars.where(early), table)
    with monkeypatch.context() as stopping:
        _stop_before_completion(stopping)
        with pytest.raises(InterruptedError):
            SQ.upsert_bars(bars.where(~early), table)
    SQ.upsert_bars(bars.where(~early), table)
    assert_matches_sql(SQ.read_bars(spark, table), odd, QUOTE_BARS_SQL)


def test_streams_read_only_the_named_table(spark, odd):
    folder = _scratch()
    raw = Tables(spark, odd).stock_prices.limit(50)
    raw.write.parquet(os.path.join(folder, "stock_prices.parquet"))
    raw.write.parquet(os.path.join(folder, "stock_prices.parquet.old"))
    alone = SB.staged_bar_stream(spark, Tables(spark, folder).stream_path("stock_prices"))
    table = os.path.join(folder, "staged")
    SB.start_bar_ingest(alone, table, os.path.join(folder, "checkpoint")).awaitTermination()
    read = {os.path.basename(os.path.dirname(f)) for log in glob.glob(os.path.join(folder, "checkpoint", "sources", "0", "*")) for f in re.findall(r'"path":"([^"]+)"', open(log).read())}
    assert read == {"stock_prices.parquet"}


# ---------------------------------------------------------------- streams


def _append_files(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_bar_stream_restarts_without_loss_or_duplicates(spark, odd):
    base = _scratch()
    source, table, ckpt = (os.path.join(base, p) for p in ("source", "table", "checkpoint"))
    raw = Tables(spark, odd).stock_prices
    _append_files(raw, source, 3)
    query = SB.start_bar_ingest(SB.staged_bar_stream(spark, source, max_files_per_trigger=1), table, ckpt)
    query.awaitTermination()
    # Redeliver every row in new files, then restart from the checkpoint.
    _append_files(raw, source, 2)
    query = SB.start_bar_ingest(SB.staged_bar_stream(spark, source, max_files_per_trigger=1), table, ckpt)
    query.awaitTermination()
    got = SB.read_bars(spark, table)
    assert_matches_sql(got, odd, STREAM_STAGED_BARS_SQL, got.columns)


def test_merges_of_one_day_read_only_its_current_folder(spark):
    table, schema = os.path.join(_scratch(), "days"), "name string, n int, day date"
    day = dt.date(2024, 5, 6)
    for n in range(12):
        rows = spark.createDataFrame([("a", n, day), ("b", n, day)], schema)
        day_runs.merge_days(rows, table, "day", [day])
    current = day_runs.read_days(spark, table, rows.schema, "day")
    assert {r.n for r in current.collect()} == {11}
    assert len({os.path.dirname(f) for f in current.inputFiles()}) == 1


def test_quality_alerts_read_the_raw_bars_three_times(spark, odd, monkeypatch):
    frame, plans = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def plan_of(df):  # before it runs, since a finished plan is shown twice
        return df._jdf.queryExecution().executedPlan().toString()

    def noted(df, *args):
        plans.append(plan_of(df))
        return checkpoint(df, *args)

    monkeypatch.setattr(frame, "checkpoint", noted)
    plans.append(plan_of(jobs.quality_alerts(spark, odd)))
    assert sum(len(re.findall(r"FileScan parquet[^\n]*stock_prices", plan)) for plan in plans) == 3


def test_quote_stream_restarts_and_absorbs_redeliveries(spark, odd):
    base = _scratch()
    source, table, ckpt = (os.path.join(base, p) for p in ("source", "table", "checkpoint"))
    quotes = Tables(spark, odd).quote_updates
    early = quotes.where(F.col("received_at") < F.lit("2024-07-01").cast("timestamp"))
    _append_files(early, source, 2)
    SQ.start_quote_upsert(SQ.quote_bar_stream(spark, source, max_files_per_trigger=1), table, ckpt).awaitTermination()
    # Everything again (a redelivery of the early part plus the rest), after a restart.
    _append_files(quotes, source, 2)
    SQ.start_quote_upsert(SQ.quote_bar_stream(spark, source, max_files_per_trigger=1), table, ckpt).awaitTermination()
    assert_matches_sql(SQ.read_bars(spark, table), odd, QUOTE_BARS_SQL)


# ---------------------------------------------------------------- portfolio and quantiles


def _brute_force_min_variance(cov):
    """Exact long-only minimum variance by trying every support (fine for a handful of sectors)."""
    n = cov.shape[0]
    best = None
    for k in range(1, n + 1):
        for support in itertools.combinations(range(n), k):
            sub = cov[np.ix_(support, support)]
            try:
                x = np.linalg.solve(sub, np.ones(k))
            except np.linalg.LinAlgError:
                continue
            if x.sum() <= 0:
                continue
            w_s = x / x.sum()
            if (w_s < -1e-12).any():
                continue
            w = np.zeros(n)
            w[list(support)] = w_s
            var = float(w @ cov @ w)
            if best is None or var < best[1] - 1e-15:
                best = (w, var)
    return best


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.001"])
def test_min_variance_weights_match_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    series = jobs.sector_daily_series(spark, folder).toPandas()
    names = list(series.sort_values(["sector_order", "sector_name"]).sector_name.drop_duplicates())
    panel = series.pivot(index="price_date", columns="sector_name", values="sector_return")[names].dropna()
    got = {r.sector_name: r for r in jobs.min_variance_weights(spark, folder).collect()}
    if len(panel) < 2:
        assert got == {}
        return
    cov = np.cov(panel.to_numpy(), rowvar=False, ddof=1).reshape(len(names), len(names))
    w, var = _brute_force_min_variance(cov)
    assert set(got) == set(names)
    for name, weight in zip(names, w):
        assert abs(got[name].weight - weight) <= 1e-4
        assert abs(got[name].portfolio_variance - var) <= 1e-6 * abs(var)
    assert abs(sum(r.weight for r in got.values()) - 1.0) <= 1e-9


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_symbol_value_at_risk_within_rank_bound(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    returns = (
        FT.period_returns_all_symbols(Tables(spark, folder).stock_prices, jobs.DEFAULT_AS_OF)
        .where(F.col("daily_return").isNotNull())
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list("daily_return")).alias("rs"))
    )
    by_symbol = {r.symbol: r.rs for r in returns.collect()}
    got = jobs.symbol_value_at_risk_approx(spark, folder).collect()
    assert {r.symbol for r in got} == set(by_symbol)
    for r in got:
        rs = by_symbol[r.symbol]
        n = len(rs)
        assert r.n_returns == n
        slack = max(1.0, 0.01 * n)
        target = 0.05 * n
        ranks = [i + 1 for i, v in enumerate(rs) if v == -r.var_95]
        assert any(abs(k - target) <= slack for k in ranks), (r.symbol, ranks, target)


# ---------------------------------------------------------------- panels and matrix


def test_sector_return_panel_matches_series(spark, sf001):
    series = jobs.sector_daily_series(spark, sf001).collect()
    panel = jobs.sector_return_panel(spark, sf001)
    names = [c for c in panel.columns if c != "price_date"]
    assert names == [n for n, _ in sorted({(r.sector_name, r.sector_order) for r in series}, key=lambda x: (x[1], x[0]))]
    want = {(r.price_date, r.sector_name): r.sector_return for r in series}
    rows = panel.collect()
    assert len(rows) == len({d for d, _ in want})
    for row in rows:
        for name in names:
            assert row[name] == want.get((row.price_date, name))


def test_member_return_panel_matches_features(spark, sf001):
    feats = {(r.symbol, r.price_date): r.daily_return for r in jobs.symbol_features(spark, sf001).collect()}
    members = jobs.sector_universe(spark, sf001).collect()
    panel = jobs.member_return_panel(spark, sf001)
    for row in panel.collect():
        for m in members:
            if m.sector_name != row.sector_name:
                continue
            assert row[f"{m.sector_name}_{m.symbol}"] == feats.get((m.symbol, row.price_date))


def test_correlation_matrix_matches_pairs(spark, sf001):
    con = duck(sf001)
    pairs = rows_of_duck(con, C.SECTOR_CORRELATIONS_SQL, ["sector_a", "sector_b", "correlation"])
    want = {(a, b): c for a, b, c in pairs}
    for row in jobs.correlation_matrix(spark, sf001).collect():
        for col, value in row.asDict().items():
            if col == "sector":
                continue
            expected = 1.0 if col == row.sector and (row.sector, col) not in want else want.get((row.sector, col))
            if expected is None:
                assert value is None
            else:
                assert value == pytest.approx(expected, rel=1e-9, abs=1e-12)


# ---------------------------------------------------------------- files


def test_metrics_and_matrix_files_are_single_csv_with_headers(spark, sf001):
    out = _scratch()
    jobs.export_metrics_files(spark, sf001, out=out)
    metrics = glob.glob(os.path.join(out, "sector_metrics_csv", "*.csv"))
    matrix = glob.glob(os.path.join(out, "sector_correlations_csv", "*.csv"))
    assert len(metrics) == 1 and len(matrix) == 1
    with open(metrics[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == ["sector", "total_return_1y", "volatility_1y", "sharpe_ratio"]
    order = [r.sector_name for r in jobs.sector_metrics(spark, sf001).orderBy("sector_order", "sector_name").collect()]
    assert [r[0] for r in rows[1:]] == order
    with open(matrix[0]) as fh:
        grid = list(csv.reader(fh))
    assert grid[0] == ["sector"] + order
    assert [r[0] for r in grid[1:]] == order


def test_raw_zone_json_sets_malformed_lines_aside(spark, odd):
    base = _scratch()
    zone = os.path.join(base, "zone")
    RZ.land_json(Tables(spark, odd).stock_prices, zone)
    assert glob.glob(os.path.join(zone, "landing_date=*"))
    # Made-up malformed lines for the test: broken JSON and a price that is not a number.
    bad_day = os.path.join(zone, "landing_date=2099-01-01")
    os.makedirs(bad_day)
    with open(os.path.join(bad_day, "bad.json"), "w") as fh:
        fh.write('{"symbol": "ZZZ", "date": "2099-01-01", "close_price": \n')
        fh.write('{"symbol": "ZZZ", "date": "2099-01-01", "close_price": "not a number"}\n')
    rows, quarantine = RZ.read_json(spark, zone)
    assert quarantine.count() == 2
    assert rows.count() == Tables(spark, odd).stock_prices.count()


def test_raw_zone_parquet_has_invalid_partition(spark, odd):
    path = os.path.join(_scratch(), "zone")
    RZ.land_parquet(Tables(spark, odd).stock_prices, path)
    folders = {os.path.basename(p) for p in glob.glob(os.path.join(path, "trade_month=*"))}
    assert f"trade_month={RZ.INVALID_MONTH}" in folders
    assert "trade_month=2024-06" in folders


def test_daily_batch_rerun_leaves_same_outputs(spark, sf001):
    out = _scratch()
    first = {r.output: r.n_rows for r in jobs.daily_batch_run(spark, sf001, out=out).collect()}
    again = {r.output: r.n_rows for r in jobs.daily_batch_run(spark, sf001, out=out).collect()}
    assert first == again
    assert {"staged_bars", "fact_daily_performance", "mart_risk_metrics", "quality_alerts"} <= set(first)


def test_daily_batch_ignores_what_lands_after_its_run_date(spark, odd):
    run_date, end = "2024-06-14", F.lit("2024-06-15").cast("timestamp")
    folder = _scratch()
    for name in ("sector_map", "market_indices", "macro_readings"):
        getattr(Tables(spark, odd), name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    Tables(spark, odd).stock_prices.where(F.col("created_at") < end).write.parquet(os.path.join(folder, "stock_prices.parquet"))
    later, then = (
        {r.output: r.path for r in jobs.daily_batch_run(spark, f, run_date, out=_scratch()).collect()} for f in (odd, folder)
    )
    assert later.keys() == then.keys()
    for name in later.keys() - {"staged_bars"}:
        full, early = spark.read.parquet(later[name]), spark.read.parquet(then[name])
        assert_same_rows(rows_of_spark(full, full.columns), rows_of_spark(early, full.columns), label=name)


def test_sector_analysis_run_writes_every_output(spark, sf001):
    out = _scratch()
    metrics = jobs.sector_analysis_run(spark, sf001, out=out)
    assert metrics.count() == S.sector_metrics(jobs._daily(Tables(spark, sf001), jobs.DEFAULT_AS_OF)).count()
    for part in ("load_status", "insights", "summary", "sector_raw_data_csv", "sector_metrics_csv", "sector_correlations_csv"):
        assert os.path.isdir(os.path.join(out, part)), part
    header = open(glob.glob(os.path.join(out, "sector_raw_data_csv", "*.csv"))[0]).readline().strip().split(",")
    assert header[-1] == "symbol"


# ---------------------------------------------------------------- session time zone


@pytest.mark.parametrize(
    "name,sql",
    [
        ("quote_feed_lateness", QT.QUOTE_FEED_LATENESS_SQL),
        ("data_freshness", Q.DATA_FRESHNESS_SQL),
        ("weekly_sector_analysis", P.WEEKLY_SECTOR_ANALYSIS_SQL),
        ("run_health", RN.RUN_HEALTH_SQL),
    ],
    ids=["quote_feed_lateness", "data_freshness", "weekly_sector_analysis", "run_health"],
)
def test_results_do_not_depend_on_session_time_zone(spark, odd, name, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches_sql(getattr(jobs, name)(spark, odd), odd, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
