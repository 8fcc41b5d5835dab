"""Hand-built rows for the semantic rules: compounding, full frames, date window, gaps,
division guards, pairwise correlation, ties, staging filters and sector membership."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import masked_running_compound
from sectorscope.operators import bars as B
from sectorscope.operators import correlation as C
from sectorscope.operators import features as FT
from sectorscope.operators import findings as FD
from sectorscope.operators import macro as MC
from sectorscope.operators import market as MK
from sectorscope.operators import periods as P
from sectorscope.operators import quality as Q
from sectorscope.operators import quotes as QT
from sectorscope.operators import risk as R
from sectorscope.operators import sectors as S
from sectorscope.operators import signals as SG
from sectorscope.operators import universe as U
from sectorscope.plans import marts as MT
from sectorscope.sources.schemas import MACRO_READINGS, QUOTE_UPDATES, SECTOR_MAP, STOCK_PRICES

AS_OF = "2025-01-01"
LANDED = dt.datetime(2025, 1, 1, 6, 0, 0)


def day(offset: int) -> str:
    """The date text ``offset`` days before the analysis cut-off."""
    return (dt.date(2025, 1, 1) - dt.timedelta(days=offset)).isoformat()


def raw_rows(spark, bars):
    """Raw bars from (symbol, date text, close[, volume]) tuples, primary feed, one landing."""
    rows = []
    for b in bars:
        symbol, date, close = b[:3]
        volume = b[3] if len(b) > 3 else 1000
        rows.append((symbol, date, close, close, close, close, volume, close, LANDED, "feed_a"))
    return spark.createDataFrame(rows, STOCK_PRICES)


def sector_map(spark, members):
    return spark.createDataFrame([(s, n, o, LANDED) for s, n, o in members], SECTOR_MAP)


def features_of(spark, bars, members):
    raw = raw_rows(spark, bars)
    m = sector_map(spark, members)
    return FT.symbol_features(raw, U.universe_symbols(m), AS_OF), U.sector_universe(m)


def by_day(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("price_date").collect()]


def approx(values, expected):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v == pytest.approx(e, rel=1e-12, abs=1e-12)


def test_returns_compound_and_facts_add(spark):
    bars = [("AAA", day(3), 100.0), ("AAA", day(2), 110.0), ("AAA", day(1), 99.0)]
    feats, _ = features_of(spark, bars, [("AAA", "Tech", 0)])
    rows = by_day(feats, "daily_return", "cumulative_return")
    approx([r[0] for r in rows], [None, 0.1, -0.1])
    approx([r[1] for r in rows], [None, 0.1, -0.01])

    staged = B.staged_bars(raw_rows(spark, bars))
    facts = MT.fact_daily_performance(staged, U.dim_sectors(sector_map(spark, [("AAA", "Tech", 0)])))
    approx([r[0] for r in by_day(facts, "cumulative_return")], [None, 0.1, 0.0])


def test_full_frames_start_late_and_partial_frames_early(spark):
    bars = [("AAA", day(100 - i), 100.0 + i + (i % 3)) for i in range(60)]
    feats, _ = features_of(spark, bars, [("AAA", "Tech", 0)])
    rows = by_day(feats, "ma_20", "ma_50", "volatility_30d")
    first = [next(i for i, r in enumerate(rows) if r[k] is not None) + 1 for k in range(3)]
    assert first == [20, 50, 31]

    staged = B.staged_bars(raw_rows(spark, bars))
    vol = by_day(MT.mart_volatility(staged, "close_price"), "volatility")
    assert next(i for i, r in enumerate(vol) if r[0] is not None) + 1 == 3


def test_masked_compounding_skips_missing_returns_and_keeps_a_total_loss(spark):
    df = spark.createDataFrame(
        [(1, None), (2, 0.1), (3, None), (4, 0.1), (5, -1.0), (6, 0.5)], "n int, r double"
    )
    w = Window.orderBy("n")
    got = [r.c for r in df.select("n", masked_running_compound("r", w).alias("c")).orderBy("n").collect()]
    approx(got, [None, 0.1, None, 0.21, -1.0, -1.0])


def test_sector_mean_then_compound_with_gaps(spark):
    bars = [
        ("AAA", day(3), 100.0),
        ("AAA", day(2), 110.0),
        ("AAA", day(1), 121.0),
        ("BBB", day(3), 50.0),
        ("BBB", day(1), 60.0),
    ]
    feats, members = features_of(spark, bars, [("AAA", "Tech", 0), ("BBB", "Tech", 0)])
    daily = S.sector_daily_returns(feats, members)
    approx([r[0] for r in by_day(daily, "sector_return")], [None, 0.1, 0.15])
    metrics = S.sector_metrics(daily).collect()
    assert metrics[0].total_return_1y == pytest.approx(1.1 * 1.15 - 1)


def test_total_return_is_null_when_the_last_day_has_no_return(spark):
    bars = [("AAA", day(4), 100.0), ("AAA", day(3), 110.0), ("BBB", day(1), 50.0)]
    feats, members = features_of(spark, bars, [("AAA", "Tech", 0), ("BBB", "Tech", 0)])
    metrics = S.sector_metrics(S.sector_daily_returns(feats, members)).collect()
    assert metrics[0].total_return_1y is None


def test_window_is_365_days_before_as_of_and_filters_before_lag(spark):
    bars = [("AAA", day(366), 90.0), ("AAA", day(365), 100.0), ("AAA", day(1), 105.0), ("AAA", day(0), 200.0)]
    feats, _ = features_of(spark, bars, [("AAA", "Tech", 0)])
    rows = by_day(feats, "price_date", "daily_return")
    assert [r[0].isoformat() for r in rows] == [day(365), day(1)]
    approx([r[1] for r in rows], [None, 0.05])


def test_constant_series_give_nulls_not_errors(spark):
    bars = [(s, day(10 - i), 50.0) for s in ("AAA", "BBB") for i in range(10)]
    feats, members = features_of(spark, bars, [("AAA", "Tech", 0), ("BBB", "Energy", 1)])
    daily = S.sector_daily_returns(feats, members)
    metrics = {r.sector_name: r for r in S.sector_metrics(daily).collect()}
    for r in metrics.values():
        assert r.volatility_1y == 0.0
        assert r.sharpe_ratio is None
    pairs = C.sector_correlations(daily, ["Tech", "Energy"]).collect()
    assert pairs and all(p.correlation is None for p in pairs)


def test_correlation_uses_the_days_both_sectors_have(spark):
    x = [1.0, 2.0, 3.0, 4.0, 9.0, None]
    y = [2.0, 1.0, 4.0, 3.0, None, 7.0]
    rows = []
    for i, (a, b) in enumerate(zip(x, y)):
        d = dt.date(2024, 6, 3) + dt.timedelta(days=i)
        rows.append(("X", 0, d, a))
        rows.append(("Y", 1, d, b))
    daily = spark.createDataFrame(rows, "sector_name string, sector_order int, price_date date, sector_return double")
    got = {(p.sector_a, p.sector_b): p for p in C.sector_correlations(daily, ["X", "Y"]).collect()}
    assert got[("X", "Y")].n_days == 4
    assert got[("X", "Y")].correlation == pytest.approx(0.6)
    assert got[("Y", "X")].correlation == got[("X", "Y")].correlation


def metrics_frame(spark, rows):
    return spark.createDataFrame(
        rows, "sector_name string, sector_order int, total_return_1y double, volatility_1y double, sharpe_ratio double"
    )


def test_ties_follow_declaration_order(spark):
    m = metrics_frame(spark, [("Tech", 0, 0.1, 0.2, 0.5), ("Energy", 1, 0.1, 0.2, 0.5)])
    assert FD.top_performer(m).first().sector_name == "Tech"
    assert FD.worst_performer(m).first().sector_name == "Energy"
    assert FD.least_volatile(m).first().sector_name == "Tech"
    assert FD.best_sharpe(m).first().sector_name == "Tech"


def test_missing_sharpe_ranks_below_a_negative_one(spark):
    m = metrics_frame(spark, [("Tech", 0, 0.1, 0.2, None), ("Energy", 1, 0.0, 0.3, -2.0)])
    best = FD.best_sharpe(m).first()
    assert best.sector_name == "Energy"


def test_one_sector_gives_metrics_but_no_pair(spark):
    bars = [("AAA", day(3), 100.0), ("AAA", day(2), 110.0), ("AAA", day(1), 99.0)]
    feats, members = features_of(spark, bars, [("AAA", "Tech", 0)])
    daily = S.sector_daily_returns(feats, members)
    metrics = S.sector_metrics(daily)
    assert metrics.count() == 1
    pairs = C.sector_correlations(daily, ["Tech"])
    orders = daily.select("sector_name", "sector_order").distinct()
    assert FD.highest_correlation(pairs, orders).count() == 0
    assert FD.lowest_correlation(pairs, orders).count() == 0
    found = FD.insights(metrics, pairs, orders).first()
    assert found.top_sector == "Tech"
    assert found.high_a is None and found.low_a is None


def test_staging_drops_unusable_rows_and_rounds_small_closes(spark):
    # Made-up raw rows for the test: one usable bar and one failure of each staging rule.
    bars = [
        ("AAA", "2020-01-01", 10.0),
        ("BBB", "2020-01-02", 0.0),
        ("CCC", "2020-01-02", -1.0),
        ("DDD", "2020-01-02", None),
        ("EEE", "2020-01-02", math.nan),
        ("FFF", "2020-01-02", 10.0, 0),
        ("GGG", "2019-12-31", 10.0),
        ("HHH", "2020-01-02", 0.004),
    ]
    staged = {r.symbol: r for r in B.stg_stock_prices(raw_rows(spark, bars)).collect()}
    assert set(staged) == {"AAA", "HHH"}
    assert float(staged["HHH"].close_price) == 0.0
    assert float(staged["AAA"].close_price) == 10.0


def test_unmapped_symbols_keep_facts_and_shared_symbols_count_twice(spark):
    bars = [
        ("AAA", day(3), 100.0),
        ("AAA", day(2), 110.0),
        ("ZZZ", day(3), 10.0),
        ("ZZZ", day(2), 11.0),
    ]
    members = [("AAA", "Tech", 0), ("AAA", "Growth", 1)]
    m = sector_map(spark, members)
    staged = B.staged_bars(raw_rows(spark, bars))
    facts = {(r.symbol, r.price_date.isoformat()): r.sector_name for r in MT.fact_daily_performance(staged, U.dim_sectors(m)).collect()}
    assert facts[("ZZZ", day(2))] is None
    assert facts[("AAA", day(2))] == "Tech"

    feats, universe_members = features_of(spark, bars, members)
    daily = S.sector_daily_returns(feats, universe_members)
    per_sector = {r.sector_name: r for r in S.sector_metrics(daily).collect()}
    assert set(per_sector) == {"Tech", "Growth"}
    assert per_sector["Tech"].total_return_1y == pytest.approx(0.1)
    assert per_sector["Growth"].total_return_1y == pytest.approx(0.1)


def test_mart_return_guards_a_zero_previous_price(spark):
    # Made-up rows: a positive close with an adjusted close that touches zero.
    rows = [
        ("AAA", day(3), 10.0, 10.0, 10.0, 10.0, 1000, 10.0, LANDED, "feed_a"),
        ("AAA", day(2), 10.0, 10.0, 10.0, 10.0, 1000, 0.0, LANDED, "feed_a"),
        ("AAA", day(1), 10.0, 10.0, 10.0, 10.0, 1000, 5.0, LANDED, "feed_a"),
    ]
    staged = B.staged_bars(spark.createDataFrame(rows, STOCK_PRICES))
    got = [r[0] for r in by_day(MT.mart_volatility(staged, "adjusted_close"), "ret")]
    approx(got, [None, -1.0, None])


def test_drawdown_from_running_peak(spark):
    daily = spark.createDataFrame(
        [("Tech", 0, dt.date(2024, 6, 3 + i), r) for i, r in enumerate([None, 0.1, -0.1, 0.05])],
        "sector_name string, sector_order int, price_date date, sector_return double",
    )
    rows = by_day(SG.drawdown(daily), "level", "drawdown", "max_drawdown")
    approx([r[0] for r in rows], [100.0, 110.0, 99.0, 103.95])
    approx([r[1] for r in rows], [0.0, 0.0, -0.1, 103.95 / 110.0 - 1])
    approx([r[2] for r in rows], [0.0, 0.0, -0.1, -0.1])


def test_quote_bar_takes_latest_event_then_highest_id(spark):
    t = dt.datetime(2024, 6, 3, 15, 0, 0)
    d = dt.date(2024, 6, 3)
    # Made-up snapshots: two at the same latest event time, one redelivered, one earlier.
    rows = [
        (1, "AAA", d, t - dt.timedelta(minutes=5), t, 10.0, 11.0, 9.0, 10.5, 100),
        (3, "AAA", d, t, t, 10.0, 12.0, 9.0, 11.5, None),
        (2, "AAA", d, t, t, 10.0, 12.0, 9.0, 11.0, 200),
        (2, "AAA", d, t, t, 10.0, 12.0, 9.0, 11.0, 200),
    ]
    quotes = spark.createDataFrame(rows, QUOTE_UPDATES)
    bar = QT.quote_bars(QT.distinct_messages(quotes)).first()
    assert bar.close_price == 11.5
    assert bar.volume is None
    assert bar.n_updates == 3
    assert bar.last_event_time == t


def test_inverse_variance_weights_sum_to_one(spark):
    rows = []
    for i, (a, b) in enumerate([(0.01, 0.02), (-0.01, -0.02), (0.01, 0.02), (-0.01, -0.02)]):
        d = dt.date(2024, 6, 3 + i)
        rows += [("Tech", 0, d, a), ("Energy", 1, d, b), ("Flat", 2, d, 0.0)]
    daily = spark.createDataFrame(rows, "sector_name string, sector_order int, price_date date, sector_return double")
    got = {r.sector_name: r.weight for r in R.diversification_weights(daily).collect()}
    assert set(got) == {"Tech", "Energy"}
    assert got["Tech"] == pytest.approx(0.8)
    assert got["Energy"] == pytest.approx(0.2)


def test_macro_reading_is_visible_from_its_release_day(spark):
    # Made-up readings: May's value released on June 5, then revised on June 7.
    readings = spark.createDataFrame(
        [
            ("RATE", dt.date(2024, 4, 1), dt.date(2024, 5, 3), 5.0),
            ("RATE", dt.date(2024, 5, 1), dt.date(2024, 6, 5), 5.25),
            ("RATE", dt.date(2024, 5, 1), dt.date(2024, 6, 7), 5.5),
        ],
        MACRO_READINGS,
    )
    days = spark.createDataFrame([(dt.date(2024, 6, d),) for d in (4, 5, 6, 7)], "price_date date")
    got = {r.price_date.day: (r.obs_date.month, r.value) for r in MC.macro_asof_join(days, readings, AS_OF).collect()}
    assert got == {4: (4, 5.0), 5: (5, 5.25), 6: (5, 5.25), 7: (5, 5.5)}


def test_beta_is_null_against_a_flat_market(spark):
    days = [dt.date(2024, 6, 3 + i) for i in range(4)]
    daily = spark.createDataFrame(
        [("Tech", 0, d, r) for d, r in zip(days, [0.01, -0.02, 0.03, 0.0])],
        "sector_name string, sector_order int, price_date date, sector_return double",
    )
    flat = spark.createDataFrame([(d, 0.0) for d in days], "price_date date, m double")
    row = MK.alpha_beta(daily, flat).first()
    assert row.beta is None and row.alpha is None
    assert MK.market_correlation(daily, flat).first().correlation is None


def test_quality_checks_on_small_rows(spark):
    # Made-up rows: a repeated key (one exact copy, one revision), a symbol whose
    # only row is unusable, and a fresh and a stale symbol.
    bars = [
        ("AAA", day(1), 10.0),
        ("AAA", day(1), 10.0),
        ("BBB", day(2), 20.0),
        ("CCC", day(1), 0.0),
        ("DDD", day(4), 30.0),
    ]
    raw = raw_rows(spark, bars).unionByName(
        raw_rows(spark, [("BBB", day(2), 21.0)]).withColumn("created_at", F.lit(LANDED) + F.expr("INTERVAL 1 HOUR"))
    )
    unique = {r.symbol: (r.n_rows, r.n_distinct) for r in Q.check_unique(raw).collect()}
    assert unique == {"AAA": (2, 1), "BBB": (2, 2)}

    fresh = {r.symbol: (r.age_days, r.stale) for r in Q.data_freshness(raw, AS_OF).collect()}
    assert fresh == {"AAA": (1, False), "BBB": (2, False), "CCC": (None, True), "DDD": (4, True)}

    universe = spark.createDataFrame([("AAA",), ("CCC",), ("EEE",)], "symbol string")
    status = {r.symbol: (r.status, r.n_days) for r in Q.ingest_status(universe, Q.window_usage(raw, universe, AS_OF)).collect()}
    assert status == {"AAA": ("loaded", 1), "CCC": ("failed", 0), "EEE": ("empty", 0)}


def test_anomaly_needs_thirty_previous_returns_and_spread(spark):
    closes = [100.0]
    for i in range(31):
        closes.append(closes[-1] * (1.01 if i % 2 == 0 else 0.99))
    closes.append(closes[-1] * 1.5)
    bars = [("AAA", day(200 - i), c) for i, c in enumerate(closes)]
    flagged = Q.anomaly_detection(raw_rows(spark, bars)).collect()
    assert [r.price_date.isoformat() for r in flagged] == [day(200 - len(closes) + 1)]

    flat = [("BBB", day(200 - i), 50.0) for i in range(40)] + [("BBB", day(160), 80.0)]
    assert Q.anomaly_detection(raw_rows(spark, flat)).count() == 0


def test_period_returns_use_calendar_starts(spark):
    returns = {
        dt.date(2023, 6, 14): 0.5,
        dt.date(2023, 6, 15): 0.01,
        dt.date(2023, 12, 29): 0.02,
        dt.date(2024, 1, 2): 0.03,
        dt.date(2024, 3, 15): 0.04,
        dt.date(2024, 5, 15): 0.05,
        dt.date(2024, 6, 14): 0.06,
        dt.date(2024, 6, 15): 0.7,
    }
    daily = spark.createDataFrame(
        [("Tech", 0, d, r) for d, r in returns.items()] + [("Empty", 1, dt.date(2024, 6, 3), None)],
        "sector_name string, sector_order int, price_date date, sector_return double",
    )
    got = {r.sector_name: r for r in P.period_returns(daily, "2024-06-15").collect()}

    def comp(*rs):
        out = 1.0
        for x in rs:
            out *= 1 + x
        return out - 1

    tech = got["Tech"]
    assert tech.ret_1m == pytest.approx(comp(0.05, 0.06))
    assert tech.ret_3m == pytest.approx(comp(0.04, 0.05, 0.06))
    assert tech.ret_ytd == pytest.approx(comp(0.03, 0.04, 0.05, 0.06))
    assert tech.ret_1y == pytest.approx(comp(0.01, 0.02, 0.03, 0.04, 0.05, 0.06))
    empty = got["Empty"]
    assert empty.ret_1m is None and empty.ret_ytd is None


def test_rotation_compares_with_the_immediately_preceding_month(spark):
    rows = [
        ("Tech", 0, dt.date(2024, 1, 10), 0.05),
        ("Energy", 1, dt.date(2024, 1, 10), 0.01),
        ("Tech", 0, dt.date(2024, 2, 10), 0.01),
        ("Energy", 1, dt.date(2024, 2, 10), 0.01),
        # Energy has no return in March; Tech has one, and both return in April.
        ("Tech", 0, dt.date(2024, 3, 10), 0.02),
        ("Energy", 1, dt.date(2024, 3, 10), None),
        ("Tech", 0, dt.date(2024, 4, 10), 0.01),
        ("Energy", 1, dt.date(2024, 4, 10), 0.03),
    ]
    daily = spark.createDataFrame(rows, "sector_name string, sector_order int, price_date date, sector_return double")
    got = {(r.sector_name, r.month_start.month): (r.rank_no, r.rank_change, r.signal) for r in SG.sector_rotation(daily).collect()}
    assert got[("Tech", 1)] == (1, None, "hold")
    assert got[("Energy", 1)] == (2, None, "hold")
    # A tie in February goes to the first declared sector.
    assert got[("Tech", 2)] == (1, 0, "hold")
    assert got[("Energy", 2)] == (2, 0, "hold")
    assert ("Energy", 3) not in got
    assert got[("Energy", 4)] == (1, None, "hold")
    assert got[("Tech", 4)] == (2, -1, "out")


def test_momentum_crossovers_match_a_direct_computation(spark):
    rets = [None] + [0.01] * 54 + [-0.05] * 15 + [0.08] * 25
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(len(rets))]
    daily = spark.createDataFrame(
        [("Tech", 0, d, r) for d, r in zip(days, rets)],
        "sector_name string, sector_order int, price_date date, sector_return double",
    )
    levels, level = [], 100.0
    for r in rets:
        level *= 1 + (r or 0.0)
        levels.append(level)

    def mean_of(i, n):
        return sum(levels[i - n + 1 : i + 1]) / n if i + 1 >= n else None

    momentum = [
        (mean_of(i, 20) / mean_of(i, 50) - 1) if mean_of(i, 50) is not None else None for i in range(len(levels))
    ]
    want = []
    for i, now in enumerate(momentum):
        prev = momentum[i - 1] if i else None
        if prev is not None and now is not None and prev <= 0 < now:
            want.append((days[i], "up"))
        elif prev is not None and now is not None and prev >= 0 > now:
            want.append((days[i], "down"))
    got = [(r.price_date, r.crossover) for r in SG.sector_momentum(daily).where("crossover IS NOT NULL").orderBy("price_date").collect()]
    assert got == want
    assert [c for _, c in got] == ["down", "up"]
