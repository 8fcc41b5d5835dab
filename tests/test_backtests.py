"""Small worked cases of contributions, weighted returns, regimes, backtests and the bar quarantine."""

import datetime as dt

import numpy as np
import pytest

from sectorscope.operators import backtests as BT
from sectorscope.operators import macro as MC
from sectorscope.operators import market as MK
from sectorscope.operators import members as MB
from sectorscope.sources import quarantine as QN
from sectorscope.sources.schemas import COMPANIES, MACRO_READINGS, SECTOR_INDICES, STOCK_PRICES

LANDED = dt.datetime(2024, 12, 1, 6)
DAYS = [dt.date(2024, 11, 1) + dt.timedelta(days=k) for k in range(30)]
DAILY = "sector_name string, price_date date, sector_return double"


def features(spark, closes):
    """Feature rows from {symbol: closes on consecutive days}."""
    rows = [
        (symbol, DAYS[k], close, close / values[k - 1] - 1 if k else None)
        for symbol, values in closes.items() for k, close in enumerate(values)
    ]
    return spark.createDataFrame(rows, "symbol string, price_date date, close_price double, daily_return double")


def members(spark, *rows):
    return spark.createDataFrame([(symbol, sector, 0) for symbol, sector in rows], "symbol string, sector_name string, sector_order int")


def test_contributions_split_each_day_among_members_with_a_return(spark):
    feats = features(spark, {"AAAAA": [100.0, 110.0, 121.0], "BBBBB": [50.0, 60.0]})
    rows = MB.member_contribution(feats, members(spark, ("AAAAA", "Energy"), ("BBBBB", "Energy"), ("AAAAA", "Utilities"))).collect()
    got = {(r.sector_name, r.symbol): (r.n_days, pytest.approx(r.contribution)) for r in rows}
    assert got == {
        ("Energy", "AAAAA"): (2, 0.1 / 2 + 0.1), ("Energy", "BBBBB"): (1, 0.2 / 2), ("Utilities", "AAAAA"): (2, 0.2),
    }


def test_weights_use_the_previous_close_and_skip_unknown_sizes(spark):
    feats = features(spark, {"AAAAA": [100.0, 110.0], "BBBBB": [50.0, 60.0], "CCCCC": [10.0, 5.0]})
    companies = spark.createDataFrame(
        [("AAAAA", "A", None, 3, "USD", LANDED), ("BBBBB", "B", None, 2, "USD", LANDED), ("CCCCC", "C", None, None, "USD", LANDED)], COMPANIES
    )
    sector = members(spark, ("AAAAA", "Energy"), ("BBBBB", "Energy"), ("CCCCC", "Energy"))
    first, second = MB.cap_weighted_returns(feats, sector, companies).orderBy("price_date").collect()
    assert (first.n_weighted, first.cap_weighted_return, first.equal_weighted_return) == (0, None, None)
    assert second.n_weighted == 2
    assert second.cap_weighted_return == pytest.approx((300 * 0.1 + 100 * 0.2) / 400)
    assert second.equal_weighted_return == pytest.approx((0.1 + 0.2 - 0.5) / 3)


def test_tracking_error_ignores_a_constant_gap_and_needs_two_shared_days(spark):
    market = spark.createDataFrame(list(zip(DAYS[:3], [0.01, -0.02, 0.03])), "price_date date, m double")
    daily = spark.createDataFrame(
        [("Energy", d, m + 0.5) for d, m in zip(DAYS[:3], [0.01, -0.02, 0.03])] + [("Utilities", DAYS[0], 0.1), ("Utilities", DAYS[5], 0.1)], DAILY
    )
    got = {r.sector_name: (r.n_days, r.tracking_error) for r in MK.tracking_error(daily, market).collect()}
    assert got == {"Energy": (3, pytest.approx(0, abs=1e-12)), "Utilities": (1, None)}


def test_regimes_split_at_the_median_of_released_readings(spark):
    # Readings come out a day late, so the first day has none.
    readings = spark.createDataFrame(
        [("VIX", DAYS[k], DAYS[k + 1], value) for k, value in enumerate([10.0, 20.0, 20.0, 40.0])], MACRO_READINGS
    )
    daily = spark.createDataFrame([("Energy", DAYS[k], r) for k, r in enumerate([9.0, 0.1, 0.2, 0.3, 0.4])], DAILY)
    got = {r.regime: r for r in MC.regime_returns(daily, readings, DAYS[5]).collect()}
    assert {k: (r.n_days, r.vix_median) for k, r in got.items()} == {"below": (3, 20.0), "above": (1, 20.0)}
    assert got["below"].mean_return == pytest.approx(0.2) and got["above"].volatility is None


def test_value_at_risk_backtest_counts_breaches_like_a_plain_loop(spark):
    returns = np.random.default_rng(5).normal(0, 0.02, 30).tolist()
    daily = spark.createDataFrame(
        [("Energy", d, r) for d, r in zip(DAYS, returns)] + [("Utilities", d, 0.01) for d in DAYS[:6]] + [("Energy", dt.date(2024, 12, 24), None)], DAILY
    )
    (row,) = BT.value_at_risk_backtest(daily, confidence=0.8, n=6).collect()
    breaches = sum(returns[k] < np.quantile(returns[k - 6 : k], 0.2) for k in range(6, 30))
    assert (row.sector_name, row.n_days, row.n_breaches) == ("Energy", 24, breaches)
    assert 0 < breaches < 24 and row.breach_rate == pytest.approx(breaches / 24)


def test_signal_backtest_holds_what_was_bought_the_month_before(spark):
    month = lambda m: dt.date(2024, m, 1)
    rotation = spark.createDataFrame(
        [("A", month(1), 0.1), ("B", month(1), 0.3), ("A", month(2), 0.2), ("B", month(2), -0.1), ("A", month(4), 0.5)],
        "sector_name string, month_start date, month_return double",
    )
    signals = spark.createDataFrame(
        [("A", month(1), "buy"), ("B", month(1), "sell"), ("A", month(2), "buy")], "sector_name string, month_start date, signal string"
    )
    got = [tuple(r)[1:] for r in BT.signal_backtest(rotation, signals).orderBy("month_start").collect()]
    expected = [(0, 0, 0.2, 1, 1.2), (1, 0.2, 0.05, 1.2, 1.26), (0, 0, 0.5, 1.2, 1.89)]  # February's buy is not held in April
    assert got == [pytest.approx(row) for row in expected]


def test_published_index_is_scaled_to_the_first_shared_day(spark):
    levels = spark.createDataFrame([("Energy", DAYS[k], v) for k, v in enumerate([100.0, 110.0, 99.0])], "sector_name string, price_date date, level double")
    later = LANDED + dt.timedelta(days=1)
    published = spark.createDataFrame(
        [
            ("SXENE", "Energy", DAYS[0], -1.0, LANDED), ("SXENE", "Energy", DAYS[1], 7.0, LANDED), ("SXENE", "Energy", DAYS[1], 5.0, later),
            ("SXENE", "Energy", DAYS[2], 4.0, LANDED), ("SXOLD", "Energy", dt.date(2020, 1, 1), 4.0, LANDED), ("SXUTI", "Utilities", DAYS[0], 4.0, LANDED),
        ], SECTOR_INDICES,
    )
    rows = BT.sector_index_check(levels, published).orderBy("index_symbol", "price_date").collect()
    assert [(r.index_symbol, r.published_level) for r in rows] == [
        ("SXENE", None), ("SXENE", pytest.approx(110)), ("SXENE", pytest.approx(88)), ("SXOLD", None), ("SXOLD", None), ("SXOLD", None),
    ]
    assert [r.ratio for r in rows[:3]] == [None, pytest.approx(1), pytest.approx(99 / 88)]


def test_every_landed_bar_is_accepted_or_quarantined_unchanged(spark, tmp_path):
    nan = float("nan")
    cases = [("2024-11-01", 5.0, 10), ("2021-02-30", 5.0, 10), (None, None, None), ("2024-11-01", nan, 0), ("2024-11-01", nan, 0), ("1990-01-02", 1e8, 1)]
    raw = spark.createDataFrame([("AAAAA", d, None, None, None, c, v, None, LANDED, "feed_a") for d, c, v in cases], STOCK_PRICES)
    bad = QN.split_bars(raw, f"{tmp_path}/accepted", f"{tmp_path}/quarantine")
    flags = sorted((r.bad_date, r.bad_close, r.bad_volume) for r in bad.collect())
    assert flags == [(False, True, False), (False, True, True), (False, True, True), (True, False, False), (True, True, True)]
    accepted = spark.read.parquet(f"{tmp_path}/accepted")
    assert accepted.columns == raw.columns
    assert accepted.union(bad.select(raw.columns)).exceptAll(raw).count() == 0 and accepted.count() == 1


def test_macro_studies_have_a_row_only_for_pairs_with_a_shared_month(spark):
    readings = spark.createDataFrame(
        [("RATE", dt.date(2024, m, 1), dt.date(2024, m, 20), float(m * m)) for m in (9, 10, 11)] + [("INFLATION", dt.date(2020, 1, 1), dt.date(2020, 2, 1), 1.0)],
        MACRO_READINGS,
    )
    daily = spark.createDataFrame([("Energy", dt.date(2024, m, 5), r) for m, r in ((10, 0.1), (11, 0.2))] + [("Utilities", dt.date(2024, 1, 5), 0.1)], DAILY)
    staged = MC.stg_macro_indicators(readings)
    (row,) = MC.macro_factor_exposure(daily, staged).collect()
    # Changes of 19 and 21 meet returns of 0.1 and 0.2.
    assert (row.sector_name, row.indicator, row.n_months, row.slope) == ("Energy", "RATE", 2, pytest.approx(0.05))
    assert [r.correlation for r in MC.macro_correlation(daily, staged).collect()] == [pytest.approx(1)]
