"""Month-end reports: restated sector metrics and the weightings held from month to month."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from sectorscope import jobs
from sectorscope.plans import restatement as RS
from sectorscope.sources.schemas import STOCK_PRICES


def bar(symbol, day, close, landed):
    """A raw bar of the primary feed, made up for the test."""
    values = {"symbol": symbol, "date": day, "close_price": close, "volume": 10, "created_at": landed, "source": "feed_a"}
    return tuple(values.get(f.name) for f in STOCK_PRICES.fields)


def restated(spark, bars):
    members = spark.createDataFrame([("AAAAA", "Energy", 0), ("BBBBB", "Energy", 0)], "symbol string, sector_name string, sector_order int")
    as_ofs = spark.createDataFrame([(dt.date(2024, 2, 1),), (dt.date(2024, 3, 1),)], "as_of date")
    versions = RS.bar_versions(spark.createDataFrame(bars, STOCK_PRICES), members)
    return {r.as_of.month: r for r in RS.sector_metrics_restatement(versions, members, as_ofs).collect()}


def test_revised_and_late_bars_change_only_the_reports_before_they_landed(spark):
    soon, later = dt.datetime(2024, 1, 31, 20), dt.datetime(2024, 2, 10)
    bars = [bar("AAAAA", f"2024-01-{day}", close, soon) for day, close in (("29", 100.0), ("30", 110.0), ("31", 121.0))]
    rows = restated(spark, bars)
    assert rows[2].n_changed == 0 and rows[2].first_return == rows[2].final_return == pytest.approx(0.21)
    rows = restated(spark, [*bars, bar("AAAAA", "2024-01-30", 100.0, later), bar("BBBBB", "2024-01-31", 5.0, later)])
    assert rows[2].n_changed == 2
    assert rows[2].first_return == pytest.approx(0.21) and rows[2].final_return == pytest.approx(0.21)
    assert rows[2].first_volatility == pytest.approx(0, abs=1e-9) and rows[2].final_volatility > 1
    assert rows[3].n_changed == 0 and rows[3].first_volatility == rows[3].final_volatility


def test_sector_without_bars_at_first_has_no_first_figures(spark):
    never = bar("AAAAA", "2024-01-31", 7.0, None)
    row = restated(spark, [bar("AAAAA", "2024-01-30", 5.0, dt.datetime(2024, 2, 2)), never])[2]
    assert (row.n_changed, row.first_return, row.first_volatility) == (2, None, None)
    assert row.final_return == pytest.approx(0.4)
    assert restated(spark, []) == {}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_backtest_holds_the_weights_of_the_year_before(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {(r.month_start, r.weighting): r for r in jobs.diversification_backtest(spark, folder).collect()}
    assert {w for _, w in got} == {"equal", "inverse_variance", "min_variance"}
    month = sorted(m for m, _ in got)[-1]
    until = (month + dt.timedelta(days=32)).replace(day=1)
    weights = {
        "inverse_variance": jobs.diversification_weights(spark, folder, str(month)),
        "min_variance": jobs.min_variance_weights(spark, folder, str(month)),
        "equal": jobs.sector_daily_series(spark, folder, str(month)).selectExpr("sector_name", "1.0D weight").distinct(),
    }
    # Only the first bar of a window lacks a return, so a year that ends with the month gives the month's returns.
    series = pd.DataFrame(
        [(r.price_date, r.sector_name, r.sector_return) for r in jobs.sector_daily_series(spark, folder, str(until)).collect()],
        columns=["day", "sector", "value"],
    )
    series = series[series.day >= month].dropna()
    panel = series.pivot(index="day", columns="sector", values="value").fillna(0)
    for name, rows in weights.items():
        held = pd.Series({r.sector_name: r.weight for r in rows.collect()})
        earned = (panel * (held / held.sum()).reindex(panel.columns).fillna(0)).sum(axis=1)
        row = got[month, name]
        assert row.n_days == len(earned)
        assert row.month_return == pytest.approx(np.prod(1 + earned) - 1, abs=1e-6)
        assert row.volatility == pytest.approx(earned.std() * 252**0.5, abs=1e-5)
