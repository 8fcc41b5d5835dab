"""Jobs that keep state between runs, against full builds and reference SQL."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sectorscope import jobs
from sectorscope.functions.columns import utc_day
from sectorscope.operators import bars as B
from sectorscope.operators import features, sectors
from sectorscope.operators import universe as U
from sectorscope.plans import batch_refresh as BR
from sectorscope.plans import fact_refresh as FR
from sectorscope.plans import marts as MT
from sectorscope.sources.kept_runs import KeptRuns
from sectorscope.sources.schemas import STOCK_PRICES
from sectorscope.sources.tables import Tables
from tests.frames import assert_matches_sql, assert_same_rows, rows_of_spark


def scratch() -> str:
    return tempfile.mkdtemp(prefix="refresh-")


@pytest.fixture(scope="module")
def bars(spark):
    """Invented bars of four symbols: late, revised, repeated and second-feed ones, some after a long halt."""
    rows = []

    def add(symbol, day, close, landed=None, feed="feed_a", volume=10):
        date = dt.date(2024, 1, 1) + dt.timedelta(days=day)
        at = dt.datetime(2024, 1, 1, 6, tzinfo=dt.timezone.utc) + dt.timedelta(days=landed or day + 1)
        rows.append((symbol, date.isoformat(), None, None, None, close, volume, close, at, feed))

    for day in range(100):
        add("AAA", day, 10.0 + day % 7)
        if day not in (40, 41) and not 50 <= day < 95:
            add("BBB", day, 20.0 + day % 5)
        if day >= 60:
            add("CCC", day, 5.0 + day % 3, feed="feed_b")
    add("AAA", 97, 99.0, landed=99)  # revised
    add("AAA", 5, 77.0, landed=100)  # revised long after
    add("BBB", 40, 33.0, landed=99)  # late
    add("CCC", 98, 6.0, landed=99, feed="feed_b")  # same close again
    add("CCC", 70, 8.0, landed=100)  # the preferred feed comes later
    add("DDD", 99, 1.0, volume=0)  # never usable
    rows.append(rows[0])
    return spark.createDataFrame(rows, STOCK_PRICES)


def full_build(raw, dim):
    return rows_of_spark(MT.fact_daily_performance(B.staged_bars(raw), dim), ["symbol", "sector_name", "price_date", "close_price", "daily_return", "volatility_30d", "cumulative_return"])


def facts_of(spark, table, dim):
    facts = FR.read_facts(spark, table, dim)
    return rows_of_spark(facts, facts.columns)


def test_refreshed_facts_equal_a_full_build_after_every_run(spark, bars):
    dim, table = spark.createDataFrame([("AAA", "Tech")], "symbol string, sector_name string"), scratch()
    for day in ("2024-03-01", "2024-04-08", "2024-04-09", "2024-04-10"):
        last = dt.date.fromisoformat(day)
        FR.refresh_facts(bars, table, last)
        landed = bars.where(utc_day("created_at") <= F.lit(day).cast("date"))
        assert_same_rows(facts_of(spark, table, dim), full_build(landed, dim), label=day)
        runs = len(KeptRuns(spark, table).done)
        FR.refresh_facts(bars, table, last)
        assert len(KeptRuns(spark, table).done) == runs


def test_a_run_writes_only_changed_facts(spark, bars):
    table = scratch()
    FR.refresh_facts(bars, table, dt.date(2024, 4, 8))
    FR.refresh_facts(bars, table, dt.date(2024, 4, 9))  # AAA from day 97, BBB from day 40, a new day of CCC
    state = KeptRuns(spark, table)
    written = state.latest("facts").groupBy("symbol").agg(F.min("price_date").alias("first")).collect()
    assert {r.symbol: r["first"] for r in written} == {"AAA": dt.date(2024, 4, 7), "BBB": dt.date(2024, 2, 10), "CCC": dt.date(2024, 4, 8)}


def test_a_stopped_run_leaves_the_facts_as_they_were(spark, bars, monkeypatch):
    dim, table = spark.createDataFrame([], "symbol string, sector_name string"), scratch()
    FR.refresh_facts(bars, table, dt.date(2024, 4, 8))
    before = facts_of(spark, table, dim)
    with monkeypatch.context() as stopped:
        stopped.setattr(KeptRuns, "complete", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            FR.refresh_facts(bars, table, dt.date(2024, 4, 10))
    assert_same_rows(facts_of(spark, table, dim), before)
    FR.refresh_facts(bars, table, dt.date(2024, 4, 10))
    assert_same_rows(facts_of(spark, table, dim), full_build(bars, dim))


@pytest.mark.parametrize("name,sql", [("fact_daily_refresh", FR.FACT_DAILY_REFRESH_SQL), ("daily_batch_refresh", BR.DAILY_BATCH_REFRESH_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_jobs_match_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(jobs, name)(spark, path), path, sql)


def test_days_taken_in_together_or_singly_give_the_same_report(spark, bars):
    mapped = spark.createDataFrame([("aaa ",), ("DDD",)], "symbol string")
    together, singly = scratch(), scratch()
    BR.take_in(bars, mapped, together, dt.date(2024, 4, 10))
    for day in (6, 8, 9, 9, 10):
        BR.take_in(bars, mapped, singly, dt.date(2024, 4, day))
    reports = [BR.read_report(spark, table) for table in (together, singly)]
    assert_same_rows(*(rows_of_spark(report, BR.REPORT.names) for report in reports))
    n_new = reports[1].agg(F.sum("n_new")).first()[0]
    assert n_new == MT.fact_daily_performance(B.staged_bars(bars), mapped.withColumn("sector_name", F.lit("x"))).count()


def test_repeats_and_missing_values_count_once_in_any_split_into_runs(spark):
    rows = []  # invented bars, some without a symbol, day, close or volume
    for landed, symbol, date, close, volume in [
        (2, "AAA", "2024-01-01", 1.0, 5), (2, "AAA", "2024-01-01", 1.0, 5), (2, "BBB", "2024-01-01", 2.0, 5), (2, None, "2024-01-01", 3.0, 5),
        (3, "BBB", "2024-01-01", 2.0, 5), (3, None, "2024-01-01", 4.0, 5), (3, "AAA", None, 1.0, 5), (3, "CCC", "2024-01-02", None, 5),
        (4, "BBB", "2024-01-01", 9.0, 5), (4, "AAA", None, 1.0, 5), (4, "AAA", "2024-01-03", 1.0, None), (4, "CCC", "2024-01-02", 7.0, 5),
    ]:
        at = dt.datetime(2024, 1, landed, 6, tzinfo=dt.timezone.utc)
        rows.append((symbol, date, None, None, None, close, volume, close, at, "feed_a"))
    raw, mapped = spark.createDataFrame(rows, STOCK_PRICES), spark.createDataFrame([("AAA",)], "symbol string")
    columns = ["landing_date", "n_new", "n_revised", "n_repeated_keys"]
    wanted = [(dt.date(2024, 1, 2), 3, 0, 1), (dt.date(2024, 1, 3), 0, 1, 3), (dt.date(2024, 1, 4), 1, 1, 5)]
    for runs in ([4], [3, 4]):
        table = scratch()
        for day in runs:
            BR.take_in(raw, mapped, table, dt.date(2024, 1, day))
        report = BR.read_report(spark, table).select(columns).orderBy("landing_date")
        assert [tuple(row) for row in report.collect()] == wanted


def test_bars_are_shuffled_once_for_the_facts_and_once_for_the_changes(spark, bars):
    fresh = FR.candidate_bars(bars).withColumn("landing_date", utc_day("created_at"))
    known = spark.createDataFrame([], FR.FACTS)
    exchanges = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
    assert exchanges(FR.changed_facts(fresh, known)) == 1
    assert exchanges(BR.bar_changes(fresh, known)) == 2  # the second one adds up the counts per landing day


def test_batch_outputs_follow_the_last_day(spark, odd):
    out = scratch()
    jobs.daily_batch_refresh(spark, odd, "2024-12-31", out=out)
    metrics = MT.read_table(spark, os.path.join(out, "sector_metrics"))
    t = Tables(spark, odd)
    landed = t.stock_prices.where(F.col("created_at") < F.lit("2025-01-01").cast("timestamp"))
    wanted = sectors.sector_metrics(
        sectors.sector_daily_returns(features.symbol_features(landed, U.universe_symbols(t.sector_map), "2024-12-31"), U.sector_universe(t.sector_map))
    )
    assert_same_rows(rows_of_spark(metrics, wanted.columns), rows_of_spark(wanted, wanted.columns))
    assert {r.check_name for r in MT.read_table(spark, os.path.join(out, "quality_alerts")).collect()} >= {"check_unique"}


def test_a_stopped_write_keeps_the_previous_table(spark, monkeypatch):
    path = os.path.join(scratch(), "table")
    MT.write_table(spark.range(3), path)
    with monkeypatch.context() as stopped:
        stopped.setattr(KeptRuns, "complete", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            MT.write_table(spark.range(5), path)
    assert MT.read_table(spark, path).count() == 3
    MT.write_table(spark.range(7), path)
    assert MT.read_table(spark, path).count() == 7
