"""Half-hourly sector returns from the quote stream: reference SQL, restarts, stops and late messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sectorscope import jobs
from sectorscope.operators.bars import clean_bars, multi_source_merge
from sectorscope.operators.universe import sector_universe
from sectorscope.sources import day_runs
from sectorscope.sources.schemas import QUOTE_UPDATES
from sectorscope.sources.tables import Tables
from sectorscope.streaming import alerts, live
from tests.frames import assert_matches_sql


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_matches_sql(jobs.live_sector_returns(spark, folder), folder, live.LIVE_SECTOR_RETURNS_SQL)


def test_restart_with_redelivered_messages_changes_nothing(spark, odd, tmp_path):
    t = Tables(spark, odd)
    source, table, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "table", "checkpoint"))
    late_half = F.col("received_at") >= F.lit("2024-07-01").cast("timestamp")
    for rows in (t.quote_updates.where(late_half), t.quote_updates):
        rows.repartition(2).write.mode("append").parquet(source)
        live.start_snapshot_merge(spark, source, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    found = live.live_sector_returns(live.read_snapshots(spark, table), multi_source_merge(t.stock_prices), sector_universe(t.sector_map))
    assert_matches_sql(found, odd, live.LIVE_SECTOR_RETURNS_SQL)


def test_late_messages_correct_their_half_hour_and_a_stopped_merge_loses_nothing(spark, tmp_path, monkeypatch):
    day = dt.date(2024, 11, 4)
    at = lambda hour, minute: dt.datetime(2024, 11, 4, hour, minute)
    message = lambda k, symbol, event, price: (k, symbol, day, event, at(23, 0), None, None, None, price, None)
    frame = lambda *rows: spark.createDataFrame(list(rows), QUOTE_UPDATES)
    table = f"{tmp_path}/table"
    live.merge_snapshots(frame(message(1, "AAAAA", at(15, 5), 110.0), message(2, "BBBBB", at(15, 29), 60.0), message(3, "CCCCC", at(15, 1), 9.0)), table)
    late = frame(message(4, "AAAAA", at(15, 20), 120.0), message(5, "BBBBB", at(15, 2), 1.0), message(6, "BBBBB", at(15, 30), float("nan")))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopping:
        stopping.setattr(day_runs, "complete_days", stop)
        with pytest.raises(InterruptedError):
            live.merge_snapshots(late, table)
    live.merge_snapshots(late, table)
    live.merge_snapshots(late, table)

    # AAAAA's close of the trading day itself must not be used; CCCCC has no earlier close.
    bars = spark.createDataFrame(
        [("AAAAA", dt.date(2024, 10, 1), 100.0), ("AAAAA", day, 7.0), ("BBBBB", dt.date(2024, 11, 1), 50.0)], "symbol string, price_date date, close_price double"
    )
    members = spark.createDataFrame([(s, "Energy") for s in ("AAAAA", "BBBBB", "CCCCC")], "symbol string, sector_name string")
    (row,) = live.live_sector_returns(live.read_snapshots(spark, table), bars, members).collect()
    assert (row.n_members, row.window_start.minute) == (2, 0)
    assert row.sector_return == pytest.approx((0.2 + 0.2) / 2)


def test_alerts_survive_restarts_redeliveries_and_arrival_order(spark, odd, tmp_path):
    t = Tables(spark, odd)
    usual = alerts.usual_moves(clean_bars(t.stock_prices))
    source, table, checkpoint = (f"{tmp_path}/{name}" for name in ("source", "table", "checkpoint"))
    for rows in (t.quote_updates.where("update_id % 2 = 0"), t.quote_updates):
        rows.repartition(1).write.mode("append").parquet(source)
        alerts.start_alarm_stream(spark, source, usual, table, checkpoint).awaitTermination()
    assert_matches_sql(alerts.price_alerts(spark, table), odd, alerts.LIVE_PRICE_ALERTS_SQL)
