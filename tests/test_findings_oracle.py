"""Correlations, rankings and findings against reference SQL."""

import pytest

from sectorscope import jobs
from sectorscope.operators import correlation as C
from sectorscope.operators import findings as FD
from tests.frames import assert_matches_sql

CASES = [
    ("sector_correlations", jobs.sector_correlations, C.SECTOR_CORRELATIONS_SQL),
    ("sector_ranking", jobs.sector_ranking, FD.SECTOR_RANKING_SQL),
    ("top_performer", jobs.top_performer, FD.TOP_PERFORMER_SQL),
    ("worst_performer", jobs.worst_performer, FD.WORST_PERFORMER_SQL),
    ("least_volatile", jobs.least_volatile, FD.LEAST_VOLATILE_SQL),
    ("best_sharpe", jobs.best_sharpe, FD.BEST_SHARPE_SQL),
    ("highest_correlation", jobs.highest_correlation, FD.HIGHEST_CORRELATION_SQL),
    ("lowest_correlation", jobs.lowest_correlation, FD.LOWEST_CORRELATION_SQL),
    ("insights", jobs.insights, FD.INSIGHTS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_matches_sql(job(spark, folder), folder, sql)


def test_summary_lines(spark, sf001):
    rows = jobs.executive_summary(spark, sf001).collect()
    sections = {(r.section, r.line_no) for r in rows}
    assert {("performance", 1), ("performance", 2), ("risk", 1), ("risk", 2)} <= sections
    assert all("--" not in r.text and "+-" not in r.text for r in rows)
    n_sectors = jobs.sector_metrics(spark, sf001).count()
    assert sum(1 for r in rows if r.section == "sectors") == n_sectors


def test_summary_names_every_sector_and_value(spark):
    metrics = spark.createDataFrame(
        [("Energy", 1, 0.1234, 0.2, 0.617), ("Utilities", 2, -0.05, 0.1, None)],
        "sector_name string, sector_order int, total_return_1y double, volatility_1y double, sharpe_ratio double",
    )
    pairs = spark.createDataFrame(
        [("Energy", "Utilities", 200, 0.456), ("Utilities", "Energy", 200, 0.456)],
        "sector_a string, sector_b string, n_days bigint, correlation double",
    )
    found = FD.insights(metrics, pairs, metrics.select("sector_name", "sector_order"))
    texts = {(r.section, r.line_no): r.text for r in FD.executive_summary(metrics, found).collect()}
    expected = {
        ("performance", 1): ("Energy", "+12.34%"),
        ("performance", 2): ("Utilities", "-5.00%"),
        ("risk", 1): ("Utilities", "10.00%"),
        ("risk", 2): ("Energy", "0.62"),
        ("correlation", 1): ("Energy", "Utilities", "0.46"),
        ("correlation", 2): ("Energy", "Utilities", "0.46"),
        ("sectors", 1): ("Energy", "+12.34%", "20.00%", "0.62"),
        ("sectors", 2): ("Utilities", "-5.00%", "10.00%", "n/a"),
    }
    assert texts.keys() == expected.keys()
    assert all(part in texts[key] for key, parts in expected.items() for part in parts)


def test_correlation_matrix_is_square(spark, sf001):
    m = jobs.correlation_matrix(spark, sf001)
    rows = m.collect()
    assert m.columns[0] == "sector"
    assert [r.sector for r in rows] == m.columns[1:]
    for r in rows:
        for c in m.columns[1:]:
            assert r[c] == next(x for x in rows if x.sector == c)[r.sector]
