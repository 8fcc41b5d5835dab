"""Data-quality, run-log, company and quote queries against reference SQL."""

import pytest

from sectorscope import jobs
from sectorscope.operators import company as CO
from sectorscope.operators import quality as Q
from sectorscope.operators import quotes as QT
from sectorscope.operators import runs as RN
from tests.frames import assert_matches_sql

CASES = [
    ("schema_validation", jobs.schema_validation, Q.SCHEMA_VALIDATION_SQL),
    ("check_not_null", jobs.check_not_null, Q.CHECK_NOT_NULL_SQL),
    ("check_unique", jobs.check_unique, Q.CHECK_UNIQUE_SQL),
    ("check_relationships", jobs.check_relationships, Q.CHECK_RELATIONSHIPS_SQL),
    ("ingest_status", jobs.ingest_status, Q.INGEST_STATUS_SQL),
    ("ingestion_metrics", jobs.ingestion_metrics, Q.INGESTION_METRICS_SQL),
    ("missing_data", jobs.missing_data, Q.MISSING_DATA_SQL),
    ("data_freshness", jobs.data_freshness, Q.DATA_FRESHNESS_SQL),
    ("anomaly_detection", jobs.anomaly_detection, Q.ANOMALY_DETECTION_SQL),
    ("quality_alerts", jobs.quality_alerts, Q.QUALITY_ALERTS_SQL),
    ("run_health", jobs.run_health, RN.RUN_HEALTH_SQL),
    ("job_success_rates", jobs.job_success_rates, RN.JOB_SUCCESS_RATES_SQL),
    ("company_enrichment", jobs.company_enrichment, CO.COMPANY_ENRICHMENT_SQL),
    ("quote_feed_lateness", jobs.quote_feed_lateness, QT.QUOTE_FEED_LATENESS_SQL),
    ("stream_batch_reconciliation", jobs.stream_batch_reconciliation, QT.STREAM_BATCH_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_matches_sql(job(spark, folder), folder, sql)
