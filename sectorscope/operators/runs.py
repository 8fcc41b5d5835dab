"""Health of the daily job runs from the run log (one row per run attempt)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.functions.columns import whole_seconds_between

# The daily timetable's target: every job of a business day done within two hours.
SLA_SECONDS = 7200


def run_health(run_log: DataFrame, sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """Per job and business day: attempts, failures, outcome, busy and elapsed time, SLA breach.

    The final status is that of the highest attempt (ties: latest start, then
    highest run id).  Busy time sums the attempts that ended; elapsed time
    spans the first start to the last end.  A still-running attempt or more
    than ``sla_seconds`` elapsed is a breach.
    """
    ended = F.col("ended_at").isNotNull()
    stats = run_log.groupBy("job", "run_date").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.bool_or(F.col("status") == "success").alias("succeeded"),
        F.max_by("status", F.struct("attempt", "started_at", "run_id")).alias("final_status"),
        F.sum(F.when(ended, whole_seconds_between("started_at", "ended_at"))).alias("busy_seconds"),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
        F.bool_or(~ended).alias("open_attempt"),
    )
    elapsed = whole_seconds_between("first_start", "last_end")
    return stats.select(
        "job",
        "run_date",
        "n_attempts",
        "n_failed",
        "succeeded",
        "final_status",
        F.col("busy_seconds").cast("bigint").alias("busy_seconds"),
        elapsed.alias("elapsed_seconds"),
        (F.col("open_attempt") | (elapsed > sla_seconds)).alias("sla_breach"),
    )


def job_success_rates(health: DataFrame) -> DataFrame:
    """Per job over the whole history: days, success rate in percent, mean busy time, breaches, failed attempts."""
    return health.groupBy("job").agg(
        F.count(F.lit(1)).alias("n_days"),
        (F.lit(100.0) * F.count_if("succeeded") / F.count(F.lit(1))).alias("success_rate"),
        F.avg("busy_seconds").alias("mean_busy_seconds"),
        F.count_if("sla_breach").alias("n_breaches"),
        F.sum("n_failed").cast("bigint").alias("error_attempts"),
    )


# Reference statements in DuckDB SQL.

RUN_HEALTH_SQL = (
    "WITH g AS (SELECT job, run_date, count(*) AS n_attempts, count(*) FILTER (WHERE status = 'failed') AS n_failed, "
    "bool_or(status = 'success') AS succeeded, arg_max(status, (attempt, started_at, run_id)) AS final_status, "
    "sum(floor(epoch_us(ended_at) / 1e6 - epoch_us(started_at) / 1e6)) FILTER (WHERE ended_at IS NOT NULL) AS busy, "
    "min(started_at) AS s, max(ended_at) AS e, bool_or(ended_at IS NULL) AS open_attempt FROM run_log GROUP BY ALL) "
    "SELECT job, run_date, n_attempts, n_failed, succeeded, final_status, CAST(busy AS BIGINT) AS busy_seconds, "
    "CAST(floor((epoch_us(e) - epoch_us(s)) / 1e6) AS BIGINT) AS elapsed_seconds, "
    "open_attempt OR coalesce(floor((epoch_us(e) - epoch_us(s)) / 1e6) > 7200, false) AS sla_breach FROM g"
)

JOB_SUCCESS_RATES_SQL = (
    "SELECT job, count(*) AS n_days, 100.0 * count(*) FILTER (WHERE succeeded) / count(*) AS success_rate, "
    "avg(busy_seconds) AS mean_busy_seconds, count(*) FILTER (WHERE sla_breach) AS n_breaches, "
    "sum(n_failed) AS error_attempts FROM (" + RUN_HEALTH_SQL + ") GROUP BY 1"
)
