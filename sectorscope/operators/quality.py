"""Data-quality checks over the raw bars, each returning a DataFrame of findings.

Checks that count over the whole table are global aggregations with partial
aggregation on every task, so the raw table is read once per check and
nothing is gathered.  Grouped checks aggregate in two levels (first by the
fine key, then by the reported key), so a symbol or a group of copies that
holds a large share of the rows is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectorscope.functions.columns import PRIMARY_FEED, as_date, in_window, normalize_symbol, parse_day, to_price, usable_bar
from sectorscope.operators.bars import CLEAN_BARS_SQL as CLEAN_BARS_SQL_REF
from sectorscope.operators.bars import RAW_COLUMNS, clean_bars, window_bounds, with_day
from sectorscope.operators.features import daily_returns
from sectorscope.sources.tables import checkpoint_root

PRICE_FIELDS = ["open_price", "high_price", "low_price", "close_price", "adjusted_close"]
REQUIRED_COLUMNS = ["symbol", "date", "close_price", "volume", "created_at", "source"]
STALE_AFTER_DAYS = 3
MISSING_SHARE_LIMIT = 0.2
ANOMALY_LOOKBACK = 30
ANOMALY_Z = 3.0


def _cast_failure(name: str):
    """Non-NULL values of a raw column that cannot take their staged type."""
    c = F.col(name)
    if name == "date":
        return c.isNotNull() & parse_day(c).isNull()
    if name in PRICE_FIELDS:
        return c.isNotNull() & to_price(c).isNull()
    return F.lit(False)


def _long(row: DataFrame, entries: list) -> DataFrame:
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def schema_validation(raw: DataFrame) -> DataFrame:
    """Per raw column: NULL count and count of values that fail their staged type (20 rows)."""
    aggs = []
    for i, name in enumerate(RAW_COLUMNS):
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"null_{i}"))
        aggs.append(F.count_if(_cast_failure(name)).alias(f"bad_{i}"))
    row = raw.agg(*aggs)
    entries = []
    for i, name in enumerate(RAW_COLUMNS):
        for problem, col in (("null", f"null_{i}"), ("cast_failure", f"bad_{i}")):
            entries.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.lit(problem).alias("problem"),
                    F.col(col).cast("bigint").alias("n_rows"),
                )
            )
    return _long(row, entries)


def check_not_null(raw: DataFrame, columns: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """NULL count of each required column (NaN is not NULL), one row per column."""
    row = raw.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("n_null"),
            (F.col(f"n{i}") > 0).alias("failed"),
        )
        for i, c in enumerate(columns)
    ]
    return _long(row, entries)


def check_unique(raw: DataFrame) -> DataFrame:
    """Raw keys (symbol, date text, source) delivered more than once, with row and distinct-row counts.

    The other columns only travel as a 128-bit fingerprint, in which NULLs count
    by their place.
    """
    key = ["symbol", "date", "source"]
    others = [F.col(c) + F.lit(0.0) if c in PRICE_FIELDS else F.col(c) for c in RAW_COLUMNS if c not in key]
    nulls = [c.isNull() for c in others]
    copies = raw.groupBy(*key, F.xxhash64(*others, *nulls).alias("a"), F.xxhash64(*nulls, *others).alias("b")).count()
    return (
        copies.groupBy(*key)
        .agg(F.sum("count").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
    )


def check_relationships(raw: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Traded symbols (normalised) with no sector classification, with their raw row counts."""
    traded = raw.groupBy(normalize_symbol("symbol").alias("symbol")).agg(F.count(F.lit(1)).alias("n_rows"))
    mapped = sector_map.select(normalize_symbol("symbol").alias("symbol"))
    return traded.join(mapped, "symbol", "left_anti")


def window_usage(raw: DataFrame, universe: DataFrame, as_of) -> DataFrame:
    """Per universe symbol with rows in the period: in-period rows, usable rows and days with a usable row."""
    start, end = window_bounds(as_of)
    rows = with_day(raw.where((F.col("date") >= start) & (F.col("date") < end)))
    rows = rows.where(in_window("price_date", as_date(as_of))).join(universe.select("symbol"), "symbol", "left_semi")
    per_day = rows.groupBy("symbol", "price_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(usable_bar()).alias("n_usable")
    )
    return per_day.groupBy("symbol").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_usable").alias("n_usable"),
        F.count_if(F.col("n_usable") > 0).alias("n_days"),
    )


def ingest_status(universe: DataFrame, usage: DataFrame) -> DataFrame:
    """Each universe symbol as 'loaded' (with its day count), 'failed' (rows but none usable) or 'empty'."""
    joined = universe.select("symbol").join(usage, "symbol", "left")
    status = (
        F.when(F.col("n_days") > 0, "loaded").when(F.col("n_rows") > 0, "failed").otherwise("empty")
    )
    return joined.select("symbol", status.alias("status"), F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"))


def ingestion_metrics(status: DataFrame, usage: DataFrame) -> DataFrame:
    """One row: symbols total and loaded, success rate in percent, usable rows processed."""
    counts = status.agg(
        F.count(F.lit(1)).alias("symbols_total"), F.count_if(F.col("status") == "loaded").alias("symbols_loaded")
    )
    records = usage.agg(F.coalesce(F.sum("n_usable"), F.lit(0)).cast("bigint").alias("records_processed"))
    return counts.select(
        "symbols_total",
        "symbols_loaded",
        F.try_divide(F.lit(100.0) * F.col("symbols_loaded"), F.col("symbols_total")).alias("success_rate"),
        records.scalar().alias("records_processed"),
    )


def missing_data(raw: DataFrame, universe: DataFrame, as_of, limit: float = MISSING_SHARE_LIMIT) -> DataFrame:
    """Share of calendar days each universe symbol lacks, flagged above ``limit``.

    The calendar is every day on which any symbol has a usable bar in the
    period; its size enters as a scalar subquery.
    """
    start, end = window_bounds(as_of)
    rows = raw.where((F.col("date") >= start) & (F.col("date") < end)).transform(with_day).where(usable_bar())
    return missing_days(rows.select("symbol", "price_date").distinct(), universe, as_of, limit)


def missing_days(usable_days: DataFrame, universe: DataFrame, as_of, limit: float = MISSING_SHARE_LIMIT) -> DataFrame:
    """:func:`missing_data` from the distinct (symbol, price_date) pairs with a usable bar."""
    days = usable_days.where(in_window("price_date", as_date(as_of)))
    calendar = days.select("price_date").distinct().agg(F.count(F.lit(1))).scalar()
    per_symbol = days.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_days"))
    joined = universe.select("symbol").join(per_symbol, "symbol", "left")
    n = F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint")
    share = F.when(n == 0, F.lit(1.0)).otherwise(F.lit(1.0) - F.try_divide(n, calendar))
    return joined.select("symbol", n.alias("n_days"), share.alias("missing_share")).withColumn(
        "flagged", F.col("missing_share") > F.lit(limit)
    )


def data_freshness(raw: DataFrame, as_of, stale_after: int = STALE_AFTER_DAYS) -> DataFrame:
    """Days since each symbol's last usable bar before ``as_of``; stale above ``stale_after`` or never."""
    return freshness_of(with_day(raw).select("symbol", "price_date", usable_bar().alias("usable")), as_of, stale_after)


def freshness_of(days: DataFrame, as_of, stale_after: int = STALE_AFTER_DAYS) -> DataFrame:
    """:func:`data_freshness` from (symbol, price_date, usable) rows."""
    end, rows = as_date(as_of), days
    fresh = F.col("price_date").isNotNull() & F.col("usable") & (F.col("price_date") < end)
    last = rows.groupBy("symbol").agg(F.max(F.when(fresh, F.col("price_date"))).alias("last_day"))
    age = F.datediff(end, F.col("last_day"))
    return last.select(
        "symbol",
        "last_day",
        age.alias("age_days"),
        (F.col("last_day").isNull() | (age > stale_after)).alias("stale"),
    )


def anomaly_detection(raw: DataFrame, lookback: int = ANOMALY_LOOKBACK, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Returns more than ``z_limit`` deviations from the mean of the symbol's previous ``lookback`` returns.

    Runs over the whole history; each symbol's window holds at most one row
    per calendar day.
    """
    return anomalous_returns(clean_bars(raw), lookback, z_limit)


def anomalous_returns(clean: DataFrame, lookback: int = ANOMALY_LOOKBACK, z_limit: float = ANOMALY_Z) -> DataFrame:
    """:func:`anomaly_detection` from one close per symbol and day."""
    bars = daily_returns(clean)
    w = Window.partitionBy("symbol").orderBy("price_date").rowsBetween(-lookback, -1)
    r = F.col("daily_return")
    full = F.count(r).over(w) == lookback
    mean, dev = F.avg(r).over(w), F.stddev_samp(r).over(w)
    z = F.when(full & (dev > 0), (r - mean) / dev)
    return (
        bars.select("symbol", "price_date", "daily_return", z.alias("z_score"))
        .where(F.abs(F.col("z_score")) > F.lit(z_limit))
    )


def quality_alerts(counts: DataFrame) -> DataFrame:
    """One alert per failed check from (check_name, severity, n_failures) rows."""
    return counts.where(F.col("n_failures") > 0).select(
        "check_name",
        "severity",
        "n_failures",
        F.format_string("%s failed: %d finding(s) [%s]", "check_name", "n_failures", "severity").alias("message"),
    )


def symbol_days(raw: DataFrame) -> DataFrame:
    """One row per symbol and date text: the parsed day, whether a bar is usable, and the close of the best one."""
    choice = F.struct((F.col("source") == PRIMARY_FEED).alias("primary"), "created_at", "close_price")
    days = raw.groupBy("symbol", "date").agg(F.max(F.when(usable_bar(), choice)).alias("best"))
    return with_day(days).select("symbol", "price_date", F.col("best").isNotNull().alias("usable"), F.col("best.close_price").alias("close_price"))


def check_counts(
    raw: DataFrame, sector_map: DataFrame, universe: DataFrame, as_of
) -> DataFrame:
    """(check_name, severity, n_failures) for every check, one row each.

    The raw bars are read three times: for the column checks, for the keys, and for
    a stored summary per symbol and day that the other checks share.
    """
    def one(df: DataFrame, name: str, severity: str, value) -> DataFrame:
        return df.agg(F.coalesce(value, F.lit(0)).cast("bigint").alias("n_failures")).select(
            F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "n_failures"
        )

    checkpoint_root(raw.sparkSession)
    days = symbol_days(raw).checkpoint()
    usable = days.where(F.col("usable") & F.col("price_date").isNotNull())
    anomalies = anomalous_returns(usable.select("symbol", "price_date", "close_price")).where(in_window("price_date", as_date(as_of)))
    required_null = (F.col("problem") == "null") & F.col("column_name").isin(REQUIRED_COLUMNS)
    columns = schema_validation(raw).select(
        F.when(F.col("problem") == "cast_failure", "schema_validation").when(required_null, "check_not_null").alias("check_name"),
        F.lit("ERROR").alias("severity"),
        "n_rows",
    )
    parts = [
        columns.where(F.col("check_name").isNotNull()).groupBy("check_name", "severity").agg(F.sum("n_rows").alias("n_failures")),
        one(check_unique(raw), "check_unique", "ERROR", F.count(F.lit(1))),
        one(check_relationships(days, sector_map), "check_relationships", "WARNING", F.count(F.lit(1))),
        one(missing_days(usable, universe, as_of), "missing_data", "WARNING", F.count_if("flagged")),
        one(freshness_of(days, as_of), "data_freshness", "WARNING", F.count_if("stale")),
        one(anomalies, "anomaly_detection", "INFO", F.count(F.lit(1))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference statements in DuckDB SQL over ``stock_prices`` and ``sector_map`` (as_of 2025-01-01).

_VALID_DAY_SQL = "(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)"
_USABLE_SQL = "(close_price > 0 AND close_price < 1e8 AND NOT isnan(close_price) AND volume > 0)"
_UNIVERSE_SQL = "SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM sector_map"
_PERIOD_SQL = "price_date >= DATE '2025-01-01' - INTERVAL 365 DAY AND price_date < DATE '2025-01-01'"


def _bad_sql(name: str) -> str:
    if name == "date":
        return f"date IS NOT NULL AND NOT {_VALID_DAY_SQL}"
    if name in PRICE_FIELDS:
        return f"{name} IS NOT NULL AND (isnan({name}) OR TRY_CAST(CAST({name} AS VARCHAR) AS DECIMAL(10,2)) IS NULL)"
    return "false"


SCHEMA_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 'null' AS problem, count(*) FILTER (WHERE {c} IS NULL) AS n_rows FROM stock_prices "
    f"UNION ALL SELECT '{c}', 'cast_failure', count(*) FILTER (WHERE {_bad_sql(c)}) FROM stock_prices"
    for c in RAW_COLUMNS
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS failed FROM stock_prices"
    for c in REQUIRED_COLUMNS
)

CHECK_UNIQUE_SQL = (
    "SELECT symbol, date, source, count(*) AS n_rows, count(DISTINCT (symbol, date, open_price, high_price, "
    "low_price, close_price, volume, adjusted_close, created_at, source)) AS n_distinct "
    "FROM stock_prices GROUP BY ALL HAVING count(*) > 1"
)

CHECK_RELATIONSHIPS_SQL = (
    "SELECT t.symbol, t.n_rows FROM (SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, "
    "count(*) AS n_rows FROM stock_prices GROUP BY 1) t "
    "WHERE NOT EXISTS (SELECT 1 FROM (" + _UNIVERSE_SQL + ") u WHERE u.symbol = t.symbol)"
)

_WINDOW_ROWS_SQL = (
    "SELECT *, " + _USABLE_SQL + " AS usable FROM (SELECT *, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS price_date "
    "FROM stock_prices WHERE " + _VALID_DAY_SQL + ") WHERE " + _PERIOD_SQL
)

INGEST_STATUS_SQL = (
    "WITH u AS (" + _UNIVERSE_SQL + "), w AS (" + _WINDOW_ROWS_SQL + "), "
    "s AS (SELECT symbol, count(*) AS n_rows, count(DISTINCT price_date) FILTER (WHERE usable) AS n_days FROM w GROUP BY 1) "
    "SELECT u.symbol, CASE WHEN n_days > 0 THEN 'loaded' WHEN n_rows > 0 THEN 'failed' ELSE 'empty' END AS status, "
    "coalesce(n_days, 0) AS n_days FROM u LEFT JOIN s USING (symbol)"
)

INGESTION_METRICS_SQL = (
    "WITH st AS (" + INGEST_STATUS_SQL + ") SELECT count(*) AS symbols_total, "
    "count(*) FILTER (WHERE status = 'loaded') AS symbols_loaded, "
    "100.0 * count(*) FILTER (WHERE status = 'loaded') / NULLIF(count(*), 0) AS success_rate, "
    "(SELECT count(*) FROM (" + _WINDOW_ROWS_SQL + ") w WHERE usable AND symbol IN (" + _UNIVERSE_SQL + ")) "
    "AS records_processed FROM st"
)

MISSING_DATA_SQL = (
    "WITH u AS (" + _UNIVERSE_SQL + "), d AS (SELECT DISTINCT symbol, price_date FROM (" + _WINDOW_ROWS_SQL + ") "
    "WHERE usable), c AS (SELECT count(DISTINCT price_date) AS n FROM d), "
    "s AS (SELECT symbol, count(*) AS n_days FROM d GROUP BY 1), "
    "j AS (SELECT u.symbol, coalesce(s.n_days, 0) AS n_days, CASE WHEN coalesce(s.n_days, 0) = 0 THEN 1.0 "
    "ELSE 1 - s.n_days / c.n END AS missing_share FROM u LEFT JOIN s USING (symbol) CROSS JOIN c) "
    "SELECT *, missing_share > 0.2 AS flagged FROM j"
)

DATA_FRESHNESS_SQL = (
    "WITH l AS (SELECT symbol, max(CASE WHEN " + _VALID_DAY_SQL + " AND " + _USABLE_SQL + " AND "
    "CAST(try_strptime(date, '%Y-%m-%d') AS DATE) < DATE '2025-01-01' "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS last_day FROM stock_prices GROUP BY 1) "
    "SELECT symbol, last_day, CAST(DATE '2025-01-01' - last_day AS INTEGER) AS age_days, "
    "last_day IS NULL OR DATE '2025-01-01' - last_day > 3 AS stale FROM l"
)

ANOMALY_DETECTION_SQL = (
    "WITH c AS (" + CLEAN_BARS_SQL_REF + "), r AS (SELECT symbol, price_date, close_price / lag(close_price) OVER "
    "(PARTITION BY symbol ORDER BY price_date) - 1 AS daily_return FROM c), "
    "z AS (SELECT *, count(daily_return) OVER w AS n, avg(daily_return) OVER w AS mu, "
    "stddev_samp(daily_return) OVER w AS sd FROM r "
    "WINDOW w AS (PARTITION BY symbol ORDER BY price_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) "
    "SELECT symbol, price_date, daily_return, (daily_return - mu) / sd AS z_score FROM z "
    "WHERE n = 30 AND sd > 0 AND abs((daily_return - mu) / sd) > 3"
)

QUALITY_ALERTS_SQL = (
    "WITH k AS ("
    "SELECT 'schema_validation' AS check_name, 'ERROR' AS severity, (SELECT coalesce(sum(n_rows), 0) FROM ("
    + SCHEMA_VALIDATION_SQL + ") WHERE problem = 'cast_failure') AS n_failures "
    "UNION ALL SELECT 'check_not_null', 'ERROR', (SELECT sum(n_null) FROM (" + CHECK_NOT_NULL_SQL + ")) "
    "UNION ALL SELECT 'check_unique', 'ERROR', (SELECT count(*) FROM (" + CHECK_UNIQUE_SQL + ")) "
    "UNION ALL SELECT 'check_relationships', 'WARNING', (SELECT count(*) FROM (" + CHECK_RELATIONSHIPS_SQL + ")) "
    "UNION ALL SELECT 'missing_data', 'WARNING', (SELECT count(*) FILTER (WHERE flagged) FROM (" + MISSING_DATA_SQL + ")) "
    "UNION ALL SELECT 'data_freshness', 'WARNING', (SELECT count(*) FILTER (WHERE stale) FROM (" + DATA_FRESHNESS_SQL + ")) "
    "UNION ALL SELECT 'anomaly_detection', 'INFO', (SELECT count(*) FROM (" + ANOMALY_DETECTION_SQL + ") WHERE "
    + _PERIOD_SQL + ")) "
    "SELECT check_name, severity, CAST(n_failures AS BIGINT) AS n_failures, "
    "format('{} failed: {} finding(s) [{}]', check_name, n_failures, severity) AS message FROM k WHERE n_failures > 0"
)
