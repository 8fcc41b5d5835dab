"""Declared schemas of the raw tables.

Every source is read with its schema declared, never inferred, so a job
fails fast on a renamed column and does not pay for schema inference.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


STOCK_PRICES = _schema(
    ("symbol", StringType()),
    ("date", StringType()),
    ("open_price", DoubleType()),
    ("high_price", DoubleType()),
    ("low_price", DoubleType()),
    ("close_price", DoubleType()),
    ("volume", LongType()),
    ("adjusted_close", DoubleType()),
    ("created_at", TimestampType()),
    ("source", StringType()),
)

QUOTE_UPDATES = _schema(
    ("update_id", LongType()),
    ("symbol", StringType()),
    ("trade_date", DateType()),
    ("event_time", TimestampType()),
    ("received_at", TimestampType()),
    ("open_price", DoubleType()),
    ("high_price", DoubleType()),
    ("low_price", DoubleType()),
    ("last_price", DoubleType()),
    ("cum_volume", LongType()),
)

SECTOR_MAP = _schema(
    ("symbol", StringType()),
    ("sector_name", StringType()),
    ("sector_order", IntegerType()),
    ("updated_at", TimestampType()),
)

COMPANIES = _schema(
    ("symbol", StringType()),
    ("company_name", StringType()),
    ("exchange", StringType()),
    ("shares_outstanding", LongType()),
    ("currency", StringType()),
    ("updated_at", TimestampType()),
)

MARKET_INDICES = _schema(
    ("index_symbol", StringType()),
    ("price_date", DateType()),
    ("close_level", DoubleType()),
    ("created_at", TimestampType()),
)

SECTOR_INDICES = _schema(
    ("index_symbol", StringType()),
    ("sector_name", StringType()),
    ("price_date", DateType()),
    ("close_level", DoubleType()),
    ("created_at", TimestampType()),
)

MACRO_READINGS = _schema(
    ("indicator", StringType()),
    ("obs_date", DateType()),
    ("release_date", DateType()),
    ("value", DoubleType()),
)

RUN_LOG = _schema(
    ("run_id", LongType()),
    ("job", StringType()),
    ("run_date", DateType()),
    ("attempt", IntegerType()),
    ("started_at", TimestampType()),
    ("ended_at", TimestampType()),
    ("status", StringType()),
    ("rows_processed", LongType()),
    ("error_message", StringType()),
)

TABLES = {
    "stock_prices": STOCK_PRICES,
    "quote_updates": QUOTE_UPDATES,
    "sector_map": SECTOR_MAP,
    "companies": COMPANIES,
    "market_indices": MARKET_INDICES,
    "sector_indices": SECTOR_INDICES,
    "macro_readings": MACRO_READINGS,
    "run_log": RUN_LOG,
}
