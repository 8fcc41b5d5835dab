"""CSV exports of the study: enriched bars, sector metrics and the correlation matrix.

Each writer returns what it wrote, read back with the declared schema, so a
caller can check the round trip.  The enriched bars are written in parallel
(one file per task); the two sector-level tables, a few rows each, are
written as one file each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from sectorscope.operators.bars import CLEAN_BARS_SQL
from sectorscope.operators.features import SYMBOL_FEATURES_SQL
from sectorscope.operators.sectors import SECTOR_METRICS_SQL

ENRICHED_BARS = StructType(
    [
        StructField("price_date", DateType()),
        StructField("open_price", DoubleType()),
        StructField("high_price", DoubleType()),
        StructField("low_price", DoubleType()),
        StructField("close_price", DoubleType()),
        StructField("volume", LongType()),
        StructField("adjusted_close", DoubleType()),
        StructField("daily_return", DoubleType()),
        StructField("cumulative_return", DoubleType()),
        StructField("volatility_30d", DoubleType()),
        StructField("ma_20", DoubleType()),
        StructField("ma_50", DoubleType()),
        StructField("symbol", StringType()),
    ]
)

METRICS_FILE = StructType(
    [
        StructField("sector", StringType()),
        StructField("total_return_1y", DoubleType()),
        StructField("volatility_1y", DoubleType()),
        StructField("sharpe_ratio", DoubleType()),
    ]
)


def _csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).option("nullValue", "").csv(path)


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def export_enriched_bars(bars: DataFrame, path: str) -> DataFrame:
    """Write the enriched bars (symbol column last) as header CSV in parts; return them read back."""
    _csv(bars.select(*[f.name for f in ENRICHED_BARS.fields]), path)
    return _read_csv(bars.sparkSession, path, ENRICHED_BARS)


def export_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Write one CSV file of sector metrics in declaration order; return it read back."""
    ordered = metrics.orderBy("sector_order", "sector_name").select(
        F.col("sector_name").alias("sector"), "total_return_1y", "volatility_1y", "sharpe_ratio"
    )
    _csv(ordered.coalesce(1), path)
    return _read_csv(metrics.sparkSession, path, METRICS_FILE)


def export_correlation_matrix(matrix: DataFrame, path: str) -> DataFrame:
    """Write the labelled square matrix as one CSV file (rows already in declaration order)."""
    _csv(matrix.coalesce(1), path)
    fields = [StructField("sector", StringType())] + [StructField(c, DoubleType()) for c in matrix.columns[1:]]
    return _read_csv(matrix.sparkSession, path, StructType(fields))


# Reference statements in DuckDB SQL for what the exports read back, for the
# default ``as_of`` of 2025-01-01.

# Each kept universe bar of the year: its raw columns joined to its features.
EXPORT_ENRICHED_BARS_SQL = (
    "WITH f AS (" + SYMBOL_FEATURES_SQL + "), c AS (" + CLEAN_BARS_SQL + ") "
    "SELECT c.price_date, c.open_price, c.high_price, c.low_price, c.close_price, c.volume, c.adjusted_close, "
    "f.daily_return, f.cumulative_return, f.volatility_30d, f.ma_20, f.ma_50, f.symbol "
    "FROM f JOIN c USING (symbol, price_date)"
)

# The metrics file: one line per sector.
EXPORT_METRICS_FILES_SQL = (
    "SELECT sector_name AS sector, total_return_1y, volatility_1y, sharpe_ratio FROM (" + SECTOR_METRICS_SQL + ")"
)
