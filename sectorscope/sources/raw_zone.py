"""The raw zone: landed bars as JSON lines (by landing day) or compressed Parquet (by trading month).

JSON is read back with the declared schema in permissive mode; lines that do
not parse are set aside in a quarantine output instead of failing the read.
The Parquet zone is partitioned by trading month, so reading one month
touches only that partition's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sectorscope.functions.columns import parse_day, utc_day
from sectorscope.operators.bars import DAY_ROWS_SQL
from sectorscope.sources.schemas import STOCK_PRICES

CORRUPT = "_corrupt_record"
INVALID_MONTH = "invalid"
# Timestamps keep their microseconds and offset in the JSON text.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def land_json(raw: DataFrame, path: str) -> None:
    """Write every raw row as one JSON line, partitioned by the UTC landing day of ``created_at``.

    Rows are first grouped by landing day, large days being split, so a day is
    written as few files of even size.
    """
    (
        raw.withColumn("landing_date", utc_day("created_at"))
        .hint("rebalance", "landing_date")
        .write.mode("overwrite")
        .partitionBy("landing_date")
        .option("compression", "gzip")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(path)
    )


def read_json(spark: SparkSession, path: str, schema: StructType = STOCK_PRICES) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): rows that parse under ``schema``, and the text of lines that do not.

    Lines are read as text and parsed with ``from_json`` in permissive mode,
    so a malformed line (bad JSON or a value of the wrong type) is kept whole
    for the quarantine instead of failing the read.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "timestampFormat": TIMESTAMP_FORMAT}
    lines = spark.read.text(path)
    parsed = lines.where(F.trim("value") != "").select(
        F.from_json("value", with_corrupt, options).alias("j"), "value", *[c for c in lines.columns if c != "value"]
    )
    bad = F.col(f"j.{CORRUPT}").isNotNull()
    rows = parsed.where(~bad).select(*[F.col(f"j.{f.name}").alias(f.name) for f in schema.fields])
    quarantine = parsed.where(bad).select(F.col("value").alias("line"), *[c for c in lines.columns if c != "value"])
    return rows, quarantine


def land_parquet(raw: DataFrame, path: str, compression: str = "zstd") -> None:
    """Write every raw row as compressed Parquet partitioned by trading month (``yyyy-MM``).

    Rows whose day text is not a valid date go to the ``invalid`` partition.
    Large months are split over several files.
    """
    month = F.coalesce(F.date_format(parse_day("date"), "yyyy-MM"), F.lit(INVALID_MONTH))
    (
        raw.withColumn("trade_month", month)
        .hint("rebalance", "trade_month")
        .write.mode("overwrite")
        .partitionBy("trade_month")
        .option("compression", compression)
        .parquet(path)
    )


def read_month(spark: SparkSession, path: str, month: str, schema: StructType = STOCK_PRICES) -> DataFrame:
    """The rows of one trading month; the filter on the partition column prunes every other month."""
    full = StructType(list(schema.fields) + [StructField("trade_month", StringType())])
    return spark.read.schema(full).parquet(path).where(F.col("trade_month") == month).drop("trade_month")


# Reference statements in DuckDB SQL over a ``stock_prices`` view.

_RAW_COLUMNS_SQL = "symbol, date, open_price, high_price, low_price, close_price, volume, adjusted_close, created_at, source"

# The JSON zone reads back every raw row unchanged.
RAW_ZONE_JSON_SQL = "SELECT " + _RAW_COLUMNS_SQL + " FROM stock_prices"

# The Parquet zone's 2024-06 partition: rows whose valid day falls in that month.
RAW_ZONE_PARQUET_SQL = (
    "SELECT " + _RAW_COLUMNS_SQL + " FROM (" + DAY_ROWS_SQL + ") d "
    "WHERE price_date >= DATE '2024-06-01' AND price_date < DATE '2024-07-01'"
)
