"""Column expressions shared by every job.

Each helper returns a ``Column`` so it stays inside Spark's generated code:
no Python runs per row.  The rules that are easy to get wrong (strict date
parsing, NaN handling, full rolling frames, NULL-safe correlation, masked
running products) are written once here.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Trading days per year used to annualise daily statistics.
TRADING_DAYS = 252
SQRT_TRADING_DAYS = math.sqrt(TRADING_DAYS)

# Length of the analysis period in calendar days.
LOOKBACK_DAYS = 365

# Closes at or above this value do not fit decimal(10,2) and are treated as bad data.
MAX_CLOSE = 1e8

# Staged price type.
PRICE_DECIMAL = DecimalType(10, 2)

PRIMARY_FEED = "feed_a"

_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_day(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` text; anything else becomes NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_DAY_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def day_text_between(text: Column | str, start: str | None, end: str | None) -> Column:
    """A string-range predicate on raw ``yyyy-MM-dd`` text, ``start <= text < end``.

    Valid day texts sort like the days they name, so this predicate can be
    pushed into the Parquet scan and skip row groups.  It is only a pre-filter:
    callers still parse the text and filter on the parsed day.
    """
    text = F.col(text) if isinstance(text, str) else text
    cond = F.lit(True)
    if start is not None:
        cond = cond & (text >= F.lit(start))
    if end is not None:
        cond = cond & (text < F.lit(end))
    return cond


def not_nan(x: Column | str) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    return x.isNotNull() & ~F.isnan(x)


def nan_to_null(x: Column | str) -> Column:
    x = F.col(x) if isinstance(x, str) else x
    return F.when(~F.isnan(x), x)


def usable_close(close: Column | str = "close_price", bounded: bool = True) -> Column:
    """Close is a positive finite number (and below ``MAX_CLOSE`` when bounded)."""
    close = F.col(close) if isinstance(close, str) else close
    cond = close.isNotNull() & ~F.isnan(close) & (close > 0)
    if bounded:
        cond = cond & (close < F.lit(MAX_CLOSE))
    return cond


def usable_bar(bounded: bool = True) -> Column:
    """A raw bar whose close and volume can be used for returns."""
    return usable_close("close_price", bounded) & (F.col("volume") > 0)


def to_price(x: Column | str) -> Column:
    """Round half away from zero to decimal(10,2); NULL for NaN or overflow."""
    x = F.col(x) if isinstance(x, str) else x
    return F.when(~F.isnan(x), x).try_cast(PRICE_DECIMAL)


def normalize_symbol(x: Column | str) -> Column:
    """Trim white space (spaces, tabs, line breaks) at both ends and upper-case."""
    x = F.col(x) if isinstance(x, str) else x
    return F.upper(F.regexp_replace(x, r"^\s+|\s+$", ""))


def in_window(day: Column | str, as_of: Column, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """``as_of - lookback_days <= day < as_of``."""
    day = F.col(day) if isinstance(day, str) else day
    return (day >= F.date_sub(as_of, lookback_days)) & (day < as_of)


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or ``yyyy-MM-dd`` text."""
    return F.lit(str(value)).cast("date")


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(1 - n, Window.currentRow)


def full_frame(agg, x: Column | str, w: WindowSpec, n: int) -> Column:
    """``agg(x)`` over the last ``n`` rows, NULL unless all ``n`` values exist and are non-NULL."""
    x = F.col(x) if isinstance(x, str) else x
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def masked_running_compound(r: Column | str, w: WindowSpec) -> Column:
    """Running compounded return, NULL on rows whose own return is NULL.

    Spark's running ``product`` skips NULLs but carries the previous value
    onto a NULL row, so the row is masked explicitly.
    """
    r = F.col(r) if isinstance(r, str) else r
    return F.when(r.isNotNull(), F.product(F.lit(1.0) + r).over(running(w)) - F.lit(1.0))


def compound(r: Column | str) -> Column:
    """Aggregate: product of ``1 + r`` over non-NULL ``r`` minus 1; NULL if none."""
    r = F.col(r) if isinstance(r, str) else r
    return F.product(F.lit(1.0) + r) - F.lit(1.0)


def pearson(y: Column | str, x: Column | str) -> Column:
    """Aggregate Pearson correlation over pairs where both are non-NULL.

    NULL (never an error) with fewer than two pairs or a constant side, and
    clamped to [-1, 1] against rounding.
    """
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    raw = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    # least and greatest skip NULLs, so clamp only a defined correlation.
    return F.when(raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))


def annualised_vol(r: Column | str) -> Column:
    """Aggregate sample deviation times sqrt(252); NULL with fewer than two values."""
    return F.stddev_samp(r) * F.lit(SQRT_TRADING_DAYS)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
