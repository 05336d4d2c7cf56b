"""Epoch-millisecond event times and the calendar parts derived from them.

All are native Spark expressions, so they stay inside whole-stage code generation.
Results assume a UTC session (see ``starforge.session.prepare``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: Column | str, divisor: int) -> Column:
    """``c div divisor``: integer division truncating toward zero, as SQL's ``div``."""
    c = _col(c)
    return ((c - c % divisor) / divisor).cast("long")


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, fraction kept."""
    return F.timestamp_millis(_col(ms))


def epoch_millis_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Load option: the named columns arrive as epoch milliseconds and become timestamps."""
    return df.withColumns({c: F.timestamp_millis(F.col(c)) for c in columns})


def millis_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp of ``ms div 1000`` seconds (fraction dropped)."""
    return F.timestamp_seconds(int_div(ms, 1000))


def millis_to_epoch_seconds(ms: Column | str) -> Column:
    """Epoch seconds rounded half up: ``(ms + 500) div 1000``."""
    return int_div(_col(ms) + 500, 1000)


def millis_to_text(ms: Column | str) -> Column:
    """UTC time text with six fraction digits, or none when the milliseconds are 0."""
    ms = _col(ms)
    ts = F.timestamp_millis(ms)
    return F.when(ms % 1000 != 0, F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")).otherwise(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    )


def weekday_monday0(ts: Column | str) -> Column:
    """Monday = 0 … Sunday = 6."""
    return F.weekday(_col(ts))


def weekday_sunday0(ts: Column | str) -> Column:
    """Sunday = 0 … Saturday = 6 (Spark's ``dayofweek`` has Sunday = 1)."""
    return F.dayofweek(_col(ts)) - 1


def weekday_name(ts: Column | str) -> Column:
    """English three-letter day name, 'Mon' … 'Sun'."""
    return F.date_format(_col(ts), "E")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and calendar year of a timestamp."""
    ts = _col(ts)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
    }
