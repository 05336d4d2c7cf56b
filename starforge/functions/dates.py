"""Date conversions of the arrival records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS stores dates as days since this day.
SAS_EPOCH = "1960-01-01"


def sas_days_to_date(days: Column | str) -> Column:
    """Days since 1960-01-01 (possibly fractional) to a date; null stays null."""
    d = F.col(days) if isinstance(days, str) else days
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), d.try_cast("int"))


def parse_compact_date(text: Column | str, pattern: str) -> Column:
    """Parse text such as ``yyyyMMdd`` or ``MMddyyyy``; no valid date gives null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(t, pattern)
