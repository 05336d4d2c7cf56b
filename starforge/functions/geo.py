"""Coordinates given as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def plain_decimal(text: Column) -> Column:
    """Text as double when it is a plain decimal number, else null."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def split_coordinates(text: Column | str) -> tuple[Column, Column]:
    """Split ``"longitude, latitude"`` at the first ', ' into (longitude, latitude)."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, ", ", 2)
    return plain_decimal(F.get(parts, 0)), plain_decimal(F.get(parts, 1))
