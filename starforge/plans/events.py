"""Shared views of the listening log: plays, event order and typed ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.conform import to_int_id
from starforge.operators.merge import ascending_nulls_last
from starforge.schemas import LOG_EVENT_FIELDS

PLAY_PAGE = "NextSong"

# Event order: time, then session and item, then every remaining field in log
# order, so that the first or last event of a group never depends on chance.
EVENT_ORDER = ["ts", "sessionId", "itemInSession"] + [
    c for c in LOG_EVENT_FIELDS if c not in ("ts", "sessionId", "itemInSession")
]

# The same order in SQL, ascending with nulls last, and its exact reverse.
EVENT_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in EVENT_ORDER)
EVENT_ORDER_DESC_SQL = ", ".join(f"{c} DESC NULLS FIRST" for c in EVENT_ORDER)


def event_order(df: DataFrame | None = None) -> Column:
    """The event order as one comparable struct (ascending, nulls last)."""
    cols = EVENT_ORDER if df is None else [c for c in EVENT_ORDER if c in df.columns]
    return ascending_nulls_last(*cols)


def plays(events: DataFrame) -> DataFrame:
    """Events that are song plays."""
    return events.where(F.col("page") == PLAY_PAGE)


def user_plays(events: DataFrame) -> DataFrame:
    """Plays by a signed-in user (``userId`` not '')."""
    return plays(events).where(F.col("userId") != "")


def extract_rows(events: DataFrame) -> DataFrame:
    """Rows of the play extract: events whose artist is neither null nor ''."""
    return events.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


def user_id(c: str = "userId") -> Column:
    """``userId`` text as int; '' gives null."""
    return to_int_id(c).alias("user_id")
