"""Plays: the log events that are song plays, and their total order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.keys import digits_to_int, is_digits
from playmart.schemas import LOG_KEYS

PLAY_PAGE = "NextSong"

# Event order used wherever "first" or "last" matters. Arrival order is not
# recorded by a DataFrame, so event time decides, then session, item and file.
EVENT_ORDER = ["ts", "sessionId", "itemInSession", "file_path"]


def plays(events: DataFrame) -> DataFrame:
    """Rows with page = 'NextSong' exactly; repeated rows stay."""
    return events.where(F.col("page") == PLAY_PAGE)


def known_listener(events: DataFrame) -> DataFrame:
    """Rows that carry a user id (logged-out rows have userId '')."""
    return events.where(F.col("userId") != "")


def with_user_id(events: DataFrame, type_: str = "int") -> DataFrame:
    return events.withColumn("user_id", digits_to_int("userId", type_))


def digit_users(events: DataFrame) -> DataFrame:
    return events.where(is_digits("userId"))


def order_struct(*payload: str) -> Column:
    """A struct whose ordering is the event order, then the payload columns.

    min/max over it pick the first/last event and carry its values; ties on
    the order are broken by the payload, so the pick is deterministic.
    """
    return F.struct(*[F.col(c) for c in EVENT_ORDER], *[F.col(c) for c in payload])


def log_fields(events: DataFrame) -> list[str]:
    return [c for c in LOG_KEYS if c in events.columns]
