"""Key, text and number expressions shared by the loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.util import as_col

DIGITS = r"^[0-9]+$"


def is_digits(c) -> Column:
    """True when the text is one or more ASCII digits."""
    return as_col(c).rlike(DIGITS)


def digits_to_int(c, type_: str = "int") -> Column:
    """Digit text as a number; NULL for '' or anything else (never raises)."""
    c = as_col(c)
    return F.when(is_digits(c), c.try_cast(type_))


def text_to_number(c, type_: str) -> Column:
    """Text field typed on load: '' gives NULL, a bad value gives NULL."""
    return F.nullif(as_col(c), F.lit("")).try_cast(type_)


def text_to_long_via_double(c) -> Column:
    """Epoch text that may be cut to exponent form ('1.70286E+12').

    Whole digits stay exact; exponent form goes through a double.
    """
    c = F.nullif(as_col(c), F.lit(""))
    return F.when(is_digits(c), c.try_cast("bigint")).otherwise(
        c.try_cast("double").try_cast("bigint"))


def round_half_away(c) -> Column:
    """Round to a whole number, halves away from zero (218.5 -> 219, -0.5 -> -1)."""
    return F.round(as_col(c), 0)


def to_whole_decimal(c) -> Column:
    """Round half away from zero into decimal(18,0)."""
    return as_col(c).try_cast("decimal(18,0)")


def session_second_hash(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session digits followed by 'yyyy-MM-dd HH:mm:ss'.

    NULL when either input is NULL.
    """
    return F.md5(F.concat(as_col(session_id).cast("string"),
                          F.date_format(as_col(start_time), "yyyy-MM-dd HH:mm:ss")))


def region_code(location) -> Column:
    """Text after the last ', ' of a location; NULL without one."""
    loc = as_col(location)
    return F.when(F.instr(loc, ", ") > 0,
                  F.substring_index(loc, ", ", -1))
