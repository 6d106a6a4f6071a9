"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_value(quantity: str | Column = "quantity", price: str | Column = "price") -> Column:
    """Value of a purchase line at the current price: quantity x price.

    Null when either side is null, as SQL multiplication is.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q * p


def sum_or_zero(column: str | Column) -> Column:
    """Sum that skips nulls and gives 0, not null, when every value is null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def whole_number(text: Column) -> Column:
    """Parse text holding a whole number into a bigint.

    Accepts an optional sign, digits and an optional fraction of zeros
    (``"5"``, ``"5.0"``, ``"-3.00"``); anything else gives null.
    """
    trimmed = F.trim(text)
    digits = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)(\.0*)?$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def whole_json_number(text: Column, number: Column) -> Column:
    """A JSON value as a bigint, given its text and, for a number, its value as a double.

    Accepts an integer, a number without a fraction and a string of digits;
    anything else gives null.
    """
    is_number = number.isNotNull()
    return (
        F.when(text.rlike("^[0-9]+$") | (is_number & text.rlike("^-[0-9]+$")), text.try_cast("bigint"))
        .when(is_number & (number % 1 == 0), number.try_cast("bigint"))
    )


_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY_US)).cast("int"))


def utc_day_end_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch at which the timestamp's UTC day ends."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.floor(F.unix_micros(c) / F.lit(_DAY_US)) + 1) * F.lit(_DAY_US)


def utc_hour(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(_HOUR_US)) * F.lit(_HOUR_US))
