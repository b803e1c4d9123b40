"""Strict and lenient parsers for the text fields of user rows.

Each parser returns null where the text does not convert, so a caller can
turn a null into a reject reason. Patterns are Java regular expressions run
by Spark; they use \\A and \\z because Java's $ also matches before a final
line break.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_analytics.functions.text import strip_text

# An integer: optional sign and ASCII digits.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional point and
# digits or a point and digits, then an optional exponent.
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar date as year-month-day, month and day with one or two digits.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# A date optionally followed by a space or T and any time part.
DATE_PREFIX_PATTERN = r"(?s)\A([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([ T].*)?\z"
# Flag spellings that mean true after stripping and lower-casing.
TRUE_FLAGS = ("true", "1", "yes")

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Integer from text that may carry a sign and surrounding white space.

    `4.0`, `1_000`, `''` and values outside the int range give null.
    """
    s = strip_text(c)
    return F.when(s.rlike(INT_PATTERN), s.try_cast("int"))


def parse_plain_double(c: Column | str) -> Column:
    """Double from text holding a plain decimal number, else null.

    `nan`, `inf`, `0x1p3`, `12.5d` and `1,50` are refused even though a
    double cast would accept some of them.
    """
    s = strip_text(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def round_to_cents(d: Column) -> Column:
    """Round the exact binary value of a double to cents, ties to even.

    `round` works on the shortest decimal form and turns 2.675 into 2.68;
    formatting with a fixed two-place pattern rounds the binary value
    (2.67499...) and gives 2.67. Values that do not fit decimal(18,2) and
    infinities give null.
    """
    return F.call_function("format_number", d, F.lit("0.00")).try_cast(MONEY_TYPE)


def parse_money(c: Column | str) -> Column:
    """Monthly spend as decimal(18,2) from a plain decimal number."""
    return round_to_cents(parse_plain_double(c))


def parse_flag(c: Column | str) -> Column:
    """True only for `true`, `1` or `yes` after stripping and lower-casing."""
    return F.coalesce(F.lower(strip_text(c)).isin(*TRUE_FLAGS), F.lit(False))


def _real_date(s: Column) -> Column:
    # Year 0000 has no calendar date; try_to_date refuses impossible days.
    return F.when(~s.startswith("0000"), F.try_to_date(s, "yyyy-M-d"))


def parse_date_strict(c: Column | str) -> Column:
    """Date from exactly year-month-day text, not trimmed.

    Accepts `2024-1-5`; refuses padding, a time part, day-first text and
    impossible days such as `2025-02-30`.
    """
    s = _col(c)
    return F.when(s.rlike(DATE_PATTERN), _real_date(s))


def parse_date_lenient(c: Column | str) -> Column:
    """Date from trimmed text starting with year-month-day.

    A time part after a space or `T` is ignored. Anything else gives null.
    """
    s = strip_text(c)
    return F.when(
        s.rlike(DATE_PREFIX_PATTERN),
        _real_date(F.regexp_extract(s, DATE_PREFIX_PATTERN, 1)),
    )


def as_of_date(as_of: str | _dt.date | None) -> Column:
    """The as-of day for day counts: a given date, or today."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of))


def days_since(c: Column | str, as_of: str | _dt.date | None = None) -> Column:
    """Whole days from a date to the as-of day; negative for later dates."""
    return F.datediff(as_of_date(as_of), _col(c))


def narrow_metric(c: Column | str, name: str) -> Column:
    """Rename an aggregate and narrow it to float32."""
    return _col(c).cast("float").alias(name)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """An instant as UTC wall-clock time (timestamp_ntz), whatever the session time zone."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def business_date(path: Column | str) -> Column:
    """The yyyy-mm-dd folder of a landed file's path, as a date."""
    return F.try_to_date(
        F.regexp_extract(_col(path), r"(?:\A|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd"
    )
