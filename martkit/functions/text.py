"""Parsing of text columns that carry dates and prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact ISO day text: four-digit year, two-digit month and day, '-' separators.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A price: digits, optionally a point and one or two decimals; no sign, no
# grouping separators, no decimal comma.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def iso_day(text: Column) -> Column:
    """The date named by ``text`` when it is exact ``yyyy-MM-dd`` naming a real day, else NULL."""
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_price(text: Column) -> Column:
    """``decimal(18,2)`` from price text with surrounding blanks removed, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(PRICE_PATTERN), trimmed.try_cast("decimal(18,2)"))


def month_text(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def wall_clock(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no time zone is applied."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def _epoch() -> Column:
    return wall_clock("1970-01-01 00:00:00")


def wall_clock_as_utc(ts: Column) -> Column:
    """The instant whose UTC reading is the wall-clock time ``ts`` (``timestamp_ntz``).

    Event-time operators need instants. The epoch microseconds are built from
    the calendar fields, which involve no time zone, so hour boundaries stay on
    whole wall-clock hours in any session time zone, daylight-saving gaps
    included.
    """
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    whole = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    micros = whole * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return F.timestamp_micros(micros)


def utc_as_wall_clock(instant: Column) -> Column:
    """Inverse of ``wall_clock_as_utc``: the UTC reading of an instant, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())
