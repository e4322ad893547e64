"""Column expressions shared by the flatteners.

Every function here returns a native Spark ``Column``; none is a Python UDF, so
all of them stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release date is a year, a year-month or a full day; year 0000 is a
# placeholder the API sends for unknown dates.
RELEASE_DATE_SHAPE = r"^[0-9]{4}(-[0-9]{2}){0,2}$"


def first_element(arr: Column | str, field: str) -> Column:
    """Field of the first element of an array of structs, null when the array
    is null or empty (``get`` does not throw under ANSI mode)."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    return F.get(arr, 0).getField(field)


def duration_minutes(ms: Column) -> Column:
    """Milliseconds as minutes, unrounded."""
    return ms / F.lit(60000.0)


def parse_played_at(text: Column) -> Column:
    """ISO-8601 play time to a UTC timestamp kept to the millisecond.
    Whole seconds and fractional seconds both parse; anything else is null."""
    return F.date_trunc("millisecond", F.try_to_timestamp(text))


def time_buckets(ts: Column) -> tuple[Column, Column, Column]:
    """Minute and hour floors and the calendar date of a timestamp, in the
    session time zone (UTC for every job of this library)."""
    return F.date_trunc("minute", ts), F.date_trunc("hour", ts), F.to_date(ts)


def parse_release_date(text: Column) -> Column:
    """Lenient album release date: ``YYYY-MM-DD`` as given, ``YYYY`` as
    1 January, ``YYYY-MM`` as day 1; year 0000, impossible days and any other
    shape become null. Each row is parsed on its own."""
    ok = text.rlike(RELEASE_DATE_SHAPE) & ~text.startswith("0000")
    return F.when(ok, text.try_cast("date"))


def observation_time(ts: Column, unit: str = "second") -> Column:
    """Poll time floored to ``unit``: seconds for snapshots, milliseconds for the refresh log."""
    return F.date_trunc(unit, ts)


def round_half_even_exact(x: Column) -> Column:
    """Round a double to one decimal from its exact binary value, the way
    Python's ``round(x, 1)`` does.

    ``y = 8x + 2x`` is ``10x`` rounded once; ``e = 2x - (y - 8x)`` is the exact
    rounding error (both subtractions are exact). Only when ``y`` lies exactly
    on a half can the error flip the result; otherwise ``rint(y)`` is right.
    """
    y = x * 8.0 + x * 2.0
    e = x * 2.0 - (y - x * 8.0)
    frac_is_half = (y - F.floor(y)) == F.lit(0.5)
    r = (F.when(frac_is_half & (e > 0), F.ceil(y).cast("double"))
         .when(frac_is_half & (e < 0), F.floor(y).cast("double"))
         .otherwise(F.rint(y)))
    return r / 10.0


def progress_percent(progress_ms: Column, duration_ms: Column) -> Column:
    """Share of the track played, in percent to one decimal; null when the
    progress is unknown or the duration is zero or unknown."""
    pct = F.try_divide(progress_ms.cast("double"), duration_ms.cast("double")) * 100.0
    return F.when(duration_ms != 0, round_half_even_exact(pct))


def normalize_genre(tag: Column) -> Column:
    """Genres are lower-cased tags, with no trimming or merging."""
    return F.lower(tag)


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 text for a query string: ASCII letters, digits and
    ``_ . - ~ /`` stay, a space is ``%20``, every other byte is ``%XX``.

    ``url_encode`` is form encoding (space as ``+``, ``*`` kept, ``~`` and ``/``
    escaped); four replacements, in this order, turn it into the above.
    """
    enc = F.url_encode(text)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("%2F"), F.lit("/"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))
