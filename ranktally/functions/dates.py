"""Parsing of the form's submission timestamps.

Exports mix ISO dates, day-first and month-first dates, with or without a
time.  Each shape is matched against the whole string and checked for a valid
calendar date, in a fixed order of preference; the first valid reading wins.
No time zone is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"(?: \d{2}:\d{2}:\d{2})?"
# Accepted shapes, in order of preference: (name, pattern, 1-based offsets of year, month, day).
# With a time, hours, minutes and seconds always sit at offsets 12, 15 and 18.
ISO = ("iso", r"^\d{4}-\d{2}-\d{2}" + _TIME + r"\z", (1, 4), (6, 2), (9, 2))
DAY_FIRST = ("day_first", r"^\d{2}/\d{2}/\d{4}" + _TIME + r"\z", (7, 4), (4, 2), (1, 2))
MONTH_FIRST = ("month_first", r"^\d{2}/\d{2}/\d{4}" + _TIME + r"\z", (7, 4), (1, 2), (4, 2))


def _read(text: Column, shape) -> Column:
    """The shape's reading of ``text``, or null when it does not fit or is no valid date."""
    _, pattern, y, m, d = shape

    def part(pos_len) -> Column:
        return F.substring(text, pos_len[0], pos_len[1]).cast("int")

    timed = F.length(text) == 19
    hour = F.when(timed, part((12, 2))).otherwise(F.lit(0))
    minute = F.when(timed, part((15, 2))).otherwise(F.lit(0))
    second = F.when(timed, part((18, 2))).otherwise(F.lit(0)).cast("decimal(16,6)")
    return F.when(text.rlike(pattern),
                  F.try_make_timestamp_ntz(part(y), part(m), part(d), hour, minute, second))


def parse_form_timestamp(text: Column | str, day_first: bool = True, strict: bool = True) -> Column:
    """Form timestamp text to ``timestamp_ntz``.

    ISO first, then the preferred of day-first / month-first, then the other.
    Null text gives null.  With ``strict``, text that fits no shape fails the
    job instead of turning into a silent null.
    """
    text = F.col(text) if isinstance(text, str) else text
    order = [ISO, DAY_FIRST, MONTH_FIRST] if day_first else [ISO, MONTH_FIRST, DAY_FIRST]
    parsed = F.coalesce(*[_read(text, s) for s in order])
    if not strict:
        return parsed
    return F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")) \
        .when(parsed.isNotNull(), parsed) \
        .otherwise(F.raise_error(F.concat(F.lit("unreadable form timestamp: "), text)).cast("timestamp_ntz"))


def parse_form_timestamp_near(text: Column | str, seen: Column | str) -> Column:
    """The valid reading closest to the time ``seen`` and not after it.

    ``03/04/2021`` names two days; a form is sent before its response arrives,
    so the later of the possible days up to the arrival is the likely one.
    Without such a reading the usual order of preference decides.
    """
    text = F.col(text) if isinstance(text, str) else text
    seen = F.col(seen) if isinstance(seen, str) else seen
    readings = [F.when(r <= seen, r) for r in (_read(text, s) for s in (ISO, DAY_FIRST, MONTH_FIRST))]
    return F.coalesce(F.greatest(*readings), parse_form_timestamp(text))


def date_parts(ts: Column) -> dict[str, Column]:
    """The derived date columns added next to a parsed timestamp."""
    return {
        "date_": F.to_date(ts),
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
    }
