"""Clock-time parsing, overnight durations and arrival-date repair."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolith.functions.numeric import round_half_even

# What each part of a time format stands for. Doubled letters want both digits.
FORMAT_PARTS = {
    "h": "1[0-2]|0[1-9]|[1-9]", "hh": "1[0-2]|0[1-9]", "H": "2[0-3]|[01][0-9]|[0-9]", "HH": "2[0-3]|[01][0-9]",
    "m": "[0-5][0-9]|[0-9]", "mm": "[0-5][0-9]", "s": "[0-5][0-9]|[0-9]", "ss": "[0-5][0-9]",
    "a": "[AaPp][Mm]", "yyyy": "[0-9]{4}", "MM": "0[1-9]|1[0-2]", "dd": "0[1-9]|[12][0-9]|3[01]",
}
CLOCK_FORMATS = ["h:m:s a", "H:m:s"]

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clock_reader(text: Column, layout: str) -> tuple[Column, Column]:
    """Whether the whole text fits the format, and its seconds since midnight."""
    parts = re.findall("[A-Za-z]+|[^A-Za-z]+", layout)
    if unknown := [p for p in parts if p[0].isalpha() and p not in FORMAT_PARTS]:
        raise ValueError(f"time format {layout!r} has unknown parts: {', '.join(unknown)}")
    pattern = "".join(f"({FORMAT_PARTS[p]})" if p in FORMAT_PARTS else re.escape(p).replace("\\ ", r"\s+") for p in parts)
    groups = {p[0]: i for i, p in enumerate((p for p in parts if p in FORMAT_PARTS), 1)}
    read = lambda letter: F.regexp_extract(text, f"^{pattern}$", groups[letter])
    number = lambda letter: read(letter).cast("int") if letter in groups else F.lit(0)
    hours = number("h") % 12 + F.when(F.upper(read("a")) == "PM", 12).otherwise(0) if "h" in groups else number("H")
    fits = text.rlike(f"^{pattern}$")
    if "d" in groups:  # 30 February is no date
        fits = fits & F.concat_ws("-", read("y"), read("M"), read("d")).try_cast("date").isNotNull()
    return fits, hours * 3600 + number("m") * 60 + number("s")


def parse_clock(c: Column | str, formats: Sequence[str] = CLOCK_FORMATS) -> Column:
    """Seconds since midnight of a time text, or null.

    The first of the ``formats`` that fits the whole text reads it; of a
    format with a date, only the clock time counts. Parts are those in
    ``FORMAT_PARTS``; a blank stands for any white space.
    """
    readers = [_clock_reader(_c(c), layout) for layout in formats]
    return F.coalesce(*[F.when(fits, seconds) for fits, seconds in readers])


def overnight_duration_hours(dep_seconds: Column | str, arr_seconds: Column | str) -> Column:
    """Hours from departure to arrival clock time, wrapping past midnight,
    rounded half-even to 2 places; null when either is null."""
    diff = _c(arr_seconds) - _c(dep_seconds)
    wrapped = F.when(diff < 0, diff + 86400).otherwise(diff)
    return round_half_even(wrapped / 3600.0, 2)


def diff_micros(dep: Column | str, arr: Column | str) -> Column:
    """Arrival minus departure in microseconds."""
    return F.timestamp_diff("MICROSECOND", _c(dep), _c(arr))


def duration_hours(dep: Column | str, arr: Column | str) -> Column:
    """Unrounded hours between two timestamps; null when either is null."""
    return diff_micros(dep, arr) / MICROS_PER_HOUR


def repair_days(raw_micros: Column, max_hours: float = 8.0, max_days: int = 3) -> Column:
    """Fewest whole days, 0 to ``max_days``, that put the duration in [0, max_hours];
    null when none does or the duration is null."""
    limit = int(max_hours * MICROS_PER_HOUR)
    expr = None
    for k in range(max_days + 1):
        shifted = raw_micros + k * MICROS_PER_DAY
        cond = (shifted >= 0) & (shifted <= limit)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr


def add_days(ts: Column | str, days: Column) -> Column:
    """Timestamp plus whole days (time of day kept)."""
    return F.timestamp_add("DAY", days, _c(ts))


def flag_overnight(dep: Column | str, arr: Column | str) -> Column:
    """True when the arrival date is after the departure date; false on null."""
    return F.coalesce(F.to_date(_c(arr)) > F.to_date(_c(dep)), F.lit(False))
