"""Column expressions used across operators.

Everything here is a composition of built-in Spark functions, so it stays in
whole-stage generated code and never calls into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def fold_text(c) -> Column:
    """Text key for comparisons: lower-cased with trailing spaces removed.

    Accents, inner and leading spaces still count.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def text_length(c) -> Column:
    """Length in Unicode characters after removing trailing spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return F.char_length(F.rtrim(c))


def utc_date(c) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


_HMS = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$"


def hms_seconds(c) -> Column:
    """Seconds since midnight from ``H:MM:SS`` or ``HH:MM:SS`` (hour 0-23).

    Any other text gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    h = F.regexp_extract(c, _HMS, 1)
    m = F.regexp_extract(c, _HMS, 2)
    s = F.regexp_extract(c, _HMS, 3)
    ok = c.rlike(_HMS) & (h.cast("int") <= 23)
    return F.when(ok, h.cast("int") * 3600 + m.cast("int") * 60 + s.cast("int")).cast("int")


def seconds_hms(c) -> Column:
    """``HH:MM:SS`` text for seconds since midnight."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string(
        "%02d:%02d:%02d",
        (c / 3600).cast("int"),
        ((c % 3600) / 60).cast("int"),
        (c % 60).cast("int"),
    )


def month_start(c) -> Column:
    """First day of the month of a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "month")


def full_years(born, on) -> Column:
    """Whole years from ``born`` to ``on``; a birthday on ``on`` counts.

    Negative when ``born`` lies after ``on``.
    """
    born = F.col(born) if isinstance(born, str) else born
    on = F.col(on) if isinstance(on, str) else on
    years = F.year(on) - F.year(born)
    before_birthday = (F.month(on) < F.month(born)) | (
        (F.month(on) == F.month(born)) & (F.dayofmonth(on) < F.dayofmonth(born))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def add_months_twice(d, first, second) -> Column:
    """Shift a date by ``first`` then ``second`` months, clamping the day each time."""
    d = F.col(d) if isinstance(d, str) else d
    return F.add_months(F.add_months(d, first), second)


def next_inspection(last, produced, failures) -> Column:
    """Next technical inspection date.

    Five years after the last inspection, brought forward two months per
    full five years of age at that inspection (age counts year boundaries,
    truncated toward zero) and one month per recorded failure.
    """
    last = F.col(last) if isinstance(last, str) else last
    produced = F.col(produced) if isinstance(produced, str) else produced
    failures = F.col(failures) if isinstance(failures, str) else failures
    age = F.year(last) - F.year(produced)
    months_forward = (age / 5).cast("int") * 2 + F.coalesce(failures, F.lit(0)).cast("int")
    return add_months_twice(last, F.lit(60), -months_forward)
