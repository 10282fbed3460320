"""Date parsing and formatting.

Parsing goes through a strict regular expression and
``try_make_timestamp_ntz``, so malformed or impossible values give NULL,
the result never depends on the session time zone, and ANSI mode never
raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genitive Russian month names, January to December, used in report captions.
MONTHS_GENITIVE = [
    "января", "февраля", "марта", "апреля", "мая", "июня",
    "июля", "августа", "сентября", "октября", "ноября", "декабря",
]

# d.M.yyyy H:mm[:ss]
_DAYFIRST_TS = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$"
# d.M.yyyy with an optional H:mm[:ss]
_DAYFIRST_DATE = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
# yyyy-MM-dd with an optional time
_ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _from_parts(c: Column, pattern: str, order: tuple[int, int, int]) -> Column:
    """Validate with one regex, split the digits apart with one more, build the timestamp.

    ``try_make_timestamp_ntz`` turns impossible dates (31.02) into NULL.
    """
    parts = F.when(c.rlike(pattern), F.split(c, "[^0-9]+"))
    y, m, d = (F.get(parts, i).cast("int") for i in order)
    hh = F.coalesce(F.get(parts, 3).cast("int"), F.lit(0))
    mi = F.coalesce(F.get(parts, 4).cast("int"), F.lit(0))
    ss = F.coalesce(F.get(parts, 5).cast("int"), F.lit(0))
    return F.try_make_timestamp_ntz(y, m, d, hh, mi, ss)


def parse_dayfirst_timestamp(c) -> Column:
    """``d.M.yyyy H:mm[:ss]`` -> TIMESTAMP_NTZ; anything else (including a bare date) -> NULL."""
    return _from_parts(py_trim(c), _DAYFIRST_TS, (2, 1, 0))


def parse_dayfirst_date(c) -> Column:
    """``d.M.yyyy`` with an optional time -> DATE; otherwise NULL."""
    return F.to_date(_from_parts(py_trim(c), _DAYFIRST_DATE, (2, 1, 0)))


def parse_iso_date(c) -> Column:
    """ISO date, optionally with a time -> DATE; ``-``, junk or impossible dates -> NULL."""
    return F.to_date(_from_parts(py_trim(c), _ISO_DATE, (0, 1, 2)))


def py_trim(c) -> Column:
    return F.trim(_col(c))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def format_day(c) -> Column:
    """``dd.MM.yyyy`` text."""
    return F.date_format(_col(c), "dd.MM.yyyy")


def day_caption(c) -> Column:
    """``DD месяца YYYYг.`` with a two-digit day and the genitive month name."""
    c = _col(c)
    months = F.array(*[F.lit(m) for m in MONTHS_GENITIVE])
    return F.format_string(
        "%s %s %sг.", F.date_format(c, "dd"), F.element_at(months, F.month(c)), F.year(c).cast("string")
    )


def period_caption(lo, hi) -> Column:
    """Single-day or ``С … по …`` caption for a report period."""
    lo, hi = _col(lo), _col(hi)
    return F.when(lo == hi, day_caption(lo)).otherwise(
        F.concat(F.lit("С "), day_caption(lo), F.lit(" по "), day_caption(hi))
    )
