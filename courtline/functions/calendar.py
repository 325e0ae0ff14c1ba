"""Season and calendar expressions.

Seasons are named by the year they start in; a season runs from late
October to mid-June, so a date before October belongs to the previous
year's season.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_label(c) -> Column:
    """``1999`` (number or text) becomes ``1999-00``; text without a leading integer gives null."""
    lead = F.regexp_extract(_col(c).cast("string"), r"^([+-]?[0-9]+)", 1)
    year = F.when(lead != "", lead.try_cast("int"))
    return F.concat(year.cast("string"), F.lit("-"), F.right((year + 1).cast("string"), F.lit(2)))


def season_of_date(c) -> Column:
    """Start year of the season a date falls in: the year, minus one before October."""
    d = _col(c)
    return (F.year(d) - F.when(F.month(d) < 10, 1).otherwise(0)).cast("int")


def format_dates(c) -> dict[str, Column]:
    """The request form (``1/5/2019``), the archive folder form (``2019/01/05``) and the year."""
    d = _col(c)
    return {
        "request_date": F.date_format(d, "M/d/yyyy"),
        "folder_date": F.date_format(d, "yyyy/MM/dd"),
        "year": F.year(d),
    }


def date_from_parts(year, month, day) -> Column:
    """Calendar date from year, month and day text; null when they do not form a valid date."""
    parts = [_col(year), _col(month), _col(day)]
    digits = None
    for p in parts:
        ok = F.coalesce(p.rlike(r"^[0-9]+$"), F.lit(False))
        digits = ok if digits is None else digits & ok
    text = F.concat_ws("-", *parts)
    return F.when(digits, F.try_to_date(text, "y-M-d"))


def previous_day(c) -> Column:
    return F.date_sub(_col(c), 1)


def next_day(c) -> Column:
    return F.date_add(_col(c), 1)
