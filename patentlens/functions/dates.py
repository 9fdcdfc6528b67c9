"""Grant-date parsing.

Patent exports keep dates as text, and a small share of them is malformed
(``unknown``, ``0000-00-00``, ``2003-02-30``, ``03/04/2003``, no dashes).  A
date counts only when, with surrounding spaces removed, it is a real calendar
date written ``YYYY-M-D`` (month and day one or two digits).  Anything else
becomes NULL instead of raising, so one bad row never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted date: four-digit year, one- or two-digit month and day.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grant_date(date_text: Column | str) -> Column:
    """DATE for a well-formed ``YYYY-M-D`` string, else NULL."""
    trimmed = F.trim(_col(date_text))
    return F.when(trimmed.rlike(DATE_SHAPE), F.try_to_date(trimmed, "yyyy-M-d"))


def grant_year(date_text: Column | str) -> Column:
    """INT year of :func:`grant_date`, NULL when the date cannot be read."""
    return F.year(grant_date(date_text))
