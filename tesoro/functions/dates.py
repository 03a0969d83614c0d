"""Parsing of report dates published as text.

Dates arrive as ``2024-03-31``, ``2024-03-31 00:00:00``, ``2024/03/31``,
``31/03/2024``, ``03/31/2024``, ``31-Mar-2024``, padded with spaces, or as
junk such as ``20240331``, ``2024-02-30`` or ``2024-03-31 rev``.

A value is trimmed of spaces, a trailing time of day `` H:mm:ss`` is ignored,
and the forms are tried in order; the first one that matches the whole text
and gives a real calendar date wins. Every form needs a four-digit year, so
all-digit text and a bare year never parse. Ambiguous ``03/04/2024`` reads
month-first because ``M/d/y`` comes before ``d/M/y``.

``AUTO_FORMATS`` is the strict set used to conform expenditure;
``DEFAULT_FORMATS`` adds the slash forms that start with the year or the day
and is used for revenue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tesoro.functions._util import as_column

# Each form: (name, regular expression for its shape, Spark datetime pattern).
FORM_YMD = ("y-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d")
FORM_D_MON_Y = ("d-MMM-y", r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy")
FORM_MDY = ("M/d/y", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy")
FORM_Y_SLASH = ("y/M/d", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d")
FORM_DMY = ("d/M/y", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy")

AUTO_FORMATS = (FORM_YMD, FORM_D_MON_Y, FORM_MDY)
DEFAULT_FORMATS = AUTO_FORMATS + (FORM_Y_SLASH, FORM_DMY)

# A trailing time of day that any form may carry.
_TIME_OF_DAY = r" [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"


def date_text(c: Column | str) -> Column:
    """The date part of a raw value: trimmed, time of day removed, empty as NULL."""
    trimmed = F.trim(as_column(c))
    return F.nullif(F.regexp_replace(trimmed, _TIME_OF_DAY, ""), F.lit(""))


def parse_date(c: Column | str, formats: Sequence[tuple[str, str, str]] = DEFAULT_FORMATS) -> Column:
    """Parse text to a DATE with the first fitting form; NULL when none fits."""
    text = date_text(c)
    attempts = [
        F.when(text.rlike(shape), F.try_to_date(text, pattern))
        for _, shape, pattern in formats
    ]
    if len(attempts) == 1:
        return attempts[0].cast(DateType())
    return F.coalesce(*attempts).cast(DateType())
