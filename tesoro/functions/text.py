"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tesoro.functions._util import as_column


def clean_text(c: Column | str) -> Column:
    """Trim ASCII spaces from both ends; empty text becomes NULL.

    Tabs, no-break spaces and inner spaces stay, and so do the words ``NULL``
    and ``NaN``: only a value that is empty after trimming is treated as
    missing. Spark's ``trim`` removes U+0020 only, which is exactly this rule.
    The expression is idempotent.
    """
    return F.nullif(F.trim(as_column(c)), F.lit(""))


def text_shape(c: Column | str) -> Column:
    """Reduce a text to its shape: every digit becomes 9, every letter A.

    ``'31/03/2024'`` becomes ``'99/99/9999'``; used to group unparsed values by
    form without listing each value.
    """
    digits = F.regexp_replace(as_column(c), r"[0-9]", "9")
    return F.regexp_replace(digits, r"\p{L}", "A")
