"""Parsing of amounts published as text.

Published amounts arrive in many spellings: ``1,234.50``, ``$1,234.50``,
``(1,234.50)`` for a negative in accounting style, ``$(12.00)``, European
``1.234,50``, a Unicode minus, ``1.2e5``, padding with spaces or tabs, and
the placeholders ``NaN``, ``NULL``, ``N/A`` or ``-``. The rule is blunt on
purpose, so that every published figure is read the same way:

1. NULL, text that is empty after trimming spaces, and ``NULL`` or ``NAN`` in
   any case are missing.
2. Every character except digits, ``.`` and ``-`` is dropped.
3. What remains must be an optional ``-``, digits and at most one ``.``, with
   at least one digit; anything else is missing (so ``1.2.3`` and ``-`` are).
4. The number is rounded half away from zero to ``scale`` decimals.
5. A value wrapped in parentheses (ignoring surrounding white space) is
   negated.

The stripping makes ``1e3`` read as 13 and ``1.234,56`` as 1.23456; the
quarantine jobs report such values so the loss is visible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tesoro.functions._util import as_column

# Characters kept by the strip step, and the shape the kept text must have.
_STRIP_PATTERN = r"[^0-9.\-]"
_NUMBER_PATTERN = r"^-?[0-9]*\.?[0-9]*$"
_HAS_DIGIT_PATTERN = r"[0-9]"
# Accounting negatives: the whole value inside parentheses.
_PARENTHESES_PATTERN = r"^\s*\(.*\)\s*$"
# Placeholders read as missing, compared after upper-casing the trimmed text.
_MISSING_WORDS = ("", "NULL", "NAN")


def amount_is_blank(c: Column | str) -> Column:
    """True when the text is NULL, blank after trimming spaces, or NULL/NaN."""
    col = as_column(c)
    return col.isNull() | F.upper(F.trim(col)).isin(*_MISSING_WORDS)


def parse_amount(c: Column | str, scale: int = 0, precision: int = 38) -> Column:
    """Parse a text amount into ``DECIMAL(precision, scale)``; NULL if unusable."""
    col = as_column(c)
    kept = F.regexp_replace(F.trim(col), _STRIP_PATTERN, "")
    well_formed = kept.rlike(_NUMBER_PATTERN) & kept.rlike(_HAS_DIGIT_PATTERN)
    number = kept.try_cast(DecimalType(precision, scale))
    signed = F.when(col.rlike(_PARENTHESES_PATTERN), -number).otherwise(number)
    return (
        F.when(amount_is_blank(col), F.lit(None).cast(DecimalType(precision, scale)))
        .when(well_formed, signed)
        .otherwise(F.lit(None).cast(DecimalType(precision, scale)))
    )
