"""Label folding and quarter-label expressions."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tesoro.functions._util import as_column

# The 22 accented letters folded before labels are compared, and their base
# letters, position by position: acute and diaeresis vowels in both cases,
# then the eñe.
ACCENTED_LETTERS = "ÁÉÍÓÚÄËÏÖÜáéíóúäëïöüÑñ"
BASE_LETTERS = "AEIOUAEIOUaeiouaeiouNn"

# A well-formed quarter label: four digits, '_Q', a quarter number 1-4.
QUARTER_LABEL_PATTERN = r"^[0-9]{4}_Q[1-4]$"


def fold_label(c: Column | str) -> Column:
    """Upper-case a label after folding the 22 accented letters.

    Only those letters fold: grave accents, combining marks (decomposed
    accents) and doubled inner spaces stay, so labels must be spelled alike
    apart from case and those letters to compare equal. Idempotent.
    """
    return F.upper(F.translate(as_column(c), ACCENTED_LETTERS, BASE_LETTERS))


@cache
def _letters_with_marks() -> tuple[str, str]:
    """All letters that Unicode writes as a letter and marks, and these plain letters, position by position."""
    spelled = {chr(code): unicodedata.normalize("NFD", chr(code)) for code in range(0x80, 0x2200)}
    plain = {c: s[0] for c, s in spelled.items() if len(s) > 1 and s[0].isalpha() and all(unicodedata.category(m)[0] == "M" for m in s[1:])}
    return "".join(plain), "".join(plain.values())


def plain_label(c: Column | str) -> Column:
    """A label without its accents, case and amounts of white space, to find labels that are meant to be equal."""
    letters = F.regexp_replace(F.translate(as_column(c), *_letters_with_marks()), r"\p{M}+", "")
    return F.upper(F.trim(F.regexp_replace(letters, r"\p{IsWhite_Space}+", " ")))


def quarter_label_is_wellformed(c: Column | str) -> Column:
    """True when the label is exactly ``YYYY_Qn`` with n in 1..4."""
    return as_column(c).rlike(QUARTER_LABEL_PATTERN)


def quarter_label_year(c: Column | str) -> Column:
    """Year named by a well-formed label, else NULL."""
    col = as_column(c)
    return F.when(quarter_label_is_wellformed(col), F.substring(col, 1, 4).cast("int"))


def quarter_label_quarter(c: Column | str) -> Column:
    """Quarter number named by a well-formed label, else NULL."""
    col = as_column(c)
    return F.when(quarter_label_is_wellformed(col), F.substring(col, 7, 1).cast("int"))
