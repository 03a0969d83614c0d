"""The cleaning rules as SQL text, for functions that any SQL user can call.

Each body is one expression over the text ``value``. The rules are those of the
column expressions beside this module, and share their patterns and word lists.
"""

from __future__ import annotations

from typing import NamedTuple

from tesoro.functions import amounts, dates
from tesoro.functions.labels import ACCENTED_LETTERS, BASE_LETTERS


class SqlFunction(NamedTuple):
    """A function of one text: its SQL type, what it does, and its body."""

    returns: str
    comment: str
    body: str


def _amount(scale: int) -> str:
    kept = f"regexp_replace(trim(value), r'{amounts._STRIP_PATTERN}', '')"
    number = f"try_cast({kept} AS DECIMAL(38, {scale}))"
    missing = ", ".join(f"'{word}'" for word in amounts._MISSING_WORDS)
    return (
        f"CASE WHEN upper(trim(value)) IN ({missing}) THEN NULL"
        f" WHEN {kept} RLIKE r'{amounts._NUMBER_PATTERN}' AND {kept} RLIKE r'{amounts._HAS_DIGIT_PATTERN}'"
        f" THEN if(value RLIKE r'{amounts._PARENTHESES_PATTERN}', -{number}, {number}) END"
    )


def _date() -> str:
    text = f"nullif(regexp_replace(trim(value), r'{dates._TIME_OF_DAY}', ''), '')"
    forms = [f"CASE WHEN {text} RLIKE r'{shape}' THEN try_to_date({text}, '{pattern}') END" for _, shape, pattern in dates.DEFAULT_FORMATS]
    return f"coalesce({', '.join(forms)})"


_TEXT = "nullif(trim(value), '')"

CLEANING_FUNCTIONS = {
    "clean_text": SqlFunction("STRING", "Text without spaces at its ends; NULL if nothing is left", _TEXT),
    "clean_numeric": SqlFunction("DECIMAL(38, 0)", "Amount in whole pesos read from published text; NULL if it is none", _amount(0)),
    "clean_date": SqlFunction("DATE", "Report date read from text in any of the accepted forms; NULL if none fits", _date()),
    "fold_label": SqlFunction(
        "STRING", "Trimmed label in capitals without accents, for comparing", f"upper(translate({_TEXT}, '{ACCENTED_LETTERS}', '{BASE_LETTERS}'))"
    ),
}
