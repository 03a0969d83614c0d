"""Table cleaning: apply the column rules of ``tesoro.functions`` to whole tables.

Each operator rewrites the chosen columns in place in one projection, keeps
every other column and every row, and adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.functions import DEFAULT_FORMATS, clean_text, fold_label, parse_amount, parse_date


def clean_text_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim ASCII spaces; empty text becomes NULL. ``NULL``/``NaN`` stay as text."""
    return df.withColumns({c: clean_text(c) for c in cols})


def clean_amount_columns(df: DataFrame, cols: Iterable[str], scale: int = 0) -> DataFrame:
    """Parse text amounts to ``DECIMAL(38, scale)`` (see ``functions.amounts``)."""
    return df.withColumns({c: parse_amount(c, scale) for c in cols})


def clean_date_columns(
    df: DataFrame, cols: Iterable[str], formats: Sequence[tuple[str, str, str]] = DEFAULT_FORMATS
) -> DataFrame:
    """Parse text dates with the first fitting form; NULL when none fits."""
    return df.withColumns({c: parse_date(c, formats) for c in cols})


def fold_label_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Add ``<col>_norm``: the upper-cased label with 22 accented letters folded."""
    return df.withColumns({f"{c}_norm": fold_label(F.col(c)) for c in cols})
