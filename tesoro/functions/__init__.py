"""Column-expression builders.

Every function here takes and returns a :class:`pyspark.sql.Column` built from
Spark built-ins only, so the expressions stay inside whole-stage code
generation and push no Python into the hot path.
"""

from tesoro.functions.amounts import amount_is_blank, parse_amount
from tesoro.functions.dates import AUTO_FORMATS, DEFAULT_FORMATS, parse_date
from tesoro.functions.labels import (
    fold_label,
    quarter_label_is_wellformed,
    quarter_label_quarter,
    quarter_label_year,
)
from tesoro.functions.text import clean_text, text_shape

__all__ = [
    "AUTO_FORMATS",
    "DEFAULT_FORMATS",
    "amount_is_blank",
    "clean_text",
    "fold_label",
    "parse_amount",
    "parse_date",
    "quarter_label_is_wellformed",
    "quarter_label_quarter",
    "quarter_label_year",
    "text_shape",
]
