"""The spending slices: non-earmarked (section I) and earmarked spending.

The section code is compared exactly, without trimming or case folding, so
``' I'``, ``'i'`` or the Roman-numeral character land in the earmarked slice
and a NULL section in neither. The two slices and the NULL-section rows
partition the conformed ledger. Each is a filter that Catalyst pushes into the
Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.operators.staging import stamp_audit
from tesoro.schemas import EXPENDITURE_COLUMNS

NON_EARMARKED_SECTION = "I"


def non_earmarked_condition(section: str = "seccion") -> Column:
    return F.col(section) == F.lit(NON_EARMARKED_SECTION)


def earmarked_condition(section: str = "seccion") -> Column:
    return F.col(section).isNotNull() & (F.col(section) != F.lit(NON_EARMARKED_SECTION))


def section_group(section: str = "seccion") -> Column:
    """'non_earmarked', 'earmarked' or 'none' (NULL section)."""
    return (
        F.when(non_earmarked_condition(section), F.lit("non_earmarked"))
        .when(F.col(section).isNotNull(), F.lit("earmarked"))
        .otherwise(F.lit("none"))
    )


def non_earmarked_spending(df: DataFrame, run_ts: datetime | Column | None = None) -> DataFrame:
    """Rows whose section is exactly 'I', with a fresh ``create_dttm``."""
    return stamp_audit(df.filter(non_earmarked_condition()).select(*EXPENDITURE_COLUMNS), run_ts)


def earmarked_spending(df: DataFrame, run_ts: datetime | Column | None = None) -> DataFrame:
    """Rows with any other non-NULL section, with a fresh ``create_dttm``."""
    return stamp_audit(df.filter(earmarked_condition()).select(*EXPENDITURE_COLUMNS), run_ts)


def unclassified_spending(df: DataFrame) -> DataFrame:
    """Per quarter label, the rows with a NULL section: count and amended total."""
    return (
        df.filter(F.col("seccion").isNull())
        .groupBy("cuarto")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("modificado").cast("decimal(30,2)").alias("modificado_total"),
        )
    )
