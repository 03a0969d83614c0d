"""Aggregations of the ledgers.

All of them are plain ``groupBy().agg()`` plans: Spark aggregates partially
inside each scan task (map-side combine) and shuffles only one row per group
and task, so a hot group - one quarter, one year or one budget code holding a
large share of the rows - never reaches a single task unreduced.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.operators.staging import run_time


def quarterly_balance(
    df: DataFrame,
    run_ts: datetime | Column | None = None,
    actor: str | None = None,
) -> DataFrame:
    """Per ``year_quarter`` as stored: summed amount and latest date, with audit columns.

    Every row counts - all types, concepts and stages, subtotal and balance
    lines included - so lines that restate other lines are counted again;
    ``balance_subtotal_double_count`` reports the figure net of them.
    """
    return df.groupBy("year_quarter").agg(
        F.sum("amount").cast("decimal(30,2)").alias("total_balance_presupuestario"),
        F.max("full_date").alias("latest_date"),
        run_time(run_ts).alias("create_tms"),
        F.lit(actor).cast("string").alias("create_by"),
    )


def quarterly_balance_cp(
    df: DataFrame,
    run_ts: datetime | Column | None = None,
    actor: str | None = None,
) -> DataFrame:
    """``quarterly_balance`` sorted by quarter label (binary order, NULL last)."""
    return quarterly_balance(df, run_ts, actor).orderBy(F.col("year_quarter").asc_nulls_last())


def annual_total_with_coverage(
    df: DataFrame,
    date: str = "fecha",
    period: str = "cuarto",
    amount: str = "modificado",
    expected: int = 4,
) -> DataFrame:
    """Per calendar year: the total, the distinct period labels and completeness.

    Labels are counted exactly as stored, so two spellings of one quarter, or
    a label naming another year, count separately; a year with five labels is
    incomplete. Rows with a NULL date form the NULL-year group.
    """
    return (
        df.groupBy(F.year(date).cast("int").alias("year"))
        .agg(
            F.count_distinct(period).alias("quarters_cnt"),
            F.sum(amount).cast("decimal(30,2)").alias("gne"),
        )
        .select(
            "year",
            "quarters_cnt",
            (F.col("quarters_cnt") == F.lit(expected)).alias("is_complete_year"),
            "gne",
        )
    )


def conditional_sum(predicate: Column, amount: str | Column) -> Column:
    """Sum of ``amount`` over rows matching ``predicate``; NULL amounts add 0."""
    value = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(F.when(predicate, F.coalesce(value, F.lit(0))).otherwise(F.lit(0)))


def category_totals(
    df: DataFrame,
    grain: str,
    amount: str,
    categories: Mapping[str, Column],
    date: str = "fecha",
    period: str = "cuarto",
) -> DataFrame:
    """One conditional-sum column per named predicate, at year or quarter grain.

    ``grain='YEAR'`` groups by the calendar year of ``date``; ``'QUARTER'``
    groups by the period label alone and reports the year of the group's
    earliest date, so a label whose rows span years lands under the earliest.
    Categories may overlap.
    """
    sums = [conditional_sum(pred, amount).alias(name) for name, pred in categories.items()]
    if grain == "YEAR":
        return df.groupBy(F.year(date).cast("int").alias("year")).agg(*sums)
    if grain == "QUARTER":
        return (
            df.groupBy(period)
            .agg(F.min(date).alias("_first_date"), *sums)
            .select(period, F.year("_first_date").cast("int").alias("year"), *categories)
        )
    raise ValueError(f"grain must be YEAR or QUARTER, not {grain!r}")
