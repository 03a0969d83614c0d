"""Staging and conforming of the three ledgers.

Staging keeps a ledger's business columns in their contract order and drops
the loader metadata; only revenue is cleaned at this stage. Conforming adds the
load time and, for expenditure, parses the report date with the strict forms.
No operator here drops or deduplicates rows: repeated records count as often
as they were delivered.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.functions import AUTO_FORMATS, DEFAULT_FORMATS, clean_text, parse_amount, parse_date
from tesoro.schemas import (
    BALANCE_COLUMNS,
    EXPENDITURE_COLUMNS,
    REVENUE_AMOUNT_COLUMNS,
    REVENUE_COLUMNS,
    REVENUE_TEXT_COLUMNS,
)


def run_time(run_ts: datetime | Column | None) -> Column:
    """A timestamp literal for a load time; the current time when None."""
    if run_ts is None:
        return F.current_timestamp()
    if isinstance(run_ts, Column):
        return run_ts.cast("timestamp")
    return F.lit(run_ts).cast("timestamp")


def stamp_audit(
    df: DataFrame,
    run_ts: datetime | Column | None = None,
    ts_col: str = "create_dttm",
    actor: str | None = None,
    actor_col: str = "create_by",
) -> DataFrame:
    """Add the load time and, if given, the actor who ran the load."""
    out = df.withColumn(ts_col, run_time(run_ts))
    if actor is not None:
        out = out.withColumn(actor_col, F.lit(actor))
    return out


def stage_balance(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The seven balance columns, unchanged. ``keep`` appends extra columns."""
    return raw.select(*BALANCE_COLUMNS, *keep)


def stage_expenditure(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The twelve expenditure columns, unchanged; ``fecha`` stays text."""
    return raw.select(*EXPENDITURE_COLUMNS, *keep)


def stage_revenue(
    raw: DataFrame,
    scale: int = 0,
    keep: Sequence[str] = (),
    date_formats: Sequence[tuple[str, str, str]] = DEFAULT_FORMATS,
) -> DataFrame:
    """Clean raw revenue in one projection; drops no row.

    ``fecha`` is parsed with the DEFAULT forms, the six text columns are
    trimmed with empty as NULL, and the six amounts become
    ``DECIMAL(38, scale)`` (whole pesos by default).
    """
    exprs = []
    for column in REVENUE_COLUMNS:
        if column == "fecha":
            exprs.append(parse_date("fecha", date_formats).alias("fecha"))
        elif column in REVENUE_TEXT_COLUMNS:
            exprs.append(clean_text(column).alias(column))
        elif column in REVENUE_AMOUNT_COLUMNS:
            exprs.append(parse_amount(column, scale).alias(column))
        else:
            exprs.append(F.col(column))
    return raw.select(*exprs, *keep)


def conform_balance(staged: DataFrame, run_ts: datetime | Column | None = None) -> DataFrame:
    """Every staged balance row with ``create_dttm``."""
    return stamp_audit(staged.select(*BALANCE_COLUMNS), run_ts)


def conform_expenditure(
    staged: DataFrame,
    run_ts: datetime | Column | None = None,
    date_formats: Sequence[tuple[str, str, str]] = AUTO_FORMATS,
) -> DataFrame:
    """Parse ``fecha`` with the strict AUTO forms and add ``create_dttm``.

    Nothing else is trimmed or cleaned and no row is removed, including rows
    with NULL keys, dates or amounts.
    """
    parsed = staged.withColumn("fecha", parse_date("fecha", date_formats))
    return stamp_audit(parsed, run_ts)
