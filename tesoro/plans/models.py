"""Model builds: stage, conform and publish each chain, recording every load.

Every build takes raw DataFrames, a :class:`Warehouse` to write into, the
:class:`LoadControl` table and the run time, writes the tables of its chain
(intermediate table first, mart from the written intermediate), records one
load-control row per written model and returns the mart as read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.operators import checks
from tesoro.operators.aggregates import quarterly_balance
from tesoro.operators.indicators import (
    own_revenue_share,
    own_revenue_share_annual_cp,
    own_revenue_share_quarterly_cp,
    real_spending_growth,
)
from tesoro.operators.slices import earmarked_spending, non_earmarked_spending
from tesoro.operators.staging import (
    conform_balance,
    conform_expenditure,
    stage_balance,
    stage_expenditure,
    stage_revenue,
)
from tesoro.plans.control import LoadControl
from tesoro.plans.descriptions import DESCRIPTIONS
from tesoro.plans.replay import refresh_revenue
from tesoro.sources.tables import Warehouse, publish_view


def _publish(warehouse: Warehouse, df: DataFrame, name: str) -> DataFrame:
    table_comment, column_comments = DESCRIPTIONS.get(name, (None, None))
    return warehouse.replace(df, name, comment=table_comment, column_comments=column_comments)


def read_rates_validated(spark: SparkSession, rates: DataFrame) -> DataFrame:
    """The rate table after its three declared tests; raises if any fails."""
    checks.require_passing(checks.run_data_tests(spark, checks.RATE_TESTS, {"inflation_rates": rates}))
    return rates


def build_budget_balance_indicator(
    raw: DataFrame,
    warehouse: Warehouse,
    control: LoadControl,
    run_ts: datetime,
    actor: str,
    cp: bool = False,
) -> DataFrame:
    """Stage and conform a balance ledger, then publish the quarterly balance."""
    suffix = "_cp" if cp else ""
    staged = publish_view(stage_balance(raw), f"stg_budget_balance{suffix}")
    conformed = _publish(warehouse, conform_balance(staged, run_ts), f"int_budget_balance{suffix}")
    mart = _publish(warehouse, quarterly_balance(conformed, run_ts, actor), f"mart_budget_balance_quarterly{suffix}")
    control.record(
        [(f"int_budget_balance{suffix}", run_ts), (f"mart_budget_balance_quarterly{suffix}", run_ts)], run_ts
    )
    if cp:
        return mart.orderBy(F.col("year_quarter").asc_nulls_last())
    return mart


def build_expenditure_table(
    raw: DataFrame,
    warehouse: Warehouse,
    control: LoadControl | None,
    run_ts: datetime,
    cp: bool = False,
) -> DataFrame:
    """Stage and conform an expenditure ledger into its intermediate table.

    With ``control`` None the caller records the load together with the
    models it builds next.
    """
    suffix = "_cp" if cp else ""
    staged = publish_view(stage_expenditure(raw), f"stg_expenditure_detail{suffix}")
    conformed = _publish(warehouse, conform_expenditure(staged, run_ts), f"int_expenditure_detail{suffix}")
    if control is not None:
        control.record([(f"int_expenditure_detail{suffix}", run_ts)], run_ts)
    return conformed


def build_spending_marts(
    raw: DataFrame, warehouse: Warehouse, control: LoadControl, run_ts: datetime
) -> tuple[DataFrame, DataFrame]:
    """Conform regular expenditure and publish both slices; returns (non-earmarked, earmarked)."""
    conformed = build_expenditure_table(raw, warehouse, None, run_ts)
    earmarked = _publish(warehouse, earmarked_spending(conformed, run_ts), "mart_spending_earmarked")
    non_earmarked = _publish(warehouse, non_earmarked_spending(conformed, run_ts), "mart_spending_non_earmarked")
    control.record(
        [
            ("int_expenditure_detail", run_ts),
            ("mart_spending_earmarked", run_ts),
            ("mart_spending_non_earmarked", run_ts),
        ],
        run_ts,
    )
    return non_earmarked, earmarked


def growth_tests(spark: SparkSession, growth: DataFrame, rates: DataFrame) -> DataFrame:
    return checks.run_data_tests(
        spark, checks.GROWTH_TESTS, {"real_spending_growth": growth, "inflation_rates": rates}
    )


def build_real_spending_growth(
    non_earmarked: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
    control: LoadControl,
    run_ts: datetime,
    enforce_tests: bool = True,
) -> DataFrame:
    """Publish the growth indicator from the written slice, then run its tests."""
    growth = _publish(warehouse, real_spending_growth(non_earmarked, rates, run_ts), "mart_real_spending_growth")
    if enforce_tests:
        checks.require_passing(growth_tests(warehouse.spark, growth, rates))
    control.record([("mart_real_spending_growth", run_ts)], run_ts)
    return growth.orderBy("year")


def build_tested_growth(
    non_earmarked: DataFrame,
    earmarked: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
    control: LoadControl,
    run_ts: datetime,
    block: bool = True,
) -> DataFrame:
    """Run all data tests on the written slices and the growth rows; returns the stored results.

    With ``block``, a failed test of the rates or slices leaves the published
    growth mart as it was.
    """
    growth = warehouse.replace(real_spending_growth(non_earmarked, rates, run_ts), "computed_real_spending_growth")
    relations = {
        "inflation_rates": rates,
        "non_earmarked_spending": non_earmarked,
        "earmarked_spending": earmarked,
        "real_spending_growth": growth,
    }
    results = warehouse.replace(checks.run_data_tests(warehouse.spark, checks.ALL_TESTS, relations).coalesce(1), "data_test_results")
    upstream = [test.name for test in checks.RATE_TESTS + checks.SPENDING_TESTS]
    if not block or results.where(F.col("test_name").isin(upstream) & ~F.col("passed")).isEmpty():
        _publish(warehouse, growth, "mart_real_spending_growth")
        control.record([("mart_real_spending_growth", run_ts)], run_ts)
    return results


def build_revenue_table(
    raw: DataFrame, warehouse: Warehouse, control: LoadControl, run_ts: datetime, cp: bool = False
) -> DataFrame:
    """Full refresh of an intermediate revenue table from every raw row."""
    suffix = "_cp" if cp else ""
    publish_view(stage_revenue(raw), f"stg_revenue_detail{suffix}")
    return refresh_revenue(raw, warehouse, control, run_ts, f"int_revenue_detail{suffix}")


def publish_own_revenue_share(
    intermediate: DataFrame, warehouse: Warehouse, control: LoadControl, run_ts: datetime
) -> DataFrame:
    mart = _publish(warehouse, own_revenue_share(intermediate, run_ts), "mart_own_revenue_share")
    control.record([("mart_own_revenue_share", run_ts)], run_ts)
    return mart


def publish_own_revenue_share_cp(
    intermediate: DataFrame, warehouse: Warehouse, control: LoadControl, run_ts: datetime
) -> tuple[DataFrame, DataFrame]:
    """Publish the annual and quarterly CP marts; returns both, sorted."""
    annual = _publish(warehouse, own_revenue_share_annual_cp(intermediate, run_ts), "mart_own_revenue_share_annual_cp")
    quarterly = _publish(
        warehouse, own_revenue_share_quarterly_cp(intermediate, run_ts), "mart_own_revenue_share_quarterly_cp"
    )
    control.record(
        [("mart_own_revenue_share_annual_cp", run_ts), ("mart_own_revenue_share_quarterly_cp", run_ts)], run_ts
    )
    return (
        annual.orderBy(F.col("year").asc_nulls_last()),
        quarterly.orderBy(F.col("year").asc_nulls_last(), F.col("cuarto").asc_nulls_last()),
    )
