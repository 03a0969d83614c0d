"""What stands behind published figures, compared with reference SQL and on rows made up for the tests."""

import os

import pytest
from oracle import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from tesoro.functions.labels import plain_label
from tesoro.operators import figures
from tesoro.plans import jobs
from tesoro.plans import jobs_sql as sql

CASES = {
    "drivers": (jobs.real_spending_growth_drivers, sql.REAL_SPENDING_GROWTH_DRIVERS_SQL),
    "overstated": (jobs.overstated_totals, sql.OVERSTATED_TOTALS_SQL),
    "spelling": (jobs.revenue_missed_by_spelling, sql.REVENUE_MISSED_BY_SPELLING_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_reports_match_reference_sql(spark, name, folder):
    job, statement = CASES[name]
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = job(spark, path).collect()
    assert rows
    assert_same_rows(rows, duckdb_rows(statement, path))


def test_labels_meant_to_be_equal(spark):
    same = ["Disposición  total", " disposición TOTAL", "DISPOSICIÓN\t \ntotal ", "dìspösiçion total"]
    other = ["Disposiciones total", "disposicion-total", "disposiciontotal"]
    rows = spark.createDataFrame([(text,) for text in same + other], "text string")
    assert [r[0] for r in rows.select(plain_label("text") == "DISPOSICION TOTAL").collect()] == [True] * len(same) + [False] * len(other)


def _ledgers(spark, folder):
    names = ("balance_ledger", "balance_ledger_cp", "expenditure_ledger", "revenue_ledger", "revenue_ledger_cp")
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in names}


def test_published_totals_are_those_of_the_marts(spark, odd_dir):
    found = figures.published_totals(_ledgers(spark, odd_dir))
    marts = {
        "mart_budget_balance_quarterly": (sql.QUARTERLY_BALANCE_SQL, "'QUARTER'", "year_quarter", ["total_balance_presupuestario"]),
        "mart_budget_balance_quarterly_cp": (sql.QUARTERLY_BALANCE_CP_SQL, "'QUARTER'", "year_quarter", ["total_balance_presupuestario"]),
        "mart_real_spending_growth": (sql.BUILD_REAL_SPENDING_GROWTH_SQL, "'YEAR'", "year", ["gne_x"]),
        "mart_own_revenue_share": (sql.BUILD_OWN_REVENUE_SHARE_SQL, "grain", "CASE WHEN grain = 'YEAR' THEN CAST(year AS VARCHAR) ELSE cuarto END", ["ip_recaudado", "ild_recaudado"]),
        "mart_own_revenue_share_annual_cp": (sql.BUILD_OWN_REVENUE_SHARE_CP_ANNUAL_SQL, "'YEAR'", "year", ["ip_recaudado", "ild_recaudado"]),
        "mart_own_revenue_share_quarterly_cp": (sql.BUILD_OWN_REVENUE_SHARE_CP_QUARTERLY_SQL, "'QUARTER'", "cuarto", ["ip_recaudado", "ild_recaudado"]),
    }
    expected = []
    for mart, (statement, grain, period, measures) in marts.items():
        for measure in measures:
            expected += duckdb_rows(f"SELECT '{mart}', {grain}, CAST({period} AS VARCHAR), '{measure}', {measure} FROM ({statement})", odd_dir)
    assert_same_rows(found.collect(), expected)


def test_changes_are_what_the_newest_run_did(spark, odd_dir):
    raw = _ledgers(spark, odd_dir)
    newest = max(ledger.agg(F.max("_load_run")).first()[0] for ledger in raw.values())
    totals = lambda ledgers: {tuple(r)[:4]: r.total for r in figures.published_totals(ledgers).collect()}
    before, after = totals({name: ledger.where(F.col("_load_run") != newest) for name, ledger in raw.items()}), totals(raw)
    expected = {key: (before.get(key), total, key not in before) for key, total in after.items() if key not in before or before[key] != total}
    got = figures.published_figure_changes(raw).collect()
    assert {tuple(r)[:4]: (r.before_total, r.after_total, r.is_new) for r in got} == expected and len(got) == len(expected)
    assert all(r.change == (None if None in (r.before_total, r.after_total) else r.after_total - r.before_total) for r in got)
