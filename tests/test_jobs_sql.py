"""Each job against its DuckDB statement, on the smallest tables and on the odd copy."""

import pytest

from oracle import assert_same_rows, duckdb_rows
from tesoro.plans import jobs
from tesoro.plans import jobs_sql as sql

CASES = {
    "clean_revenue_text": (jobs.clean_revenue_text, sql.CLEAN_REVENUE_TEXT_SQL),
    "parse_revenue_amounts": (jobs.parse_revenue_amounts, sql.PARSE_REVENUE_AMOUNTS_SQL),
    "parse_revenue_amounts_cents": (jobs.parse_revenue_amounts_cents, sql.PARSE_REVENUE_AMOUNTS_CENTS_SQL),
    "parse_revenue_dates": (jobs.parse_revenue_dates, sql.PARSE_REVENUE_DATES_SQL),
    "fold_revenue_labels": (jobs.fold_revenue_labels, sql.FOLD_REVENUE_LABELS_SQL),
    "stage_balance": (jobs.stage_balance, sql.STAGE_BALANCE_SQL),
    "stage_expenditure": (jobs.stage_expenditure, sql.STAGE_EXPENDITURE_SQL),
    "stage_revenue": (jobs.stage_revenue, sql.STAGE_REVENUE_SQL),
    "conform_expenditure": (jobs.conform_expenditure, sql.CONFORM_EXPENDITURE_SQL),
    "non_earmarked_spending": (jobs.non_earmarked_spending_job, sql.NON_EARMARKED_SPENDING_SQL),
    "earmarked_spending": (jobs.earmarked_spending_job, sql.EARMARKED_SPENDING_SQL),
    "annual_spending_coverage": (jobs.annual_spending_coverage, sql.ANNUAL_SPENDING_COVERAGE_SQL),
    "prior_year_spending": (jobs.prior_year_spending, sql.PRIOR_YEAR_SPENDING_SQL),
    "compound_inflation_factors": (jobs.compound_inflation_factors, sql.COMPOUND_INFLATION_FACTORS_SQL),
    "build_real_spending_growth": (jobs.build_real_spending_growth, sql.BUILD_REAL_SPENDING_GROWTH_SQL),
    "real_spending_growth_cp": (jobs.real_spending_growth_cp, sql.REAL_SPENDING_GROWTH_CP_SQL),
    "unclassified_spending": (jobs.unclassified_spending_job, sql.UNCLASSIFIED_SPENDING_SQL),
    "spending_execution_by_section": (jobs.spending_execution_by_section, sql.SPENDING_EXECUTION_BY_SECTION_SQL),
    "earmarked_share_by_quarter": (jobs.earmarked_share_by_quarter, sql.EARMARKED_SHARE_BY_QUARTER_SQL),
    "expenditure_edition_reconciliation": (
        jobs.expenditure_edition_reconciliation,
        sql.EXPENDITURE_EDITION_RECONCILIATION_SQL,
    ),
    "quarterly_balance": (jobs.quarterly_balance_job, sql.QUARTERLY_BALANCE_SQL),
    "build_budget_balance_indicator_cp": (
        jobs.build_budget_balance_indicator_cp,
        sql.BUILD_BUDGET_BALANCE_INDICATOR_CP_SQL,
    ),
    "balance_quarter_date_mismatch": (jobs.balance_quarter_date_mismatch, sql.BALANCE_QUARTER_DATE_MISMATCH_SQL),
    "build_own_revenue_share": (jobs.build_own_revenue_share, sql.BUILD_OWN_REVENUE_SHARE_SQL),
    "build_own_revenue_share_cp_annual": (
        jobs.build_own_revenue_share_cp_annual,
        sql.BUILD_OWN_REVENUE_SHARE_CP_ANNUAL_SQL,
    ),
    "build_own_revenue_share_cp_quarterly": (
        jobs.build_own_revenue_share_cp_quarterly,
        sql.BUILD_OWN_REVENUE_SHARE_CP_QUARTERLY_SQL,
    ),
    "revenue_edition_reconciliation": (jobs.revenue_edition_reconciliation, sql.REVENUE_EDITION_RECONCILIATION_SQL),
    "revenue_quarter_label_conflicts": (
        jobs.revenue_quarter_label_conflicts,
        sql.REVENUE_QUARTER_LABEL_CONFLICTS_SQL,
    ),
    "revenue_restatements": (jobs.revenue_restatements, sql.REVENUE_RESTATEMENTS_SQL),
    "revenue_rows_after_watermark": (jobs.revenue_rows_after_watermark, sql.REVENUE_ROWS_AFTER_WATERMARK_SQL),
    "duplicate_surrogate_keys": (jobs.duplicate_surrogate_keys, sql.DUPLICATE_SURROGATE_KEYS_SQL),
    "repeated_records": (jobs.repeated_records, sql.REPEATED_RECORDS_SQL),
    "revenue_amount_quarantine": (jobs.revenue_amount_quarantine, sql.REVENUE_AMOUNT_QUARANTINE_SQL),
    "revenue_date_quarantine": (jobs.revenue_date_quarantine, sql.REVENUE_DATE_QUARANTINE_SQL),
    "expenditure_unparsed_dates": (jobs.expenditure_unparsed_dates, sql.EXPENDITURE_UNPARSED_DATES_SQL),
    "quarter_label_anomalies": (jobs.quarter_label_anomalies, sql.QUARTER_LABEL_ANOMALIES_SQL),
    "spending_section_values_check": (jobs.spending_section_values_check, sql.SPENDING_SECTION_VALUES_CHECK_SQL),
    "spending_required_fields_check": (jobs.spending_required_fields_check, sql.SPENDING_REQUIRED_FIELDS_CHECK_SQL),
    "run_data_tests": (jobs.run_data_tests, sql.RUN_DATA_TESTS_SQL),
    "last_load_windows": (jobs.last_load_windows, sql.LAST_LOAD_WINDOWS_SQL),
    "record_model_loads": (jobs.record_model_loads, sql.RECORD_MODEL_LOADS_SQL),
    "stream_quarterly_balance": (jobs.stream_quarterly_balance, sql.STREAM_QUARTERLY_BALANCE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, statement = CASES[name]
    assert_same_rows(job(spark, small_dir).collect(), duckdb_rows(statement, small_dir))


ODD = [
    "stage_revenue",
    "conform_expenditure",
    "build_real_spending_growth",
    "build_own_revenue_share",
    "build_own_revenue_share_cp_quarterly",
    "quarterly_balance",
    "duplicate_surrogate_keys",
    "repeated_records",
    "quarter_label_anomalies",
    "revenue_restatements",
    "earmarked_share_by_quarter",
]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, odd_dir, name):
    job, statement = CASES[name]
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(statement, odd_dir))
