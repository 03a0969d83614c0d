"""Job entry points: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Jobs
that publish tables write them into a fresh warehouse folder under the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.
Every job runs with the fixed run time ``RUN_TS`` so results are repeatable;
incremental loads use each load run's own time instead.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.functions import AUTO_FORMATS, DEFAULT_FORMATS, parse_amount, parse_date
from tesoro.operators import analysis, checks, figures, quality, reports
from tesoro.operators.aggregates import annual_total_with_coverage, quarterly_balance, quarterly_balance_cp
from tesoro.operators.audit import last_load_windows as last_load_windows_op
from tesoro.operators.audit import runs_frame
from tesoro.operators.cleaning import clean_text_columns, fold_label_columns
from tesoro.operators.incremental import rows_after_watermark, upsert_by_key
from tesoro.operators.history import entry_versions
from tesoro.operators.indicators import real_spending_growth
from tesoro.operators.inflation import attach_prior_period, compound_rate_window
from tesoro.operators.slices import earmarked_spending, non_earmarked_spending, section_group, unclassified_spending
from tesoro.operators.staging import (
    conform_balance as conform_balance_op,
    conform_expenditure as conform_expenditure_op,
    stage_balance as stage_balance_op,
    stage_expenditure as stage_expenditure_op,
    stage_revenue as stage_revenue_op,
    stamp_audit,
)
from tesoro.plans import models
from tesoro.plans.control import LoadControl
from tesoro.plans.pipeline import build_all, publish_to_catalog
from tesoro.plans.replay import audit_revenue_loads, load_runs, refresh_revenue, replay_revenue_loads
from tesoro.schemas import AUDITED_MODELS, LEDGERS, MART_MODELS, REVENUE_AMOUNT_COLUMNS, REVENUE_TEXT_COLUMNS
from tesoro.session import apply_settings, fresh_work_dir
from tesoro.sources import catalog
from tesoro.sources.ledgers import read_table, table_path, validate_raw_ledger_schemas as validate_op
from tesoro.sources.rates import read_rate_table
from tesoro.sources.tables import Warehouse
from tesoro.streaming import ingest

# Fixed run time and actor of the jobs, so every run gives the same stamps.
RUN_TS = datetime(2026, 2, 1, 0, 0, 0, tzinfo=timezone.utc)
ACTOR = "tesoro"

JobFunction = Callable[[SparkSession, str], DataFrame]


def job(fn: JobFunction) -> JobFunction:
    """Mark a job entry point: it runs with the session settings the jobs expect (UTC clock)."""

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        apply_settings(spark)
        return fn(spark, data_dir)

    return run


# -- helpers ----------------------------------------------------------------
def _ledgers(spark: SparkSession, data_dir: str, names=LEDGERS) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def _rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rate_table(spark, table_path(data_dir, "inflation_rates"))


def _warehouse(spark: SparkSession, purpose: str, data_dir: str) -> tuple[Warehouse, LoadControl]:
    apply_settings(spark)
    warehouse = Warehouse(spark, fresh_work_dir(spark, purpose))
    control = LoadControl(warehouse, read_table(spark, data_dir, "load_control"))
    return warehouse, control


def _conformed_expenditure(spark: SparkSession, data_dir: str, name: str = "expenditure_ledger") -> DataFrame:
    return conform_expenditure_op(stage_expenditure_op(read_table(spark, data_dir, name)), RUN_TS)


def _staged_revenue(spark: SparkSession, data_dir: str, name: str = "revenue_ledger", keep=()) -> DataFrame:
    return stage_revenue_op(read_table(spark, data_dir, name), keep=keep)


def _run_times(staged_with_runs: DataFrame) -> dict[int, datetime]:
    return dict(load_runs(staged_with_runs))


# -- cleaning ----------------------------------------------------------------
@job
def clean_revenue_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six text columns of raw regular revenue, trimmed, empty as NULL."""
    raw = read_table(spark, data_dir, "revenue_ledger").select(*REVENUE_TEXT_COLUMNS)
    return clean_text_columns(raw, REVENUE_TEXT_COLUMNS)


def _parse_amounts(spark: SparkSession, data_dir: str, scale: int) -> DataFrame:
    raw = read_table(spark, data_dir, "revenue_ledger")
    return raw.select(*[parse_amount(c, scale).alias(c) for c in REVENUE_AMOUNT_COLUMNS])


@job
def parse_revenue_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six text amounts of raw regular revenue as whole pesos."""
    return _parse_amounts(spark, data_dir, 0)


@job
def parse_revenue_amounts_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six text amounts of raw regular revenue keeping cents."""
    return _parse_amounts(spark, data_dir, 2)


@job
def parse_revenue_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw revenue report dates with their DEFAULT and AUTO parses."""
    raw = read_table(spark, data_dir, "revenue_ledger")
    return raw.select(
        F.col("fecha").alias("fecha_raw"),
        parse_date("fecha", DEFAULT_FORMATS).alias("fecha_default"),
        parse_date("fecha", AUTO_FORMATS).alias("fecha_auto"),
    )


@job
def fold_revenue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue section and concept, trimmed, with their folded forms."""
    raw = read_table(spark, data_dir, "revenue_ledger").select("seccion", "concepto")
    return fold_label_columns(clean_text_columns(raw, ["seccion", "concepto"]), ["seccion", "concepto"])


# -- staging and conforming --------------------------------------------------
@job
def stage_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_balance_op(read_table(spark, data_dir, "balance_ledger"))


@job
def stage_expenditure(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_expenditure_op(read_table(spark, data_dir, "expenditure_ledger"))


@job
def stage_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged_revenue(spark, data_dir)


@job
def conform_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed regular balance, written as the intermediate table."""
    warehouse, _ = _warehouse(spark, "conform-balance", data_dir)
    staged = stage_balance_op(read_table(spark, data_dir, "balance_ledger"))
    return warehouse.replace(conform_balance_op(staged, RUN_TS), "int_budget_balance")


@job
def conform_expenditure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed regular expenditure, written as the intermediate table."""
    warehouse, _ = _warehouse(spark, "conform-expenditure", data_dir)
    return warehouse.replace(_conformed_expenditure(spark, data_dir), "int_expenditure_detail")


# -- slices and spending aggregates -----------------------------------------
@job
def non_earmarked_spending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-earmarked slice of conformed regular expenditure, published in full."""
    warehouse, _ = _warehouse(spark, "non-earmarked", data_dir)
    conformed = _conformed_expenditure(spark, data_dir)
    return warehouse.replace(non_earmarked_spending(conformed, RUN_TS), "mart_spending_non_earmarked")


@job
def earmarked_spending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earmarked slice of conformed regular expenditure, published in full."""
    warehouse, _ = _warehouse(spark, "earmarked", data_dir)
    conformed = _conformed_expenditure(spark, data_dir)
    return warehouse.replace(earmarked_spending(conformed, RUN_TS), "mart_spending_earmarked")


def _non_earmarked(spark: SparkSession, data_dir: str, name: str = "expenditure_ledger") -> DataFrame:
    return non_earmarked_spending(_conformed_expenditure(spark, data_dir, name), RUN_TS)


@job
def annual_spending_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_total_with_coverage(_non_earmarked(spark, data_dir))


@job
def prior_year_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_prior_period(annual_total_with_coverage(_non_earmarked(spark, data_dir)))


@job
def compound_inflation_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    annual = annual_total_with_coverage(_non_earmarked(spark, data_dir))
    return compound_rate_window(annual, _rates(spark, data_dir)).select(
        "year", "cum_infl_factor", "infl_years_in_window"
    )


@job
def unclassified_spending_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unclassified_spending(_conformed_expenditure(spark, data_dir))


@job
def spending_execution_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.spending_execution_by_section(_conformed_expenditure(spark, data_dir))


@job
def earmarked_share_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.earmarked_share_by_quarter(_conformed_expenditure(spark, data_dir))


@job
def expenditure_edition_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.expenditure_edition_reconciliation(
        _conformed_expenditure(spark, data_dir), _conformed_expenditure(spark, data_dir, "expenditure_ledger_cp")
    )


@job
def real_spending_growth_cp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real growth of non-earmarked spending over the CP expenditure edition."""
    return real_spending_growth(_non_earmarked(spark, data_dir, "expenditure_ledger_cp"), _rates(spark, data_dir), RUN_TS)


# -- balance -----------------------------------------------------------------
@job
def quarterly_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    conformed = conform_balance_op(stage_balance_op(read_table(spark, data_dir, "balance_ledger")), RUN_TS)
    return quarterly_balance(conformed, RUN_TS, ACTOR)


@job
def quarterly_balance_cp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    conformed = conform_balance_op(stage_balance_op(read_table(spark, data_dir, "balance_ledger_cp")), RUN_TS)
    return quarterly_balance_cp(conformed, RUN_TS, ACTOR)


@job
def build_budget_balance_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, control = _warehouse(spark, "budget-balance", data_dir)
    raw = read_table(spark, data_dir, "balance_ledger")
    return models.build_budget_balance_indicator(raw, warehouse, control, RUN_TS, ACTOR)


@job
def build_budget_balance_indicator_cp(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, control = _warehouse(spark, "budget-balance-cp", data_dir)
    raw = read_table(spark, data_dir, "balance_ledger_cp")
    return models.build_budget_balance_indicator(raw, warehouse, control, RUN_TS, ACTOR, cp=True)


@job
def balance_quarter_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.balance_quarter_date_mismatch(_ledgers(spark, data_dir, ("balance_ledger", "balance_ledger_cp")))


@job
def balance_subtotal_double_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.balance_subtotal_double_count(_ledgers(spark, data_dir, ("balance_ledger", "balance_ledger_cp")))


# -- expenditure builds -------------------------------------------------------
@job
def build_spending_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, control = _warehouse(spark, "spending-marts", data_dir)
    non_earmarked, _ = models.build_spending_marts(
        read_table(spark, data_dir, "expenditure_ledger"), warehouse, control, RUN_TS
    )
    return non_earmarked


@job
def build_expenditure_cp_table(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, control = _warehouse(spark, "expenditure-cp", data_dir)
    raw = read_table(spark, data_dir, "expenditure_ledger_cp")
    return models.build_expenditure_table(raw, warehouse, control, RUN_TS, cp=True)


@job
def build_real_spending_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship build: rates, conformed expenditure, slices, growth, tests, audit."""
    warehouse, control = _warehouse(spark, "real-growth", data_dir)
    rates = models.read_rates_validated(spark, _rates(spark, data_dir))
    non_earmarked, _ = models.build_spending_marts(
        read_table(spark, data_dir, "expenditure_ledger"), warehouse, control, RUN_TS
    )
    return models.build_real_spending_growth(non_earmarked, rates, warehouse, control, RUN_TS)


# -- revenue builds ------------------------------------------------------------
@job
def build_own_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, control = _warehouse(spark, "revenue-share", data_dir)
    loaded = models.build_revenue_table(read_table(spark, data_dir, "revenue_ledger"), warehouse, control, RUN_TS)
    return models.publish_own_revenue_share(loaded, warehouse, control, RUN_TS)


@job
def build_own_revenue_share_cp_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, control = _warehouse(spark, "revenue-share-cp-annual", data_dir)
    loaded = models.build_revenue_table(
        read_table(spark, data_dir, "revenue_ledger_cp"), warehouse, control, RUN_TS, cp=True
    )
    annual, _ = models.publish_own_revenue_share_cp(loaded, warehouse, control, RUN_TS)
    return annual


@job
def build_own_revenue_share_cp_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, control = _warehouse(spark, "revenue-share-cp-quarterly", data_dir)
    loaded = models.build_revenue_table(
        read_table(spark, data_dir, "revenue_ledger_cp"), warehouse, control, RUN_TS, cp=True
    )
    _, quarterly = models.publish_own_revenue_share_cp(loaded, warehouse, control, RUN_TS)
    return quarterly


@job
def full_refresh_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the regular revenue intermediate table from every raw row."""
    warehouse, control = _warehouse(spark, "revenue-full-refresh", data_dir)
    return models.build_revenue_table(read_table(spark, data_dir, "revenue_ledger"), warehouse, control, RUN_TS)


@job
def load_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the regular revenue loads run by run; the final intermediate table."""
    warehouse, control = _warehouse(spark, "revenue-incremental", data_dir)
    return replay_revenue_loads(read_table(spark, data_dir, "revenue_ledger"), warehouse, control)


@job
def load_revenue_cp_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the CP revenue loads run by run; the final intermediate CP table."""
    warehouse, control = _warehouse(spark, "revenue-cp-incremental", data_dir)
    return replay_revenue_loads(
        read_table(spark, data_dir, "revenue_ledger_cp"), warehouse, control, model="int_revenue_detail_cp"
    )


class LoadStopped(RuntimeError):
    """Raised to stop a load part-way."""


@job
def resume_revenue_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the replay after writing the middle load's table, then restart it.

    The stopped load's table version is written but not recorded, so the
    restart repeats that load from the previous version and continues.
    """
    warehouse, control = _warehouse(spark, "revenue-resume", data_dir)
    raw = read_table(spark, data_dir, "revenue_ledger")
    runs = sorted(_run_times(stage_revenue_op(raw, keep=("_load_run", "_extracted_at"))))
    stop_run = runs[len(runs) // 2]

    def stop(run: int, phase: str) -> None:
        if run == stop_run and phase == "written":
            raise LoadStopped(f"load {run} stopped after its table write")

    try:
        replay_revenue_loads(raw, warehouse, control, hook=stop)
    except LoadStopped:
        pass
    return replay_revenue_loads(raw, warehouse, control)


@job
def load_revenue_after_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load runs 1 to 7, repair the target by a full refresh a day later, and go on with the later runs.

    The refresh brings back rows that the date watermark had skipped; the loads
    after it keep them. A last load without a new run changes nothing.
    """
    warehouse, control = _warehouse(spark, "revenue-after-refresh", data_dir)
    raw = read_table(spark, data_dir, "revenue_ledger")
    early = raw.where("_load_run <= 7")
    replay_revenue_loads(early, warehouse, control)
    refreshed_at = early.where("_load_run = 7").agg(F.max("_extracted_at")).first()[0] + timedelta(days=1)
    refresh_revenue(early, warehouse, control, refreshed_at)
    replay_revenue_loads(raw, warehouse, control)
    return replay_revenue_loads(raw, warehouse, control)


@job
def build_revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of each revenue entry, with the load runs between which it was valid."""
    warehouse, _ = _warehouse(spark, "revenue-history", data_dir)
    staged = stage_revenue_op(read_table(spark, data_dir, "revenue_ledger"), keep=("_loader_id", "_load_run"))
    return warehouse.replace(entry_versions(staged), "revenue_history")


@job
def models_due_for_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models whose raw ledger received rows after their last finished load."""
    ledgers = {name: read_table(spark, data_dir, name) for name in LEDGERS}
    return analysis.models_due_for_reload(read_table(spark, data_dir, "load_control"), ledgers, AUDITED_MODELS)


@job
def refresh_own_revenue_share_after_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue-share mart rebuilt over the target left by the run-by-run loads."""
    warehouse, control = _warehouse(spark, "revenue-share-after-loads", data_dir)
    target = replay_revenue_loads(read_table(spark, data_dir, "revenue_ledger"), warehouse, control)
    return models.publish_own_revenue_share(target, warehouse, control, RUN_TS)


@job
def revenue_rows_after_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of later runs dated after the latest date loaded by the first run."""
    staged = _staged_revenue(spark, data_dir, keep=("_load_run",))
    first = staged.agg(F.min("_load_run")).collect()[0][0]
    target = staged.filter(F.col("_load_run") == first).drop("_load_run")
    source = staged.filter(F.col("_load_run") > first).drop("_load_run")
    return rows_after_watermark(source, target)


@job
def upsert_revenue_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the second run's rows into a target holding the first run's rows."""
    staged = _staged_revenue(spark, data_dir, keep=("_load_run", "_extracted_at"))
    times = _run_times(staged)
    first, second = sorted(times)[:2]
    target = stamp_audit(staged.filter(F.col("_load_run") == first).drop("_load_run", "_extracted_at"), times[first])
    batch = stamp_audit(staged.filter(F.col("_load_run") == second).drop("_load_run", "_extracted_at"), times[second])
    return upsert_by_key(target, batch, ["surrogate_key"], preserve=["create_dttm"])


@job
def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.revenue_restatements(_staged_revenue(spark, data_dir, keep=("_load_run",)))


@job
def revenue_watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = _staged_revenue(spark, data_dir, keep=("_load_run", "_loader_id", "_extracted_at"))
    return analysis.revenue_watermark_losses(staged)


@job
def revenue_quarter_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.revenue_quarter_label_conflicts(_staged_revenue(spark, data_dir))


@job
def revenue_edition_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from tesoro.operators.indicators import own_revenue_share, own_revenue_share_annual_cp

    regular = own_revenue_share(_staged_revenue(spark, data_dir), RUN_TS)
    cp = own_revenue_share_annual_cp(_staged_revenue(spark, data_dir, "revenue_ledger_cp"), RUN_TS)
    return analysis.revenue_edition_reconciliation(regular, cp)


# -- quality ---------------------------------------------------------------------
@job
def validate_raw_ledger_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_op(spark, _ledgers(spark, data_dir))


@job
def duplicate_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_surrogate_keys(_ledgers(spark, data_dir))


@job
def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_records(_ledgers(spark, data_dir))


@job
def revenue_amount_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable revenue amounts, written to a quarantine table."""
    warehouse, _ = _warehouse(spark, "amount-quarantine", data_dir)
    found = quality.revenue_amount_quarantine(_ledgers(spark, data_dir, ("revenue_ledger", "revenue_ledger_cp")))
    return warehouse.replace(found, "quarantine_revenue_amounts")


@job
def revenue_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable revenue dates, written to a quarantine table."""
    warehouse, _ = _warehouse(spark, "date-quarantine", data_dir)
    found = quality.revenue_date_quarantine(_ledgers(spark, data_dir, ("revenue_ledger", "revenue_ledger_cp")))
    return warehouse.replace(found, "quarantine_revenue_dates")


@job
def expenditure_unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.expenditure_unparsed_dates(
        _ledgers(spark, data_dir, ("expenditure_ledger", "expenditure_ledger_cp"))
    )


@job
def quarter_label_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarter_label_anomalies(_ledgers(spark, data_dir))


@job
def approx_distinct_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_surrogate_keys(_ledgers(spark, data_dir))


# -- data tests ------------------------------------------------------------------
@job
def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spending slices, test them, and publish the growth mart if they pass; the fourteen results."""
    warehouse, control = _warehouse(spark, "data-tests", data_dir)
    slices = models.build_spending_marts(read_table(spark, data_dir, "expenditure_ledger"), warehouse, control, RUN_TS)
    return models.build_tested_growth(*slices, _rates(spark, data_dir), warehouse, control, RUN_TS)


@job
def spending_required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice rows missing date, section, amended amount or surrogate key."""
    required = ("fecha", "seccion", "modificado", "surrogate_key")
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda name: name.isNotNull())
    return (
        _conformed_expenditure(spark, data_dir)
        .withColumn("slice", section_group())
        .filter(F.col("slice") != F.lit("none"))
        .select("slice", F.explode(missing).alias("column_name"), "surrogate_key", "codigo")
    )


@job
def inflation_year_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_unique(_rates(spark, data_dir), "year")


@job
def spending_section_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_accepted_values(_conformed_expenditure(spark, data_dir), "seccion", ["I", "II"])


@job
def growth_years_without_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    rates = _rates(spark, data_dir)
    growth = real_spending_growth(_non_earmarked(spark, data_dir), rates, RUN_TS)
    return checks.check_relationship(growth, "year", rates, "year").select("year")


@job
def load_inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate table read with its fixed schema, after the three seed tests."""
    return models.read_rates_validated(spark, _rates(spark, data_dir))


# -- load control ------------------------------------------------------------------
@job
def record_model_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load control after recording one run of every audited model (start = now - 1h)."""
    warehouse, control = _warehouse(spark, "record-loads", data_dir)
    start = RUN_TS - timedelta(hours=1)
    return control.record([(model, start) for model in AUDITED_MODELS], RUN_TS)


@job
def last_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest recorded load window of every audited model, as text."""
    control = read_table(spark, data_dir, "load_control")
    models_df = runs_frame(spark, [(m, None) for m in AUDITED_MODELS]).select("model_name")
    return last_load_windows_op(control, models_df, RUN_TS)


# -- pipeline and catalog ------------------------------------------------------
@job
def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full run producing all twenty relations; returns one row per relation."""
    warehouse, control = _warehouse(spark, "all-models", data_dir)
    return build_all(spark, data_dir, warehouse, control, RUN_TS, ACTOR)


@job
def publish_model_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the spending marts and growth table with descriptions; list them as the catalog has them."""
    warehouse, control = _warehouse(spark, "descriptions", data_dir)
    rates = models.read_rates_validated(spark, _rates(spark, data_dir))
    non_earmarked, _ = models.build_spending_marts(
        read_table(spark, data_dir, "expenditure_ledger"), warehouse, control, RUN_TS
    )
    models.build_real_spending_growth(non_earmarked, rates, warehouse, control, RUN_TS)
    tables = ["mart_spending_non_earmarked", "mart_spending_earmarked", "mart_real_spending_growth"]
    return publish_to_catalog(warehouse, tables).select("table_name", "table_description", "column_name", "description")


def _other_session(spark: SparkSession) -> SparkSession:
    """A session of its own that shares the catalog."""
    other = spark.newSession()
    apply_settings(other)
    return other


def _written(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write another session's result and read it in ``spark``."""
    path = fresh_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


@job
def publish_cleaning_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaning rules as SQL functions; what another session gets from them for each revenue text."""
    catalog.publish_functions(spark)
    other = _other_session(spark)
    texts = catalog.cleaned_texts(other, _ledgers(other, data_dir, ("revenue_ledger", "revenue_ledger_cp")))
    return _written(texts, spark, "cleaned-texts")


@job
def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged ledgers as lasting views; what another session reads from them."""
    catalog.publish_staging_views(spark, {name: table_path(data_dir, name) for name in LEDGERS})
    return _written(catalog.describe_views(_other_session(spark)), spark, "staged-views")


@job
def publish_marts_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight marts from every raw row and publish them in the catalog database ``marts``."""
    warehouse, control = _warehouse(spark, "marts", data_dir)
    raw = _ledgers(spark, data_dir)
    for edition in ("", "_cp"):
        models.build_budget_balance_indicator(raw[f"balance_ledger{edition}"], warehouse, control, RUN_TS, ACTOR, cp=bool(edition))
    non_earmarked, _ = models.build_spending_marts(raw["expenditure_ledger"], warehouse, control, RUN_TS)
    models.build_real_spending_growth(non_earmarked, _rates(spark, data_dir), warehouse, control, RUN_TS, enforce_tests=False)
    revenue = models.build_revenue_table(raw["revenue_ledger"], warehouse, control, RUN_TS)
    models.publish_own_revenue_share(revenue, warehouse, control, RUN_TS)
    revenue_cp = models.build_revenue_table(raw["revenue_ledger_cp"], warehouse, control, RUN_TS, cp=True)
    models.publish_own_revenue_share_cp(revenue_cp, warehouse, control, RUN_TS)
    return publish_to_catalog(warehouse, MART_MODELS).drop("table_description")


# -- reports over several ledgers or loads ------------------------------------------------
@job
def build_annual_fiscal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, spending and balance per year, nominal and in constant prices."""
    warehouse, _ = _warehouse(spark, "annual-report", data_dir)
    report = reports.annual_fiscal_report(
        _staged_revenue(spark, data_dir),
        _conformed_expenditure(spark, data_dir),
        stage_balance_op(read_table(spark, data_dir, "balance_ledger")),
        _rates(spark, data_dir),
    )
    return warehouse.replace(report, "annual_fiscal_report").orderBy("year")


@job
def reconcile_balance_with_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published balance lines beside the sums of the detailed ledgers."""
    balance = stage_balance_op(read_table(spark, data_dir, "balance_ledger"))
    return reports.balance_against_ledgers(balance, _staged_revenue(spark, data_dir), _conformed_expenditure(spark, data_dir))


@job
def own_revenue_share_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each year's own-source revenue share changed from load run to load run."""
    return reports.own_revenue_share_revisions(_staged_revenue(spark, data_dir, keep=("_loader_id", "_load_run")))


# -- what stands behind published figures ---------------------------------------------------
@job
def real_spending_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each budget code added to the real growth of non-earmarked spending."""
    return figures.spending_growth_drivers(non_earmarked_spending(_conformed_expenditure(spark, data_dir), RUN_TS), _rates(spark, data_dir))


@job
def overstated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """What copies and replaced versions add to each year's revenue, spending and balance."""
    spending = stage_expenditure_op(read_table(spark, data_dir, "expenditure_ledger"), keep=("_loader_id",))
    return figures.overstated_totals(
        _staged_revenue(spark, data_dir, keep=("_loader_id", "_load_run")),
        conform_expenditure_op(spending, RUN_TS),
        stage_balance_op(read_table(spark, data_dir, "balance_ledger"), keep=("_loader_id",)),
    )


@job
def revenue_missed_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue that the own-revenue indicators miss because of how a label is spelled."""
    return figures.revenue_missed_by_spelling({name: _staged_revenue(spark, data_dir, name) for name in figures.LABEL_RULES})


@job
def published_figure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published totals that the newest load run added or changed."""
    names = ("balance_ledger", "balance_ledger_cp", "expenditure_ledger", "revenue_ledger", "revenue_ledger_cp")
    return figures.published_figure_changes(_ledgers(spark, data_dir, names))


@job
def revenue_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows staged, kept, updated and inserted by each revenue load."""
    warehouse, control = _warehouse(spark, "revenue-audit", data_dir)
    return audit_revenue_loads(read_table(spark, data_dir, "revenue_ledger"), warehouse, control)


# -- streams ------------------------------------------------------------------------------
@job
def stream_revenue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, control = _warehouse(spark, "stream-revenue", data_dir)
    return ingest.stream_revenue_ingest(
        spark, table_path(data_dir, "revenue_ledger"), warehouse, control, f"{warehouse.root}/_checkpoint"
    )


@job
def stream_revenue_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the revenue stream twice, restart it each time, and compare it with an uninterrupted one.

    It stops once between two micro-batches, before run 8, and once within a
    micro-batch: run 10 is in the target, but the checkpoint doesn't say so yet.
    """
    path = table_path(data_dir, "revenue_ledger")

    def ingest_into(place: tuple[Warehouse, LoadControl], hook=None) -> DataFrame:
        return ingest.stream_revenue_ingest(spark, path, *place, f"{place[0].root}/_checkpoint", hook=hook)

    def stop_at(*stop: int | str) -> Callable[[int, str], None]:
        def hook(*at: int | str) -> None:
            if at == stop:
                raise LoadStopped(f"stream stopped at run {stop[0]}")

        return hook

    stopped = _warehouse(spark, "stream-restarted", data_dir)
    for stop in ((8, "start"), (10, "recorded")):
        try:
            ingest_into(stopped, stop_at(*stop))
        except StreamingQueryException as error:
            if LoadStopped.__name__ not in str(error):
                raise
    result = ingest_into(stopped)
    whole = ingest_into(_warehouse(spark, "stream-whole", data_dir))
    if not (result.exceptAll(whole).isEmpty() and whole.exceptAll(result).isEmpty()):
        raise AssertionError("the restarted stream left another table than the uninterrupted one")
    return result


@job
def stream_quarterly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, _ = _warehouse(spark, "stream-balance", data_dir)
    return ingest.stream_quarterly_balance(
        spark, table_path(data_dir, "balance_ledger"), warehouse, f"{warehouse.root}/_checkpoint"
    )


@job
def stream_spending_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse, _ = _warehouse(spark, "stream-spending", data_dir)
    return ingest.stream_spending_slices(
        spark, table_path(data_dir, "expenditure_ledger"), warehouse, f"{warehouse.root}/_checkpoint"
    )


