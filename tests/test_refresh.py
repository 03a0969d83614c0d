"""Refreshing the models whose ledger received rows."""

import datetime as dt

from pyspark.sql import functions as F

from tesoro.operators.analysis import ledger_of
from tesoro.plans.control import LoadControl
from tesoro.plans.refresh import refresh_due_models, table_totals
from tesoro.schemas import AUDITED_MODELS, LEDGERS
from tesoro.session import fresh_work_dir
from tesoro.sources.tables import Warehouse

NOW = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def test_only_models_with_new_rows_are_refreshed(spark, small_dir):
    rates = spark.read.parquet(f"{small_dir}/inflation_rates.parquet")
    landed = lambda run: {name: spark.read.parquet(f"{small_dir}/{name}.parquet").where(F.col("_load_run") <= run) for name in LEDGERS}

    def place():
        warehouse = Warehouse(spark, fresh_work_dir(spark, "test-refresh"))
        return warehouse, LoadControl(warehouse)

    stepwise, at_once = place(), place()
    refresh = lambda raw, where: refresh_due_models(raw, rates, *where, NOW, "tester")
    versions = lambda: {name: stepwise[0].versions(name) for name in AUDITED_MODELS}

    assert sorted(refresh(landed(1), stepwise)) == sorted(AUDITED_MODELS)
    first = versions()
    late = ("revenue_ledger", "balance_ledger_cp")
    due = {name for name in AUDITED_MODELS if ledger_of(name) in late}
    assert set(refresh(landed(1) | {name: landed(2)[name] for name in late}, stepwise)) == due
    assert {name for name in AUDITED_MODELS if versions()[name] != first[name]} == due
    assert set(refresh(landed(2), stepwise)) == set(AUDITED_MODELS) - due
    assert refresh(landed(2), stepwise) == []

    refresh(landed(2), at_once)
    totals = lambda warehouse: sorted(map(tuple, table_totals(warehouse, AUDITED_MODELS).collect()))
    assert totals(stepwise[0]) == totals(at_once[0])
    assert {r.model_name for r in stepwise[1].current().collect()} == set(AUDITED_MODELS)
