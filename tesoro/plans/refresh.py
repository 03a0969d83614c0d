"""Refreshing only what is due: the models whose raw ledger received rows."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.operators.analysis import ledger_of
from tesoro.plans import models
from tesoro.plans.control import LoadControl
from tesoro.plans.replay import replay_revenue_loads
from tesoro.schemas import AUDITED_MODELS
from tesoro.sources.tables import Warehouse

#: The amount that stands for a table when two of its states are compared; each table has one of them.
CONTROL_AMOUNTS = ("amount", "modificado", "total_balance_presupuestario", "gne_x", "ild_recaudado")


def _build_chain(ledger: str, raw: DataFrame, rates: DataFrame, warehouse: Warehouse, control: LoadControl, run_ts: datetime, actor: str) -> None:
    """Write all models of one ledger, intermediate tables before the marts that read them."""
    cp = ledger.endswith("_cp")
    if ledger.startswith("balance"):
        models.build_budget_balance_indicator(raw, warehouse, control, run_ts, actor, cp)
    elif ledger.startswith("revenue"):
        loaded = replay_revenue_loads(raw, warehouse, control, "int_revenue_detail_cp" if cp else "int_revenue_detail")
        (models.publish_own_revenue_share_cp if cp else models.publish_own_revenue_share)(loaded, warehouse, control, run_ts)
    elif cp:
        models.build_expenditure_table(raw, warehouse, control, run_ts, cp)
    else:
        non_earmarked, _ = models.build_spending_marts(raw, warehouse, control, run_ts)
        models.build_real_spending_growth(non_earmarked, rates, warehouse, control, run_ts, enforce_tests=False)


def refresh_due_models(
    raw: Mapping[str, DataFrame], rates: DataFrame, warehouse: Warehouse, control: LoadControl, run_ts: datetime, actor: str
) -> list[str]:
    """Refresh the models whose ledger received rows since the last refresh; returns their names.

    Revenue tables take in the new load runs, all others are rebuilt. Ledgers only
    grow, so the number of rows tells whether any came. It is stored after each
    ledger's models are written; a refresh that stops half-way goes on there.
    """
    path = f"{warehouse.root}/_refreshed.json"
    seen, refreshed = json.loads(warehouse.read_text(path) or "{}"), []
    for ledger, rows in raw.items():
        size = rows.count()
        if size != seen.get(ledger, 0):
            _build_chain(ledger, rows, rates, warehouse, control, run_ts, actor)
            refreshed += [model for model in AUDITED_MODELS if ledger_of(model) == ledger]
            seen[ledger] = size
            warehouse.write_text(path, json.dumps(seen))
    return refreshed


def table_totals(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Rows and control total of each table: ``model_name``, ``n_rows`` and ``control_total``."""
    parts = []
    for name in names:
        table = warehouse.current(name)
        amount = next(c for c in CONTROL_AMOUNTS if c in table.columns)
        parts.append(table.agg(F.lit(name).alias("model_name"), F.count("*").alias("n_rows"), F.sum(amount).cast("decimal(38,2)").alias("control_total")))
    return reduce(DataFrame.union, parts)
