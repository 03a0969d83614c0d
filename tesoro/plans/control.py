"""The load-control table kept in a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tesoro.operators.audit import record_loads, runs_frame
from tesoro.schemas import LOAD_CONTROL_SCHEMA
from tesoro.sources.tables import Warehouse

CONTROL_TABLE = "load_control"


class LoadControl:
    """Versioned load-control table: one row per model with its latest run."""

    def __init__(self, warehouse: Warehouse, seed: DataFrame | None = None):
        self.warehouse = warehouse
        self.spark: SparkSession = warehouse.spark
        if not warehouse.exists(CONTROL_TABLE):
            initial = (
                seed.select(*LOAD_CONTROL_SCHEMA.fieldNames())
                if seed is not None
                else self.spark.createDataFrame([], LOAD_CONTROL_SCHEMA)
            )
            warehouse.replace(initial, CONTROL_TABLE)

    def current(self) -> DataFrame:
        return self.warehouse.current(CONTROL_TABLE)

    def record(self, runs: Sequence[tuple[str, datetime]], now: datetime) -> DataFrame:
        """Upsert one row per run (the latest start per model) and write the next version."""
        latest: dict[str, datetime] = {}
        for model, start in runs:
            if model not in latest or (start is not None and (latest[model] is None or start > latest[model])):
                latest[model] = start
        updated = record_loads(self.current(), runs_frame(self.spark, list(latest.items())), now)
        return self.warehouse.replace(updated.coalesce(1), CONTROL_TABLE)

    def start_time(self, model: str) -> datetime | None:
        rows = self.current().filter(f"model_name = '{model}'").select("start_time").collect()
        return rows[0].start_time if rows else None
