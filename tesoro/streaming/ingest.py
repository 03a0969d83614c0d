"""Streaming ingest of raw ledgers."""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.operators.slices import section_group
from tesoro.operators.staging import conform_expenditure, stage_expenditure
from tesoro.plans.control import LoadControl
from tesoro.plans.replay import PhaseHook, apply_revenue_load, rows_of_run, runs_to_load, stage_runs
from tesoro.schemas import BALANCE_COLUMNS, EXPENDITURE_COLUMNS
from tesoro.sources.tables import Warehouse


def read_ledger_stream(spark: SparkSession, path: str) -> DataFrame:
    """A file stream over a raw ledger: a folder the loader lands runs in, or one Parquet file.

    A file stream needs a folder, so a single file is read as its folder
    filtered to that file name.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _run_to_completion(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def announce_runs(warehouse: Warehouse, model: str, runs: Sequence[tuple[int, datetime, int]]) -> str:
    """Write a small file for each landed run that has none yet; returns their folder.

    Files appear in ascending order of their runs and with ascending times, which is
    the order in which a file stream reads them.
    """
    folder, last = f"{warehouse.table_dir(model)}/_landed_runs", 0
    for run, run_time, n_rows in runs:
        path = f"{folder}/run_{run:012d}.json"
        if warehouse.read_text(path) is not None:
            continue
        text = json.dumps({"run": run, "run_time": run_time.isoformat(), "n_rows": n_rows})
        while (written := warehouse.write_text(path, text)) <= last:
            time.sleep(0.001)
        last = written
    return folder


def stream_revenue_ingest(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse,
    control: LoadControl,
    checkpoint: str,
    model: str = "int_revenue_detail",
    hook: PhaseHook | None = None,
) -> DataFrame:
    """Ingest revenue as a stream of load runs, upserting each run into the target.

    A run may be any number of files, so the stream follows the runs' announcements,
    one in each micro-batch and in ascending order. Each run is applied exactly as one
    incremental load (watermark, upsert by key, load time ``T_k``) and recorded. If the
    stream stops after a run was applied but before its checkpoint says so, the restarted
    stream gets the same micro-batch again and leaves that run alone. ``hook`` is called
    at each phase of a load; raising from it stops the stream there.
    """
    raw = spark.read.parquet(path)
    due = runs_to_load(raw, warehouse, model)
    staged = stage_runs(raw, warehouse, model, after=due[0][0] - 1) if due else None
    folder = announce_runs(warehouse, model, due)
    announced = spark.readStream.schema("run long, run_time string, n_rows long").option("maxFilesPerTrigger", 1).json(folder)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        loads = warehouse.loads(model)
        for run, run_time, n_rows in batch.orderBy("run").collect():
            if not loads or run > loads[-1]["run"]:
                apply_revenue_load(warehouse, control, model, rows_of_run(staged, run), run, datetime.fromisoformat(run_time), {run: n_rows}, hook)

    if due or warehouse.loads(model):
        _run_to_completion(announced.writeStream.foreachBatch(apply), checkpoint)
    if not warehouse.loads(model):
        raise ValueError("no load run was ingested")
    return warehouse.current(model)


def stream_quarterly_balance(
    spark: SparkSession, path: str, warehouse: Warehouse, checkpoint: str, name: str = "stream_budget_balance"
) -> DataFrame:
    """Keep the quarterly balance current as balance rows stream in.

    A streaming aggregation without a watermark: state holds one row per
    quarter label, so rows arriving late still update their quarter and
    nothing is dropped. Each micro-batch writes the complete result as a new
    table version named by the batch id; the state lives in the checkpoint,
    so a restart continues without counting a row twice.
    """
    stream = read_ledger_stream(spark, path).select(*BALANCE_COLUMNS)
    totals = stream.groupBy("year_quarter").agg(
        F.sum("amount").cast("decimal(30,2)").alias("total_balance_presupuestario"),
        F.max("full_date").alias("latest_date"),
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        warehouse.write_version(batch, name, epoch_id + 1)

    _run_to_completion(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return warehouse.current(name)


SLICE_TABLES = {"non_earmarked": "stream_spending_non_earmarked", "earmarked": "stream_spending_earmarked"}


def stream_spending_slices(spark: SparkSession, path: str, warehouse: Warehouse, checkpoint: str) -> DataFrame:
    """Route streamed expenditure rows into the two spending slices.

    Rows are conformed (strict date forms) and routed by exact section:
    'I' to the non-earmarked slice, other non-NULL sections to the earmarked
    slice, NULL to neither. Each slice gets its own appended table; a
    micro-batch is written as a folder named by its batch id, so a replayed
    batch replaces its own output instead of adding rows twice.
    """
    raw = read_ledger_stream(spark, path)
    routed = (
        conform_expenditure(stage_expenditure(raw), datetime(2000, 1, 1))
        .drop("create_dttm")
        .withColumn("slice", section_group())
        .filter(F.col("slice") != F.lit("none"))
    )

    def route(batch: DataFrame, epoch_id: int) -> None:
        for slice_name, table in SLICE_TABLES.items():
            warehouse.write_epoch(
                batch.filter(F.col("slice") == F.lit(slice_name)).select("slice", *EXPENDITURE_COLUMNS),
                table,
                epoch_id,
            )

    _run_to_completion(routed.writeStream.foreachBatch(route), checkpoint)
    parts = [warehouse.read_appended(t) for t in SLICE_TABLES.values()]
    parts = [p for p in parts if p is not None]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
