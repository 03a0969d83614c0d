"""Run-by-run incremental loading of revenue, with resume after a stop.

Load k applies the rows of load run k at ``T_k``, the run's latest
``_extracted_at``: the first load inserts every row, each later one keeps the
rows after the date watermark and upserts them by surrogate key. A load writes
only the rows it accepts, then records itself in the load-control table (start time
``T_k``), and only then becomes part of the table. A load that stops before that
leaves the table as it was; a restart repeats it, so no load is applied twice
and none is lost. Loads go on from a full refresh in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.operators.incremental import WATERMARK_FLOOR, UpsertConflict, accepted_rows, first_rows, load_counts
from tesoro.operators.staging import stage_revenue
from tesoro.plans.control import LoadControl
from tesoro.schemas import LOADER_COLUMNS
from tesoro.sources.tables import Warehouse

# Called as hook(load_run, phase) with phase 'start', 'written' or 'recorded';
# raising from it stops the load at that point.
PhaseHook = Callable[[int, str], None]


class LateRows(ValueError):
    """A load run brought more rows after it was loaded."""


def load_runs(rows: DataFrame) -> list[tuple[int, datetime]]:
    """The load runs and their load times, ascending: one small row per run."""
    return [(run, run_time) for run, run_time, _ in _landed(rows)]


def _landed(raw: DataFrame) -> list[tuple[int, datetime, int]]:
    """Each load run with its load time and number of rows, ascending."""
    found = raw.groupBy("_load_run").agg(F.max("_extracted_at"), F.count("*")).orderBy("_load_run")
    return [(int(run), run_time, n) for run, run_time, n in found.collect()]


def runs_to_load(raw: DataFrame, warehouse: Warehouse, model: str) -> list[tuple[int, datetime, int]]:
    """The load runs that the table doesn't include yet, with their load times and sizes.

    Raises :class:`LateRows` if rows arrived for a run that was already loaded, or
    for an earlier one: no later load would ever take them in.
    """
    landed, loads = _landed(raw), warehouse.loads(model)
    if not loads:
        return landed
    last, sizes = loads[-1]["run"], loads[-1]["run_sizes"]
    late = [f"{run} ({n} rows, {sizes.get(run, 0)} loaded)" for run, _, n in landed if run <= last and n > sizes.get(run, 0)]
    if late:
        raise LateRows(f"{model} was loaded up to run {last}, but rows came later for runs {', '.join(late)}: refresh it in full, or land them as a new run")
    return [landed_run for landed_run in landed if landed_run[0] > last]


def apply_revenue_load(
    warehouse: Warehouse,
    control: LoadControl,
    model: str,
    batch: DataFrame,
    run: int,
    run_time: datetime,
    run_sizes: Mapping[int, int],
    hook: PhaseHook | None = None,
    now: Callable[[], datetime] | None = None,
    full_refresh: bool = False,
) -> None:
    """Apply one load, which brings the table up to ``run``.

    ``full_refresh`` replaces the table by ``batch``, all rows up to ``run``. ``run_sizes``
    has the number of raw rows of each run that this load takes in.
    """
    if hook:
        hook(run, "start")
    loads = warehouse.loads(model)
    version = loads[-1]["version"] + 1 if loads else 1
    full = full_refresh or not loads
    if full:
        rows = first_rows(batch, version, run_time)
    else:
        rows = accepted_rows(warehouse.read_loads(model), batch, warehouse.latest(model, "fecha"), version, run_time)
        run_sizes = loads[-1]["run_sizes"] | dict(run_sizes)
    warehouse.write_version(rows, model, version)
    if hook:
        hook(run, "written")
    control.record([(model, run_time)], now() if now else run_time)
    warehouse.finish_load(model, version, run, full, run_sizes)
    if hook:
        hook(run, "recorded")


def stage_runs(raw: DataFrame, warehouse: Warehouse, model: str, after: int | None = None) -> DataFrame:
    """Staged revenue of the runs after ``after``, written once partitioned by run."""
    new = raw if after is None else raw.where(F.col("_load_run") > after)
    path = f"{warehouse.table_dir(model)}/_staged_runs"
    stage_revenue(new, keep=("_load_run", "_extracted_at")).write.mode("overwrite").partitionBy("_load_run").parquet(path)
    return warehouse.spark.read.parquet(path)


def rows_of_run(staged: DataFrame, run: int) -> DataFrame:
    """The staged rows of one run, without the loader's columns."""
    return staged.filter(F.col("_load_run") == F.lit(run)).drop(*LOADER_COLUMNS)


def replay_revenue_loads(
    raw: DataFrame,
    warehouse: Warehouse,
    control: LoadControl,
    model: str = "int_revenue_detail",
    hook: PhaseHook | None = None,
    now: Callable[[], datetime] | None = None,
) -> DataFrame:
    """Apply every load run of ``raw`` that isn't loaded yet, in order; returns the table.

    The new rows are staged once and written partitioned by load run, so the
    text parsing runs a single time and each load reads only its own run's
    folder (partition pruning).
    """
    due = runs_to_load(raw, warehouse, model)
    if due:
        staged = stage_runs(raw, warehouse, model, after=due[0][0] - 1)
        for run, run_time, n in due:
            apply_revenue_load(warehouse, control, model, rows_of_run(staged, run), run, run_time, {run: n}, hook, now)
    if not warehouse.loads(model):
        raise ValueError("the revenue ledger holds no load run")
    return warehouse.current(model)


def refresh_revenue(
    raw: DataFrame, warehouse: Warehouse, control: LoadControl, run_time: datetime, model: str = "int_revenue_detail"
) -> DataFrame:
    """Replace the table by every row of ``raw``, whatever its date; later loads go on after its last run."""
    sizes = {run: n for run, _, n in _landed(raw)}
    apply_revenue_load(warehouse, control, model, stage_revenue(raw), max(sizes, default=0), run_time, sizes, full_refresh=True)
    return warehouse.current(model)


def compact_revenue(warehouse: Warehouse, model: str = "int_revenue_detail") -> DataFrame:
    """Write the table's present rows as one load, which makes reading cheaper after many loads."""
    last = warehouse.loads(model)[-1]
    version = last["version"] + 1
    rows = warehouse.current(model)
    whole = rows.withColumns({"_load": F.lit(version), "_replaces": F.lit(False), "_brought": F.array(*map(F.lit, rows.columns))})
    warehouse.write_version(whole, model, version)
    warehouse.finish_load(model, version, last["run"], True, last["run_sizes"])
    return warehouse.current(model)


AUDIT_SCHEMA = (
    "_load_run long, watermark date, n_staged long, n_kept long, n_matched long, n_updated long, n_inserted long, n_target long, status string"
)


def audit_revenue_loads(raw: DataFrame, warehouse: Warehouse, control: LoadControl, model: str = "int_revenue_detail") -> DataFrame:
    """Apply every load run of ``raw`` to a new target; returns one row of counts for each load.

    A load in which several rows match one target row is reported as failed and
    changes nothing, and the loads after it do not run.
    """
    staged = stage_runs(raw, warehouse, model)
    rows, n_target = [], 0
    for run, run_time, n_staged in _landed(raw):
        batch = rows_of_run(staged, run)
        watermark = (warehouse.latest(model, "fecha") or WATERMARK_FLOOR) if warehouse.loads(model) else None
        try:
            apply_revenue_load(warehouse, control, model, batch, run, run_time, {run: n_staged})
        except Exception as error:
            if UpsertConflict.__name__ not in str(error):
                raise
            counts = load_counts(batch, warehouse.current(model)).first()
            rows.append((run, watermark, n_staged, counts.n_kept, counts.n_matched, 0, 0, n_target, "failed"))
            break
        version = warehouse.loads(model)[-1]["version"]
        added = warehouse.read_version(model, version)
        n_kept, n_matched = added.agg(F.count("*"), F.count_if("_replaces")).first()
        n_updated = 0
        if n_matched:
            held = warehouse.read_loads(model).where((F.col("_load") < version) & ~F.col("_replaces"))
            n_updated = held.join(added.where("_replaces").select("surrogate_key"), "surrogate_key", "left_semi").count()
        n_target += n_kept - n_matched
        rows.append((run, watermark, n_staged, n_kept, n_matched, n_updated, n_kept - n_matched, n_target, "loaded"))
    return warehouse.spark.createDataFrame(rows, AUDIT_SCHEMA)
