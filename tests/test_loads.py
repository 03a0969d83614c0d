"""Tables kept as the rows that each load accepted. All ledger rows are made up for the tests."""

import datetime as dt
import random

import pytest

from tesoro.operators.audit import record_loads, runs_frame
from tesoro.operators.incremental import accepted_rows, first_rows, load_revenue_incrementally, rows_after_loads
from tesoro.plans import models
from tesoro.plans.control import LoadControl
from tesoro.plans.replay import LateRows, audit_revenue_loads, compact_revenue, refresh_revenue, replay_revenue_loads
from tesoro.schemas import LOAD_CONTROL_SCHEMA, REVENUE_COLUMNS
from tesoro.session import fresh_work_dir
from tesoro.sources.tables import Warehouse

SCHEMA = ", ".join(f"{c} string" for c in REVENUE_COLUMNS) + ", _load_run long, _extracted_at timestamp, _loader_id string"


def record(run, key, date, amount):
    row = dict.fromkeys(REVENUE_COLUMNS) | {"surrogate_key": key, "fecha": date, "recaudado": amount}
    return (*row.values(), run, dt.datetime(2024, 1, 1) + dt.timedelta(days=run), f"{run}-{key}-{amount}")


RUNS = [
    record(1, "a", "2024-01-31", "1"),
    record(1, "b", "2024-01-31", "2"),
    record(2, "a", "2024-02-29", "3"),
    record(2, "c", "2024-02-29", "4"),
    record(2, "old", "2023-12-31", "5"),
    record(3, "b", "2024-03-31", "6"),
]


@pytest.fixture
def place(spark):
    warehouse = Warehouse(spark, fresh_work_dir(spark, "test-loads"))
    return warehouse, LoadControl(warehouse)


def amounts(df):
    return sorted((r.surrogate_key, int(r.recaudado)) for r in df.collect())


def test_a_load_writes_only_what_it_accepts(spark, place):
    raw = spark.createDataFrame(RUNS, SCHEMA)
    assert amounts(replay_revenue_loads(raw, *place)) == [("a", 3), ("b", 6), ("c", 4)]
    warehouse = place[0]
    written = [warehouse.read_version("int_revenue_detail", load["version"]).count() for load in warehouse.loads("int_revenue_detail")]
    assert written == [2, 2, 1]
    assert amounts(compact_revenue(warehouse)) == [("a", 3), ("b", 6), ("c", 4)]
    assert len(warehouse.loads("int_revenue_detail")) == 1
    later = spark.createDataFrame([*RUNS, record(4, "c", "2024-04-30", "7")], SCHEMA)
    assert amounts(replay_revenue_loads(later, *place)) == [("a", 3), ("b", 6), ("c", 7)]


def test_keys_of_a_table_are_never_broadcast(spark, capsys):
    path, now = fresh_work_dir(spark, "test-keys"), dt.datetime(2024, 5, 1)
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 31), 1)], "surrogate_key string, fecha date, recaudado long")
    first_rows(rows, 1, now).write.parquet(path)
    held = spark.read.parquet(path)
    accepted_rows(held, held.select(rows.columns), None, 2, now).explain()
    assert "SortMergeJoin [surrogate_key" in capsys.readouterr().out


def test_loads_and_reads_of_a_table_broadcast_nothing(spark, capsys):
    path, now = fresh_work_dir(spark, "test-joins"), dt.datetime(2024, 5, 1)
    rows = spark.createDataFrame([("a", dt.date(2024, 1, 31), 1)], "surrogate_key string, fecha date, recaudado long")
    first_rows(rows, 1, now).write.parquet(path)
    held = spark.read.parquet(path)
    control = spark.createDataFrame([("a", now, now, now)], LOAD_CONTROL_SCHEMA)
    for plan in (accepted_rows(held, held.select(rows.columns), None, 2, now), rows_after_loads(held), record_loads(control, runs_frame(spark, [("a", now)]), now)):
        plan.explain()
        assert "Broadcast" not in capsys.readouterr().out


def test_rows_that_come_late_for_a_loaded_run_raise(spark, place):
    replay_revenue_loads(spark.createDataFrame(RUNS, SCHEMA), *place)
    late = spark.createDataFrame([*RUNS, record(2, "late", "2024-05-31", "8")], SCHEMA)
    with pytest.raises(LateRows, match="runs 2 "):
        replay_revenue_loads(late, *place)
    refresh_revenue(late, *place, dt.datetime(2024, 6, 1))
    assert ("late", 8) in amounts(replay_revenue_loads(late, *place))


def test_a_full_build_survives_the_next_load(spark, place):
    replay_revenue_loads(spark.createDataFrame(RUNS[:5], SCHEMA), *place)
    rebuilt = models.build_revenue_table(spark.createDataFrame(RUNS[:5], SCHEMA), *place, dt.datetime(2024, 6, 1))
    everything = [("a", 1), ("a", 3), ("b", 2), ("c", 4), ("old", 5)]
    assert amounts(rebuilt) == amounts(place[0].current("int_revenue_detail")) == everything
    after = replay_revenue_loads(spark.createDataFrame(RUNS, SCHEMA), *place)
    assert amounts(after) == [("a", 1), ("a", 3), ("b", 6), ("c", 4), ("old", 5)]


def test_a_conflict_leaves_the_table_as_it_was(spark, place):
    replay_revenue_loads(spark.createDataFrame(RUNS[:2], SCHEMA), *place)
    twice = [record(2, "a", "2024-02-29", "3"), record(2, "a", "2024-02-29", "4")]
    with pytest.raises(Exception, match="UpsertConflict"):
        replay_revenue_loads(spark.createDataFrame([*RUNS[:2], *twice], SCHEMA), *place)
    assert amounts(place[0].current("int_revenue_detail")) == [("a", 1), ("b", 2)]


def test_audited_loads_count_what_they_did(spark, place):
    twice = [record(4, "a", "2024-04-30", "7"), record(4, "a", "2024-04-30", "8"), record(5, "d", "2024-05-31", "9")]
    audit = audit_revenue_loads(spark.createDataFrame([*RUNS, *twice], SCHEMA), *place)
    assert [tuple(r) for r in audit.orderBy("_load_run").collect()] == [
        (1, None, 2, 2, 0, 0, 2, 2, "loaded"),
        (2, dt.date(2024, 1, 31), 3, 2, 1, 1, 1, 3, "loaded"),
        (3, dt.date(2024, 2, 29), 1, 1, 1, 1, 0, 3, "loaded"),
        (4, dt.date(2024, 3, 31), 2, 2, 2, 0, 0, 3, "failed"),
    ]


def test_the_latest_date_comes_from_file_statistics(spark, place):
    replay_revenue_loads(spark.createDataFrame(RUNS, SCHEMA), *place)
    before = spark.conf.get("spark.sql.sources.useV1SourceList")
    assert place[0].latest("int_revenue_detail", "fecha") == dt.date(2024, 3, 31)
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == before


@pytest.mark.parametrize("seed", range(3))
def test_loads_equal_upserts_load_by_load(spark, seed):
    """Random histories, with columns that come and go."""
    draw = random.Random(seed)
    target = accepted = latest = None
    for load in range(1, 5):
        keys = draw.sample("abcdefgh", 5) + [None, None] + (["x", "x"] if load == 1 else [])
        rows = [(k, dt.date(2024, load, draw.randrange(1, 28)), draw.randrange(99), draw.choice(["s", None])) for k in keys]
        rows.append(("a late one", dt.date(2023, 1, 1), 0, "s"))
        batch = spark.createDataFrame(rows, "surrogate_key string, fecha date, v int, note string")
        if load in (1, 3):
            batch = batch.drop("note")
        run_ts = dt.datetime(2025, load, 1)
        target = load_revenue_incrementally(batch, target, run_ts)
        added = accepted_rows(accepted, batch, latest, load, run_ts) if load > 1 else first_rows(batch, load, run_ts)
        accepted = added if load == 1 else accepted.unionByName(added, allowMissingColumns=True)
        target, accepted = (spark.createDataFrame(df.collect(), df.schema) for df in (target, accepted))
        latest = max(r.fecha for r in accepted.collect())
    columns = ["surrogate_key", "fecha", "v", "note", "create_dttm"]
    found, expected = (sorted(map(tuple, df.select(columns).collect()), key=repr) for df in (rows_after_loads(accepted), target))
    assert found == expected
