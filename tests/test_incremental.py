"""Incremental loading: the two-load golden case, widening, conflicts and resume."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tesoro.operators.incremental import append_new_columns, load_revenue_incrementally, upsert_by_key
from tesoro.operators.analysis import load_run_watermarks

T1 = dt.datetime(2024, 4, 25, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 7, 25, tzinfo=dt.timezone.utc)
SCHEMA = "surrogate_key string, fecha date, recaudado decimal(38,0)"


def _rows(df):
    return sorted(
        ((r.surrogate_key, r.fecha, r.recaudado, r.create_dttm) for r in df.collect()), key=repr
    )


def test_two_loads(spark):
    # Made-up revenue rows for the test.
    d = dt.date
    first = spark.createDataFrame([("a", d(2024, 3, 31), Decimal(10)), ("b", d(2024, 3, 31), Decimal(20))], SCHEMA)
    second = spark.createDataFrame(
        [
            ("a", d(2024, 6, 30), Decimal(11)),
            ("b", d(2024, 3, 31), Decimal(21)),
            ("c", d(2024, 6, 30), Decimal(30)),
            ("d", d(2023, 12, 31), Decimal(40)),
            ("e", None, Decimal(50)),
            (None, d(2024, 6, 30), Decimal(60)),
        ],
        SCHEMA,
    )
    target = load_revenue_incrementally(first, None, T1)
    target = spark.createDataFrame(target.collect(), target.schema)
    after = load_revenue_incrementally(second, target, T2)
    t1, t2 = T1.replace(tzinfo=None), T2.replace(tzinfo=None)
    got = _rows(after)
    want = sorted(
        [
            ("a", d(2024, 6, 30), Decimal(11), t1),
            ("b", d(2024, 3, 31), Decimal(20), t1),
            ("c", d(2024, 6, 30), Decimal(30), t2),
            (None, d(2024, 6, 30), Decimal(60), t2),
        ],
        key=repr,
    )
    assert [(k, f, r) for k, f, r, _ in got] == [(k, f, r) for k, f, r, _ in want]
    assert len(got) == 4


def test_upsert_conflict_fails(spark):
    target = spark.createDataFrame([("a", dt.date(2024, 1, 1), Decimal(1))], SCHEMA)
    batch = spark.createDataFrame(
        [("a", dt.date(2024, 2, 1), Decimal(2)), ("a", dt.date(2024, 2, 1), Decimal(3))], SCHEMA
    )
    with pytest.raises(Exception, match="UpsertConflict"):
        upsert_by_key(target, batch, ["surrogate_key"]).collect()


def test_upsert_inserts_unmatched_repeats_and_null_keys(spark):
    target = spark.createDataFrame([("a", dt.date(2024, 1, 1), Decimal(1))], SCHEMA)
    batch = spark.createDataFrame(
        [("b", None, Decimal(2)), ("b", None, Decimal(2)), (None, None, Decimal(3)), ("a", None, Decimal(9))],
        SCHEMA,
    )
    got = sorted(((r.surrogate_key, r.recaudado) for r in upsert_by_key(target, batch, ["surrogate_key"]).collect()), key=repr)
    assert got == sorted([("a", Decimal(9)), ("b", Decimal(2)), ("b", Decimal(2)), (None, Decimal(3))], key=repr)


def test_widen_keeps_order_and_adds_batch_columns(spark):
    target = spark.createDataFrame([("a", 1)], "k string, create_dttm int")
    batch = spark.createDataFrame([("b", "x", 2)], "K string, extra string, more int")
    out = append_new_columns(target, batch)
    assert out.columns == ["k", "create_dttm", "extra", "more"]
    assert out.collect()[0].extra is None


def test_watermarks_follow_the_sequential_rule(spark):
    d = dt.date
    rows = [
        (1, dt.datetime(2024, 1, 1), d(1999, 5, 1)),
        (2, dt.datetime(2024, 2, 1), d(1999, 6, 1)),
        (2, dt.datetime(2024, 2, 1), None),
        (3, dt.datetime(2024, 3, 1), d(1999, 5, 2)),
        (4, dt.datetime(2024, 4, 1), d(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "_load_run long, _extracted_at timestamp, fecha date")
    got = {r._load_run: r.watermark for r in load_run_watermarks(df).collect()}
    assert got == {1: None, 2: d(1999, 5, 1), 3: d(1999, 6, 1), 4: d(1999, 6, 1)}


def _replay(spark, folder, hook=None, warehouse=None):
    from tesoro.plans.control import LoadControl
    from tesoro.plans.replay import replay_revenue_loads
    from tesoro.session import fresh_work_dir
    from tesoro.sources.ledgers import read_table
    from tesoro.sources.tables import Warehouse

    warehouse = warehouse or Warehouse(spark, fresh_work_dir(spark, "test-replay"))
    control = LoadControl(warehouse, read_table(spark, folder, "load_control"))
    return warehouse, replay_revenue_loads(read_table(spark, folder, "revenue_ledger"), warehouse, control, hook=hook)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def replayed(spark, small_dir):
    return _multiset(_replay(spark, small_dir)[1])


@pytest.mark.parametrize("phase", ["start", "written", "recorded"])
def test_resume_after_stop_equals_uninterrupted_replay(spark, small_dir, replayed, phase):
    class Stop(Exception):
        pass

    def stop(run, at):
        if run == 7 and at == phase:
            raise Stop()

    from tesoro.session import fresh_work_dir
    from tesoro.sources.tables import Warehouse

    warehouse = Warehouse(spark, fresh_work_dir(spark, "test-resume"))
    with pytest.raises(Stop):
        _replay(spark, small_dir, hook=stop, warehouse=warehouse)
    _, final = _replay(spark, small_dir, warehouse=warehouse)
    assert _multiset(final) == replayed


def test_replay_matches_declarative_rule(spark, small_dir, replayed):
    """The final target equals the rule stated per key, computed without writes."""
    from tesoro.plans import jobs

    staged = jobs._staged_revenue(spark, small_dir, keep=("_load_run", "_extracted_at"))
    marks = load_run_watermarks(staged)
    kept = staged.join(marks, "_load_run").filter(F.col("watermark").isNull() | (F.col("fecha") > F.col("watermark")))
    rows = kept.select("*").collect()
    cols = [c for c in kept.columns if c not in ("_load_run", "_extracted_at", "watermark", "run_time")]
    by_key, out = {}, []
    for r in sorted(rows, key=lambda r: r["_load_run"]):
        by_key.setdefault(r["surrogate_key"], []).append(r)
    for key, group in by_key.items():
        if key is None:
            out.extend(tuple(r[c] for c in cols) + (r["run_time"],) for r in group)
            continue
        first = group[0]["_load_run"]
        inserted = [r for r in group if r["_load_run"] == first]
        later = [r for r in group if r["_load_run"] != first]
        for r in inserted:
            source = later[-1] if later else r
            out.append(tuple(source[c] for c in cols) + (r["run_time"],))
    assert sorted(out, key=repr) == replayed


def test_upsert_conflict_fails_whatever_is_read(spark):
    target = spark.createDataFrame([("a", dt.date(2024, 1, 1), Decimal(1))], SCHEMA)
    batch = spark.createDataFrame([("a", None, Decimal(2)), ("a", None, Decimal(3))], SCHEMA)
    merged = upsert_by_key(target, batch, ["surrogate_key"])
    for action in (merged.count, merged.select("recaudado").collect):
        with pytest.raises(Exception, match="UpsertConflict"):
            action()


def test_upsert_keeps_columns_that_the_batch_lacks(spark):
    target = spark.createDataFrame([("a", 1, "kept"), (None, 5, "x")], "k string, v int, note string")
    batch = spark.createDataFrame([("a", 2), (None, 3)], "k string, v int")
    got = sorted(map(tuple, upsert_by_key(target, batch, ["k"]).collect()), key=repr)
    assert got == sorted([("a", 2, "kept"), (None, 5, "x"), (None, 3, None)], key=repr)


def test_loads_go_on_after_a_full_refresh_with_long_run_numbers(spark):
    from tesoro.plans.control import LoadControl
    from tesoro.plans.replay import refresh_revenue, replay_revenue_loads
    from tesoro.schemas import REVENUE_COLUMNS
    from tesoro.session import fresh_work_dir
    from tesoro.sources.tables import Warehouse

    def record(run, key, date, amount):  # made-up revenue rows for the test
        row = dict.fromkeys(REVENUE_COLUMNS) | {"surrogate_key": key, "fecha": date, "recaudado": amount}
        return (*row.values(), run, dt.datetime(2024, run % 12 + 1, 1), f"{run}-{key}")

    schema = ", ".join(f"{c} string" for c in REVENUE_COLUMNS) + ", _load_run long, _extracted_at timestamp, _loader_id string"
    rows = [
        record(20240331, "a", "2024-03-31", "1"),
        record(20240630, "b", "2024-06-30", "2"),
        record(20240630, "late", "2023-01-01", "3"),
        record(20240930, "a", "2024-09-30", "9"),
    ]
    raw = spark.createDataFrame(rows, schema)
    warehouse = Warehouse(spark, fresh_work_dir(spark, "test-refresh"))
    control = LoadControl(warehouse)
    keys = lambda df: sorted((r.surrogate_key, int(r.recaudado)) for r in df.collect())
    early = raw.where("_load_run < 20240900")
    assert keys(replay_revenue_loads(early, warehouse, control)) == [("a", 1), ("b", 2)]
    refresh_revenue(early, warehouse, control, dt.datetime(2024, 8, 1))
    for _ in range(2):
        assert keys(replay_revenue_loads(raw, warehouse, control)) == [("a", 9), ("b", 2), ("late", 3)]


def test_entry_versions(spark):
    from tesoro.operators.history import entry_versions

    rows = [("1", 1, "k", None), ("1", 1, "k", None), ("2", 3, "k", None), ("3", 3, None, None), ("4", 3, None, None)]
    staged = spark.createDataFrame(rows, "_loader_id string, _load_run long, surrogate_key string, fecha date")
    got = {r._loader_id: (r.version, r.valid_from_run, r.valid_to_run, r.is_current) for r in entry_versions(staged).collect()}
    assert got == {"1": (1, 1, 3, False), "2": (2, 3, None, True), "3": (1, 3, None, True), "4": (1, 3, None, True)}
