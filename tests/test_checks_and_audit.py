"""Data tests on planted violations, and the load-control upsert and windows."""

import datetime as dt

from tesoro.operators.audit import last_load_windows, record_loads, runs_frame
from tesoro.operators.checks import (
    DataTest,
    check_accepted_values,
    check_not_null,
    check_relationship,
    check_unique,
    run_data_tests,
)
from tesoro.schemas import LOAD_CONTROL_SCHEMA


def test_checks_find_planted_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "v int")
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    assert [r.v for r in check_not_null(df, "v").collect()] == [None]
    assert [tuple(r) for r in check_unique(df, "v").collect()] == [(1, 2)]
    assert [tuple(r) for r in check_accepted_values(df, "v", [1, 2]).collect()] == [(9, 1)]
    assert [r.v for r in check_relationship(df, "v", parent, "k").collect()] == [9]
    tests = [
        DataTest("t", "v", "not_null"),
        DataTest("t", "v", "unique"),
        DataTest("t", "v", "accepted_values", values=(1, 2)),
        DataTest("t", "v", "relationship", parent="p", parent_key="k"),
    ]
    got = {r.test_name: (r.failures, r.passed) for r in run_data_tests(spark, tests, {"t": df, "p": parent}).collect()}
    assert got == {
        "t__v__not_null": (1, False),
        "t__v__unique": (1, False),
        "t__v__accepted_values": (1, False),
        "t__v__relationship": (1, False),
    }


UTC = dt.timezone.utc


def test_record_loads_upserts_one_row_per_model(spark):
    t0 = dt.datetime(2025, 1, 1, tzinfo=UTC)
    control = spark.createDataFrame(
        [("kept", t0, t0, t0), ("ran", t0, t0, t0)], LOAD_CONTROL_SCHEMA
    )
    now = dt.datetime(2026, 2, 1, tzinfo=UTC)
    start = dt.datetime(2026, 1, 31, 23, tzinfo=UTC)
    out = record_loads(control, runs_frame(spark, [("ran", start), ("new", start)]), now)
    rows = {r.model_name: r for r in out.collect()}
    assert set(rows) == {"kept", "ran", "new"}
    assert rows["kept"].end_time == rows["kept"].start_time
    assert rows["ran"].end_time == rows["ran"].last_updated == rows["new"].end_time
    assert rows["ran"].start_time == rows["new"].start_time


def test_last_load_windows_defaults(spark):
    t = dt.datetime(2025, 11, 2, 5, 11, 20, 999000, tzinfo=UTC)
    control = spark.createDataFrame([("a", t, None, t), ("b", t, t, t)], LOAD_CONTROL_SCHEMA)
    models = runs_frame(spark, [("a", None), ("b", None), ("never", None)]).select("model_name")
    now = dt.datetime(2026, 2, 1, tzinfo=UTC)
    got = {r.model_name: (r.start_time, r.end_time) for r in last_load_windows(control, models, now).collect()}
    assert got == {
        "a": ("2025-11-02 05:11:20", "2026-02-01 00:00:00"),
        "b": ("2025-11-02 05:11:20", "2025-11-02 05:11:20"),
        "never": ("2000-01-01 00:00:00", "2026-02-01 00:00:00"),
    }
