"""Streaming jobs end in the same state as their batch counterparts, also after a restart."""

from pyspark.sql import functions as F

from tesoro.plans import jobs
from tesoro.plans.control import LoadControl
from tesoro.session import fresh_work_dir
from tesoro.sources.ledgers import read_table, table_path
from tesoro.sources.tables import Warehouse
from tesoro.streaming import ingest


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_quarterly_balance_stream_equals_batch_and_survives_restart(spark, small_dir):
    warehouse = Warehouse(spark, fresh_work_dir(spark, "test-stream-balance"))
    checkpoint = f"{warehouse.root}/_checkpoint"
    path = table_path(small_dir, "balance_ledger")
    first = ingest.stream_quarterly_balance(spark, path, warehouse, checkpoint)
    again = ingest.stream_quarterly_balance(spark, path, warehouse, checkpoint)
    batch = jobs.quarterly_balance_job(spark, small_dir).select(
        "year_quarter", "total_balance_presupuestario", "latest_date"
    )
    assert _multiset(first) == _multiset(batch)
    assert _multiset(again) == _multiset(batch)


def test_spending_slices_stream_equals_union_of_slices(spark, small_dir):
    warehouse = Warehouse(spark, fresh_work_dir(spark, "test-stream-slices"))
    checkpoint = f"{warehouse.root}/_checkpoint"
    path = table_path(small_dir, "expenditure_ledger")
    streamed = ingest.stream_spending_slices(spark, path, warehouse, checkpoint)
    restarted = ingest.stream_spending_slices(spark, path, warehouse, checkpoint)
    conformed = jobs._conformed_expenditure(spark, small_dir)
    ne = jobs.non_earmarked_spending(conformed).drop("create_dttm").withColumn("slice", F.lit("non_earmarked"))
    ea = jobs.earmarked_spending(conformed).drop("create_dttm").withColumn("slice", F.lit("earmarked"))
    expected = ne.unionByName(ea).select(streamed.columns)
    assert _multiset(streamed) == _multiset(expected)
    assert _multiset(restarted) == _multiset(expected)


def test_revenue_stream_equals_replay(spark, small_dir):
    from tesoro.plans.replay import replay_revenue_loads

    warehouse = Warehouse(spark, fresh_work_dir(spark, "test-stream-revenue"))
    control = LoadControl(warehouse, read_table(spark, small_dir, "load_control"))
    checkpoint = f"{warehouse.root}/_checkpoint"
    path = table_path(small_dir, "revenue_ledger")
    streamed = ingest.stream_revenue_ingest(spark, path, warehouse, control, checkpoint)
    restarted = ingest.stream_revenue_ingest(spark, path, warehouse, control, checkpoint)

    other = Warehouse(spark, fresh_work_dir(spark, "test-replay-for-stream"))
    replayed = replay_revenue_loads(
        read_table(spark, small_dir, "revenue_ledger"), other, LoadControl(other, read_table(spark, small_dir, "load_control"))
    )
    assert _multiset(streamed) == _multiset(replayed)
    assert _multiset(restarted) == _multiset(replayed)


def test_revenue_stream_applies_one_run_in_each_batch_and_restarts(spark, small_dir):
    restarted = jobs.stream_revenue_ingest_restart(spark, small_dir)  # raises if the tables differ
    assert _multiset(restarted) == _multiset(jobs.load_revenue_incremental(spark, small_dir))


def test_stream_micro_batches_hold_one_run_each(spark, small_dir, monkeypatch):
    seen = []
    real = ingest.apply_revenue_load

    def spy(warehouse, control, model, batch, run, *rest):
        seen.append(run)
        if len(seen) == 3:
            raise RuntimeError("made-up stop")
        real(warehouse, control, model, batch, run, *rest)

    monkeypatch.setattr(ingest, "apply_revenue_load", spy)
    warehouse = Warehouse(spark, fresh_work_dir(spark, "test-stream-batches"))
    checkpoint = f"{warehouse.root}/_checkpoint"
    try:
        ingest.stream_revenue_ingest(spark, table_path(small_dir, "revenue_ledger"), warehouse, LoadControl(warehouse), checkpoint)
    except Exception as error:
        assert "made-up stop" in str(error)
    runs = [load["run"] for load in warehouse.loads("int_revenue_detail")]
    assert seen == [1, 2, 3] and runs == [1, 2]
    assert len(warehouse._fs.listStatus(warehouse._Path(f"{checkpoint}/commits"))) == 2
