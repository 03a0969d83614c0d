"""Properties: slices partition the ledger, results ignore partitioning, plans stay JVM-side."""

from pyspark.sql import functions as F

from tesoro.operators.slices import earmarked_spending, non_earmarked_spending
from tesoro.plans import jobs


def test_slices_partition_conformed_rows(spark, odd_dir):
    conformed = jobs._conformed_expenditure(spark, odd_dir)
    total = conformed.count()
    ne = non_earmarked_spending(conformed).count()
    ea = earmarked_spending(conformed).count()
    nulls = conformed.filter(F.col("seccion").isNull()).count()
    assert ne + ea + nulls == total


def test_repartitioning_changes_no_result(spark, small_dir):
    from tesoro.operators.indicators import own_revenue_share

    staged = jobs.stage_revenue(spark, small_dir)
    a = sorted(own_revenue_share(staged).drop("create_dttm").collect(), key=repr)
    b = sorted(own_revenue_share(staged.repartition(7, "concepto")).drop("create_dttm").collect(), key=repr)
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_growth_scans_the_facts_once_without_python(spark, small_dir):
    df = jobs.real_spending_growth_cp(spark, small_dir)
    plan = _plan(df)
    assert plan.count("expenditure_ledger_cp.parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_revenue_share_scans_once(spark, small_dir):
    from tesoro.operators.indicators import own_revenue_share

    plan = _plan(own_revenue_share(jobs.stage_revenue(spark, small_dir)))
    assert plan.count("revenue_ledger.parquet") == 1
    assert "Expand" in plan


def test_slice_filter_reaches_the_scan(spark, small_dir):
    df = jobs._non_earmarked(spark, small_dir).select("modificado")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(seccion), EqualTo(seccion,I)]" in plan


def test_approximate_key_counts_stay_within_five_percent(spark, small_dir):
    from oracle import data_dir

    from tesoro.functions import clean_text
    from tesoro.schemas import LEDGERS

    folder = data_dir("sf0.01")
    approx = jobs.approx_distinct_surrogate_keys(spark, folder)
    exact = None
    for name in LEDGERS:
        part = (
            spark.read.parquet(f"{folder}/{name}.parquet")
            .groupBy("_load_run")
            .agg(F.count_distinct(clean_text("surrogate_key")).alias("exact"))
            .withColumn("ledger", F.lit(name))
        )
        exact = part if exact is None else exact.unionByName(part)
    rows = approx.join(exact, ["ledger", "_load_run"]).collect()
    assert len(rows) == approx.count()
    within = [r for r in rows if abs(r.approx_keys - r.exact) <= 0.05 * r.exact]
    assert len(within) >= 0.95 * len(rows)
    assert all(r.approx_keys <= r.n_rows for r in rows)
