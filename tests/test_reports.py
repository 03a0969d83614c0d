"""Reports over several ledgers or loads, publishing and blocking, on small made-up rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tesoro.operators import reports
from tesoro.operators.incremental import load_counts
from tesoro.plans import models
from tesoro.plans.control import LoadControl
from tesoro.session import fresh_work_dir
from tesoro.sources.tables import Warehouse, publish_table

REVENUE = "fecha date, cuarto string, seccion string, concepto string, estimado decimal(38,0), devengado decimal(38,0), recaudado decimal(38,0)"
SPENDING = "fecha date, seccion string, aprobado decimal(20,2), devengado decimal(20,2), modificado decimal(20,2), pagado decimal(20,2)"
BALANCE = "concept string, sublabel string, full_date date, amount decimal(20,2)"
ILD = "Ingresos de libre disposición"


def day(year, month=1):
    return dt.date(year, month, 1)


def ledger(spark, rows, schema):
    """Rows whose whole numbers are amounts."""
    return spark.createDataFrame([[Decimal(v) if isinstance(v, int) else v for v in row] for row in rows], schema)


def test_annual_report(spark):
    revenue = ledger(spark, [(day(2021), "q", ILD, "Impuestos", 1, 1, 50), (day(2021), "q", ILD, "Otros", 1, 1, 50)], REVENUE)
    spending = ledger(spark, [(day(2022), "I", 0, 0, 10, 0), (day(2022), "II", 0, 0, None, 0), (day(2024), None, 0, 0, 7, 0)], SPENDING)
    balance = ledger(spark, [("x", None, day(2023), 4), ("x", None, None, 9), ("x", None, day(2019), 1)], BALANCE)
    rates = spark.createDataFrame([(2020, 0.5), (2021, 0.9), (2022, 0.1), (2023, 0.5)], "year int, inflation double")
    rows = {r.year: r for r in reports.annual_fiscal_report(revenue, spending, balance, rates).collect()}
    assert list(rows) == [2019, 2021, 2022, 2023, 2024]
    assert (rows[2021].ip_recaudado, rows[2021].ild_recaudado, rows[2021].ip_sobre_ild_pct) == (50, 100, 50.0)
    assert rows[2021].price_factor == pytest.approx(1.65) and rows[2021].ild_real == pytest.approx(165)
    assert (rows[2022].non_earmarked, rows[2022].earmarked, rows[2022].ild_recaudado) == (10, None, None)
    assert rows[2022].non_earmarked_real == pytest.approx(15)
    assert (rows[2023].price_factor, rows[2023].balance_real) == (1.0, 4.0)
    assert rows[2024].price_factor is None
    assert rows[2019].price_factor == pytest.approx(1.5 * 1.9 * 1.1 * 1.5)
    gap = rates.where("year != 2022")
    factors = {r.year: r.price_factor for r in reports.with_price_factor(gap.select("year"), gap).collect()}
    assert factors == {2020: None, 2021: None, 2023: 1.0}


def test_balance_against_ledgers(spark):
    balance = ledger(
        spark,
        [
            ("A1. Ingresos", "Devengado", day(2021, 5), 30),
            ("B1. Gasto", "Devengado", day(2021, 5), -8),
            ("B1 Gasto", "Devengado", day(2021, 5), -100),
            ("A1. Ingresos", None, day(2021, 5), 100),
            ("B2. Gasto", "Recaudado o pagado", None, None),
        ],
        BALANCE,
    )
    revenue = ledger(spark, [(day(2021, 4), "q", ILD, "x", None, 10, None)], REVENUE)
    spending = ledger(spark, [(day(2021, 6), "I", 1, 9, 0, 2), (None, "II", 3, 4, 0, 5), (day(2021, 6), None, 1, 1, 1, 1)], SPENDING)
    rows = reports.balance_against_ledgers(balance, revenue, spending).collect()
    got = {(r.year, r.quarter, r.line, r.stage[:3]): (r.reported, r.detailed, r.difference) for r in rows}
    assert got == {
        (2021, 2, "A1", "Dev"): (30, 10, 20),
        (2021, 2, "A1", "Est"): (None, None, None),
        (2021, 2, "A1", "Rec"): (None, None, None),
        (2021, 2, "B1", "Dev"): (8, 9, -1),
        (2021, 2, "B1", "Est"): (None, 1, None),
        (2021, 2, "B1", "Rec"): (None, 2, None),
        (None, None, "B2", "Dev"): (None, 4, None),
        (None, None, "B2", "Est"): (None, 3, None),
        (None, None, "B2", "Rec"): (None, 5, None),
    }


def test_share_revisions(spark):
    rows = [
        ("1", 1, "k", day(2020), "Impuestos", 10),
        ("1", 1, "k", day(2020), "Impuestos", 10),
        ("2", 3, "k", day(2020), "Impuestos", 15),
        ("3", 4, "k", day(2021), "Impuestos", 20),
        ("4", 5, None, day(2020), "Impuestos", None),
    ]
    staged = spark.createDataFrame(
        [(*r[:5], Decimal(r[5]) if r[5] else None, ILD) for r in rows],
        "_loader_id string, _load_run long, surrogate_key string, fecha date, concepto string, recaudado decimal(38,0), seccion string",
    )
    got = sorted((r.year, r.as_of_run, r.ip_recaudado, r.ild_change) for r in reports.own_revenue_share_revisions(staged).collect())
    # The entry moves to 2021 in run 4, so 2020 has no row then and starts anew in run 5.
    assert got == [(2020, 1, 10, None), (2020, 3, 15, 5), (2020, 5, 0, None), (2021, 4, 20, None), (2021, 5, 20, 0)]


def test_load_counts(spark):
    schema = "surrogate_key string, fecha date"
    target = spark.createDataFrame([("a", day(2020)), ("a", day(2020)), ("b", day(2020)), (None, None)], schema)
    batch = [("a", day(2021)), ("new", day(2021)), ("new", day(2021)), (None, day(2021)), ("b", day(2020))]
    row = load_counts(spark.createDataFrame(batch, schema), target).first()
    assert tuple(row) == (4, 1, 2, 0, day(2020))
    row = load_counts(spark.createDataFrame([*batch, ("a", day(2022))], schema), target).first()
    assert row.n_conflicts == 1
    assert tuple(load_counts(target, None).first()) == (4, 0, 0, 0, None)


@pytest.mark.parametrize("key", ["k", None])
def test_failed_slice_test_keeps_the_growth_mart_back(spark, key):
    warehouse = Warehouse(spark, fresh_work_dir(spark, "test-blocking"))
    row = lambda section, key: spark.createDataFrame(
        [(day(2021), "2021_Q1", section, Decimal(5), key)], "fecha date, cuarto string, seccion string, modificado decimal(20,2), surrogate_key string"
    )
    rates = spark.createDataFrame([(2021, 0.1)], "year int, inflation double")
    results = models.build_tested_growth(row("I", "k"), row("II", key), rates, warehouse, LoadControl(warehouse), dt.datetime(2026, 1, 1))
    assert results.count() == 14
    assert [r.test_name for r in results.where("not passed").collect()] == ([] if key else ["earmarked_spending__surrogate_key__not_null"])
    assert warehouse.exists("mart_real_spending_growth") == bool(key)


def test_published_table_follows_its_newest_version(spark):
    warehouse = Warehouse(spark, fresh_work_dir(spark, "test-publish"))
    for n in (1, 2):
        warehouse.replace(spark.range(n), "numbers", "It's a list", {"id": "A number"})
        assert publish_table(warehouse, "numbers", "test_marts").count() == n
    assert spark.catalog.getTable("test_marts.numbers").description == "It's a list"
    assert [c.description for c in spark.catalog.listColumns("test_marts.numbers")] == ["A number"]
