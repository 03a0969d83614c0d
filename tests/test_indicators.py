"""Golden cases for the growth indicator and the revenue-share ratios."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tesoro.operators.indicators import (
    own_revenue_share,
    own_revenue_share_annual_cp,
    own_revenue_share_quarterly_cp,
    real_spending_growth,
)

T = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
# Spending and revenue rows below are made up for the tests.
SPENDING = "fecha date, cuarto string, modificado decimal(20,2)"


def _quarters(year, amount, labels=None):
    labels = labels or [f"{year}_Q{q}" for q in range(1, 5)]
    return [(dt.date(year, 3, 31), label, Decimal(amount)) for label in labels]


def _rates(spark, years, rate=0.10):
    return spark.createDataFrame([(y, rate) for y in years], "year int, inflation double")


def _growth_2020(spark, rows, rates):
    out = real_spending_growth(spark.createDataFrame(rows, SPENDING), rates, T)
    return {r.year: r for r in out.collect()}.get(2020)


def test_growth_base_case(spark):
    rows = _quarters(2015, "25") + _quarters(2020, "50")
    r = _growth_2020(spark, rows, _rates(spark, range(2015, 2021)))
    assert r.cum_infl_factor_x == pytest.approx(1.771561)
    assert r.adjusted_rate_4yr == pytest.approx(0.030786, abs=1e-6)
    assert r.infl_years_in_window_x == 6 and r.is_complete_year_x and r.is_complete_year_x_minus_5


@pytest.mark.parametrize(
    "rows",
    [
        _quarters(2015, "25")[:3] + _quarters(2020, "50"),
        _quarters(2015, "25") + _quarters(2020, "50")[:3],
        _quarters(2015, "25") + _quarters(2020, "50") + [(dt.date(2020, 6, 1), "2020-Q2", Decimal(1))],
        _quarters(2015, "0") + _quarters(2020, "50"),
        _quarters(2015, "25") + _quarters(2020, "-50"),
    ],
)
def test_growth_guards_give_null(spark, rows):
    r = _growth_2020(spark, rows, _rates(spark, range(2015, 2021)))
    assert r.adjusted_rate_4yr is None


def test_growth_missing_rate_year(spark):
    rows = _quarters(2015, "25") + _quarters(2020, "50")
    r = _growth_2020(spark, rows, _rates(spark, [2015, 2016, 2018, 2019, 2020]))
    assert r.cum_infl_factor_x == pytest.approx(1.61051)
    assert r.infl_years_in_window_x == 5 and r.adjusted_rate_4yr is None


def test_growth_zero_spending_gives_minus_one(spark):
    rows = _quarters(2015, "25") + _quarters(2020, "0")
    assert _growth_2020(spark, rows, _rates(spark, range(2015, 2021))).adjusted_rate_4yr == pytest.approx(-1.0)


def test_growth_null_date_adds_no_row(spark):
    rows = _quarters(2015, "25") + _quarters(2020, "50") + [(None, "2020_Q1", Decimal(7))]
    out = real_spending_growth(spark.createDataFrame(rows, SPENDING), _rates(spark, range(2015, 2021)), T).collect()
    assert [r.year for r in out] == [2015, 2020]
    assert out[1].adjusted_rate_4yr == pytest.approx(0.030786, abs=1e-6)


REVENUE = "fecha date, cuarto string, seccion string, concepto string, recaudado decimal(38,0)"


@pytest.mark.parametrize(
    "ip,ild,regular,cp",
    [(30, 120, 25.0, 25.0), (0, 120, 0.0, 0.0), (30, 0, None, 0.0), (30, -120, None, -25.0)],
)
def test_share_ratios(spark, ip, ild, regular, cp):
    # Made-up revenue lines for the test.
    day = dt.date(2024, 3, 31)
    regular_rows = [
        (day, "2024_Q1", "Otros", "Impuestos", Decimal(ip)),
        (day, "2024_Q1", "Ingresos de Libre Disposición", "Participaciones", Decimal(ild)),
    ]
    cp_rows = [
        (day, "2024_Q1", "x", "A. Impuestos", Decimal(ip)),
        (day, "2024_Q1", "x", "Ingresos de Libre Disposición", Decimal(ild)),
    ]
    reg = own_revenue_share(spark.createDataFrame(regular_rows, REVENUE), T).collect()
    assert {r.grain for r in reg} == {"YEAR", "QUARTER"}
    for r in reg:
        assert r.ip_sobre_ild_pct == (pytest.approx(regular) if regular is not None else None)
    annual = own_revenue_share_annual_cp(spark.createDataFrame(cp_rows, REVENUE), T).first()
    quarterly = own_revenue_share_quarterly_cp(spark.createDataFrame(cp_rows, REVENUE), T).first()
    assert annual.ip_sobre_ild_pct == pytest.approx(cp)
    assert quarterly.ip_sobre_ild_pct == pytest.approx(cp)


def test_share_year_totals_equal_quarter_totals(spark, small_dir):
    from tesoro.plans import jobs

    staged = jobs.stage_revenue(spark, small_dir)
    out = own_revenue_share(staged, T)
    years = out.filter("grain = 'YEAR'").agg(F.sum("ip_recaudado"), F.sum("ild_recaudado")).first()
    quarters = out.filter("grain = 'QUARTER'").agg(F.sum("ip_recaudado"), F.sum("ild_recaudado")).first()
    assert tuple(years) == tuple(quarters)


def test_quarter_label_spanning_years_lands_under_earliest(spark):
    rows = [
        (dt.date(2023, 12, 31), "2024_Q1", "x", "A. Impuestos", Decimal(5)),
        (dt.date(2024, 3, 31), "2024_Q1", "x", "A. Impuestos", Decimal(7)),
    ]
    got = own_revenue_share_quarterly_cp(spark.createDataFrame(rows, REVENUE), T).collect()
    assert [(r.cuarto, r.year, r.ip_recaudado) for r in got] == [("2024_Q1", 2023, Decimal(12))]
