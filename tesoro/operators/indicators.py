"""The fiscal indicators.

* ``real_spending_growth`` - inflation-adjusted growth of non-earmarked
  spending against five years earlier, as a fourth root.
* ``own_revenue_share`` and the two CP variants - own-source revenue (IP) as a
  percentage of freely disposable revenue (ILD).

Totals are summed as decimals and divided as doubles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.functions import fold_label
from tesoro.operators.aggregates import annual_total_with_coverage, category_totals, conditional_sum
from tesoro.operators.inflation import attach_prior_period, rate_windows
from tesoro.operators.staging import run_time

GROWTH_COLUMNS = (
    "year",
    "gne_x",
    "gne_x_minus_5",
    "cum_infl_factor_x",
    "adjusted_rate_4yr",
    "quarters_x",
    "quarters_x_minus_5",
    "infl_years_in_window_x",
    "is_complete_year_x",
    "is_complete_year_x_minus_5",
    "create_dttm",
)


def real_spending_growth(
    spending: DataFrame,
    rates: DataFrame,
    run_ts: datetime | Column | None = None,
    offset: int = 5,
    root: int = 4,
) -> DataFrame:
    """Inflation-adjusted growth of non-earmarked spending per calendar year.

    With ``G(X)`` the year's total of ``modificado`` and ``F(X)`` the product of
    ``1 + inflation`` over X-5..X, the rate is
    ``(G(X) / (G(X-5) * F(X))) ** (1/4) - 1``: a five-year gap, six inflation
    factors and a fourth root, as the indicator is defined. It is NULL unless
    ``G(X-5)`` and ``F(X)`` exist, their product is positive, exactly six rate
    rows matched, both years have exactly four quarter labels, and ``G(X)`` is
    not negative. Years that fail keep their row with the diagnostics; the
    NULL-year group is dropped. Subtotal rows, if any, would be summed again.

    The facts are scanned once: one aggregation gives the annual rows, and all
    later steps work on one row per year; the inflation windows come from the
    rate table alone and are matched to the years by equality.
    """
    annual = annual_total_with_coverage(spending)
    with_prior = attach_prior_period(annual, offset)
    base = with_prior.join(rate_windows(rates, offset), "year", "left")
    denominator = F.col("gne_x_minus_5").cast("double") * F.col("cum_infl_factor")
    guarded = (
        F.col("gne_x_minus_5").isNotNull()
        & F.col("cum_infl_factor").isNotNull()
        & (denominator > 0)
        & (F.col("infl_years_in_window") == F.lit(offset + 1))
        & F.col("is_complete_year_x")
        & F.col("is_complete_year_x_minus_5")
        & (F.col("gne_x") >= 0)
    )
    rate = F.when(
        guarded,
        F.pow(F.col("gne_x").cast("double") / denominator, F.lit(1.0 / root)) - F.lit(1.0),
    )
    return base.select(
        F.col("year").cast("int").alias("year"),
        "gne_x",
        "gne_x_minus_5",
        F.col("cum_infl_factor").alias("cum_infl_factor_x"),
        rate.alias("adjusted_rate_4yr"),
        "quarters_x",
        "quarters_x_minus_5",
        F.col("infl_years_in_window").alias("infl_years_in_window_x"),
        "is_complete_year_x",
        "is_complete_year_x_minus_5",
        run_time(run_ts).alias("create_dttm"),
    ).orderBy("year")


# Own-source revenue concepts, folded, in the regular edition.
REGULAR_IP_CONCEPTS = ("IMPUESTOS", "DERECHOS", "PRODUCTOS", "APROVECHAMIENTOS")
# Section that marks freely disposable revenue in the regular edition, folded.
REGULAR_ILD_SECTION = "INGRESOS DE LIBRE DISPOSICION"
# Own-source revenue concepts, folded, in the CP edition (lettered lines).
CP_IP_CONCEPTS = ("A. IMPUESTOS", "D. DERECHOS", "E. PRODUCTOS", "F. APROVECHAMIENTOS")
# Concepts that carry freely disposable revenue in the CP edition, folded.
CP_ILD_CONCEPTS = (
    "INGRESOS DE LIBRE DISPOSICION",
    "I. TOTAL DE INGRESOS DE LIBRE DISPOSICION (I=A+B+C+D+E+F+G+H+I+J+K+L)",
)

SHARE_COLUMNS = ("grain", "cuarto", "year", "ip_recaudado", "ild_recaudado", "ip_sobre_ild_pct", "create_dttm")


def regular_categories() -> dict[str, Column]:
    return {
        "ip_recaudado": fold_label(F.col("concepto")).isin(*REGULAR_IP_CONCEPTS),
        "ild_recaudado": fold_label(F.col("seccion")) == F.lit(REGULAR_ILD_SECTION),
    }


def _cp_categories() -> dict[str, Column]:
    concept = fold_label(F.col("concepto"))
    return {
        "ip_recaudado": concept.isin(*CP_IP_CONCEPTS),
        "ild_recaudado": concept.isin(*CP_ILD_CONCEPTS),
    }


def _ratio(ip: Column, ild: Column) -> Column:
    return ip.cast("double") / ild.cast("double") * F.lit(100.0)


def regular_share_ratio() -> Column:
    """IP / ILD * 100 when ILD is positive, else NULL."""
    return F.when(F.col("ild_recaudado") > 0, _ratio(F.col("ip_recaudado"), F.col("ild_recaudado")))


def cp_share_ratio() -> Column:
    """The signed CP ratio: IP / ILD * 100 when ILD is not zero, else 0."""
    return F.when(F.col("ild_recaudado") != 0, _ratio(F.col("ip_recaudado"), F.col("ild_recaudado"))).otherwise(
        F.lit(0.0)
    )


def own_revenue_share(revenue: DataFrame, run_ts: datetime | Column | None = None) -> DataFrame:
    """IP as a percentage of ILD per year and per quarter label, regular edition.

    ``revenue`` is staged revenue. IP rows are the four own-source concepts,
    ILD rows the freely disposable section, compared after folding. Both
    grains come from one scan and one shuffle with grouping sets: grain
    ``'YEAR'`` rows group by the year of ``fecha`` (``cuarto`` NULL), grain
    ``'QUARTER'`` rows by ``cuarto`` with the year of the earliest date. A NULL
    key forms its own group in each grain.
    """
    categories = regular_categories()
    sums = [conditional_sum(pred, "recaudado").alias(name) for name, pred in categories.items()]
    keyed = revenue.select(
        F.year("fecha").cast("int").alias("_year"),
        "cuarto",
        "fecha",
        "recaudado",
        "concepto",
        "seccion",
    )
    grouped = keyed.groupingSets([["_year"], ["cuarto"]], "_year", "cuarto").agg(
        F.grouping_id().alias("_gid"),
        F.min("fecha").alias("_first_date"),
        *sums,
    )
    # grouping_id: bit 1 is _year, bit 0 is cuarto; 1 means the column is aggregated away.
    is_year_grain = F.col("_gid") == F.lit(1)
    return grouped.select(
        F.when(is_year_grain, F.lit("YEAR")).otherwise(F.lit("QUARTER")).alias("grain"),
        F.when(is_year_grain, F.lit(None).cast("string")).otherwise(F.col("cuarto")).alias("cuarto"),
        F.when(is_year_grain, F.col("_year")).otherwise(F.year("_first_date")).cast("int").alias("year"),
        "ip_recaudado",
        "ild_recaudado",
        regular_share_ratio().alias("ip_sobre_ild_pct"),
        run_time(run_ts).alias("create_dttm"),
    )


def own_revenue_share_annual_cp(revenue: DataFrame, run_ts: datetime | Column | None = None) -> DataFrame:
    """The signed CP ratio per year of ``fecha``, sorted by year (NULL last)."""
    totals = category_totals(revenue, "YEAR", "recaudado", _cp_categories())
    return totals.select(
        "year",
        "ip_recaudado",
        "ild_recaudado",
        cp_share_ratio().alias("ip_sobre_ild_pct"),
        run_time(run_ts).alias("create_dttm"),
    ).orderBy(F.col("year").asc_nulls_last())


def own_revenue_share_quarterly_cp(revenue: DataFrame, run_ts: datetime | Column | None = None) -> DataFrame:
    """The signed CP ratio per quarter label, sorted by year then label (NULLs last)."""
    totals = category_totals(revenue, "QUARTER", "recaudado", _cp_categories())
    return totals.select(
        "cuarto",
        "year",
        "ip_recaudado",
        "ild_recaudado",
        cp_share_ratio().alias("ip_sobre_ild_pct"),
        run_time(run_ts).alias("create_dttm"),
    ).orderBy(F.col("year").asc_nulls_last(), F.col("cuarto").asc_nulls_last())
