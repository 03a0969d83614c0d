"""What stands behind published figures: their drivers, distortions, gaps and changes."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesoro.functions import fold_label
from tesoro.functions.labels import plain_label
from tesoro.operators.aggregates import annual_total_with_coverage, quarterly_balance
from tesoro.operators.history import entry_versions
from tesoro.operators.indicators import (
    CP_ILD_CONCEPTS,
    CP_IP_CONCEPTS,
    REGULAR_ILD_SECTION,
    REGULAR_IP_CONCEPTS,
    own_revenue_share,
    own_revenue_share_annual_cp,
    own_revenue_share_quarterly_cp,
    real_spending_growth,
    regular_categories,
)
from tesoro.operators.slices import earmarked_condition, non_earmarked_condition, non_earmarked_spending
from tesoro.operators.staging import conform_expenditure, stage_balance, stage_expenditure, stage_revenue

MONEY = "decimal(38,2)"


def spending_growth_drivers(spending: DataFrame, rates: DataFrame, offset: int = 5) -> DataFrame:
    """How much each budget code added to the real growth of non-earmarked spending.

    One row for each year that has a growth rate and each code with rows in that
    year or ``offset`` years before. The earlier spending is brought to the year's
    prices with the indicator's own factor. ``share_of_change_pct`` is the code's part of
    the whole real change; it is NULL if nothing changed on the whole.
    """
    growth = real_spending_growth(spending, rates, offset=offset).where("adjusted_rate_4yr is not null")
    before = F.col("gne_x_minus_5").cast("double") * F.col("cum_infl_factor_x")
    years = growth.select("year", F.col("cum_infl_factor_x").alias("_factor"), (F.col("gne_x").cast("double") - before).alias("_change"))

    nothing = F.lit(0).cast("decimal(30,2)")
    spent = F.coalesce(F.sum("modificado"), nothing).cast("decimal(30,2)")
    by_code = spending.where("fecha is not null").groupBy(F.year("fecha").alias("_year"), "codigo").agg(spent.alias("_spent"))
    # A year's spending counts for the year itself and, as the earlier one, for a later year.
    as_now = F.struct(F.col("_year").alias("year"), F.col("_spent").alias("now"), nothing.alias("before"))
    as_before = F.struct((F.col("_year") + offset).alias("year"), nothing.alias("now"), F.col("_spent").alias("before"))
    total = lambda column: F.sum(column).cast("decimal(30,2)")
    real_before = F.col("spent_x_minus_5").cast("double") * F.col("_factor")
    return (
        by_code.select("codigo", F.inline(F.array(as_now, as_before)))
        .join(years, "year")
        .groupBy("year", "codigo", "_factor", "_change")
        .agg(total("now").alias("spent_x"), total("before").alias("spent_x_minus_5"))
        .withColumn("spent_x_minus_5_real", real_before)
        .withColumn("real_change", F.col("spent_x").cast("double") - F.col("spent_x_minus_5_real"))
        .withColumn("share_of_change_pct", F.when(F.col("_change") != 0, F.col("real_change") / F.col("_change") * 100))
        .drop("_factor", "_change")
    )


def overstated_totals(revenue: DataFrame, spending: DataFrame, balance: DataFrame) -> DataFrame:
    """What records sent twice and replaced revenue versions add to each year's totals.

    ``revenue`` is staged, ``spending`` conformed; all three ledgers have ``_loader_id``,
    in which copies are equal, and revenue has ``_load_run``. ``published`` less
    ``from_copies`` and ``from_old_versions`` is ``corrected``.
    """

    def records(ledger: DataFrame, date: str, amounts: Mapping[str, Column], *keep: str) -> DataFrame:
        """Each record once, with its number of copies; an amount is NULL where its measure doesn't count the record."""
        columns = [date, *keep, *amounts]
        rows = ledger.select("_loader_id", date, *keep, *[amount.cast(MONEY).alias(name) for name, amount in amounts.items()])
        once = rows.groupBy("_loader_id").agg(F.count("*").alias("copies"), F.first(F.struct(*columns)).alias("record"))
        return once.select("_loader_id", "copies", "record.*")

    def by_year(found: DataFrame, date: str, measures: Mapping[str, Column], current: Column) -> DataFrame:
        each = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("amount")) for name in measures])
        total = lambda amount: F.sum(amount).cast(MONEY)
        return (
            found.select(F.year(date).alias("year"), "copies", current.alias("current"), F.inline(each))
            .where("amount is not null")
            .groupBy("measure", "year")
            .agg(
                total(F.col("amount") * F.col("copies")).alias("published"),
                total(F.col("amount") * (F.col("copies") - 1)).alias("from_copies"),
                total(F.when(F.col("current"), 0).otherwise(F.col("amount"))).alias("from_old_versions"),
                total(F.when(F.col("current"), F.col("amount")).otherwise(0)).alias("corrected"),
            )
        )

    counted = lambda rule, column: F.when(rule, F.coalesce(F.col(column), F.lit(0)))
    own = {name: counted(rule, "recaudado") for name, rule in regular_categories().items()}
    slices = {"non_earmarked": counted(non_earmarked_condition(), "modificado"), "earmarked": counted(earmarked_condition(), "modificado")}
    lines = {"total_balance": counted(F.lit(True), "amount")}
    parts = [
        by_year(entry_versions(records(revenue, "fecha", own, "_load_run", "surrogate_key")), "fecha", own, F.col("is_current")),
        by_year(records(spending, "fecha", slices), "fecha", slices, F.lit(True)),
        by_year(records(balance, "full_date", lines), "full_date", lines, F.lit(True)),
    ]
    return reduce(DataFrame.unionByName, parts)


#: For each revenue ledger the column and the labels by which the indicators find own-source (IP) and freely disposable (ILD) revenue.
LABEL_RULES = {
    "revenue_ledger": {"IP": ("concepto", REGULAR_IP_CONCEPTS), "ILD": ("seccion", (REGULAR_ILD_SECTION,))},
    "revenue_ledger_cp": {"IP": ("concepto", CP_IP_CONCEPTS), "ILD": ("concepto", CP_ILD_CONCEPTS)},
}


def revenue_missed_by_spelling(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue whose label differs from an indicator's only in accents or white space, so that the indicator misses it.

    ``staged`` has the staged revenue ledgers by the names in LABEL_RULES.
    """
    parts = []
    for ledger, rows in staged.items():
        # First one row for each year and pair of labels, so few labels are compared.
        labelled = rows.groupBy(F.year("fecha").alias("year"), "seccion", "concepto").agg(
            F.count("*").alias("n"), F.sum(F.coalesce("recaudado", F.lit(0))).alias("amount")
        )
        found = []
        for rule, (column, labels) in LABEL_RULES[ledger].items():
            meant = F.coalesce(*[F.when(plain_label(column) == plain_label(F.lit(label)), F.lit(label)) for label in labels])
            missed = F.when(~fold_label(column).isin(*labels), meant)
            found.append(F.struct(F.lit(rule).alias("rule"), F.col(column).alias("label"), missed.alias("rule_label")))
        parts.append(
            labelled.select(F.lit(ledger).alias("ledger"), "year", "n", "amount", F.inline(F.array(*found)))
            .where("rule_label is not null")
            .groupBy("ledger", "year", "rule", "label", "rule_label")
            .agg(F.sum("n").alias("n_rows"), F.sum("amount").cast("decimal(38,0)").alias("missed_recaudado"))
        )
    return reduce(DataFrame.unionByName, parts)


def published_totals(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every yearly and quarterly total that the marts would publish from these raw ledgers.

    One row for each ``mart``, ``grain``, ``period`` (a year or quarter label as text) and ``measure``.
    """

    def totals(mart: DataFrame, name: str, grain: str | Column, period: str | Column, *measures: str) -> DataFrame:
        each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(MONEY).alias("total")) for m in measures])
        grain, period = (F.lit(grain) if isinstance(grain, str) else grain), (F.col(period) if isinstance(period, str) else period)
        return mart.select(F.lit(name).alias("mart"), grain.alias("grain"), period.cast("string").alias("period"), F.inline(each))

    shares = ("ip_recaudado", "ild_recaudado")
    spending = non_earmarked_spending(conform_expenditure(stage_expenditure(raw["expenditure_ledger"])))
    growth = annual_total_with_coverage(spending).where("year is not null").withColumnRenamed("gne", "gne_x")
    regular, cp = stage_revenue(raw["revenue_ledger"]), stage_revenue(raw["revenue_ledger_cp"])
    parts = [
        totals(quarterly_balance(stage_balance(raw[f"balance_ledger{cp_or_not}"])), f"mart_budget_balance_quarterly{cp_or_not}", "QUARTER", "year_quarter", "total_balance_presupuestario")
        for cp_or_not in ("", "_cp")
    ]
    parts += [
        totals(growth, "mart_real_spending_growth", "YEAR", "year", "gne_x"),
        totals(own_revenue_share(regular), "mart_own_revenue_share", F.col("grain"), F.when(F.col("grain") == "YEAR", F.col("year").cast("string")).otherwise(F.col("cuarto")), *shares),
        totals(own_revenue_share_annual_cp(cp), "mart_own_revenue_share_annual_cp", "YEAR", "year", *shares),
        totals(own_revenue_share_quarterly_cp(cp), "mart_own_revenue_share_quarterly_cp", "QUARTER", "cuarto", *shares),
    ]
    return reduce(DataFrame.unionByName, parts)


def published_figure_changes(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Published totals that the newest load run of any ledger added or changed."""
    newest = reduce(DataFrame.union, [ledger.agg(F.max("_load_run").alias("run")) for ledger in raw.values()]).agg(F.max("run")).first()[0]
    earlier = {name: ledger.where(F.col("_load_run") < F.lit(newest)) for name, ledger in raw.items()}
    both = published_totals(earlier).withColumn("after", F.lit(False)).unionByName(published_totals(raw).withColumn("after", F.lit(True)))
    return (
        both.groupBy("mart", "grain", "period", "measure")
        .agg(
            F.max(F.when(~F.col("after"), F.col("total"))).alias("before_total"),
            F.max(F.when(F.col("after"), F.col("total"))).alias("after_total"),
            F.every("after").alias("is_new"),
        )
        .where(F.col("is_new") | ~F.col("before_total").eqNullSafe(F.col("after_total")))
        .select("mart", "grain", "period", "measure", "before_total", "after_total", (F.col("after_total") - F.col("before_total")).cast(MONEY).alias("change"), "is_new")
    )
