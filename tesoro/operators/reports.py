"""Reports that bring several ledgers, or several load runs, together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesoro.functions import fold_label
from tesoro.operators.history import entry_versions
from tesoro.operators.indicators import REGULAR_ILD_SECTION, own_revenue_share, regular_categories, regular_share_ratio
from tesoro.operators.slices import earmarked_condition, non_earmarked_condition


def with_price_factor(years: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``price_factor``, which turns pesos of ``year`` into pesos of the last year in ``rates``.

    It is NULL for later years and where a rate in between is missing.
    """
    # One row per year, so the whole rate table fits one array.
    by_year = rates.agg(F.array_sort(F.collect_set(F.struct("year", "inflation")))).scalar()
    later = F.filter("_rates", lambda rate: rate["year"] > F.col("year"))
    product = F.aggregate("_later", F.lit(1.0), lambda factor, rate: factor * (1 + rate["inflation"]))
    complete = F.size("_later") == F.array_max("_rates")["year"] - F.col("year")
    return years.withColumn("_rates", by_year).withColumn("_later", later).withColumn("price_factor", F.when(complete, product)).drop("_rates", "_later")


def annual_fiscal_report(revenue: DataFrame, spending: DataFrame, balance: DataFrame, rates: DataFrame) -> DataFrame:
    """Own-source revenue, spending by slice and budget balance per year, also in the last rated year's pesos.

    ``revenue`` is staged, ``spending`` and ``balance`` are conformed. Every year
    of any of their dates has a row; totals are NULL where a source has none.
    """
    amount = lambda condition: F.sum(F.when(condition, F.col("modificado"))).cast("decimal(30,2)")
    parts = [
        own_revenue_share(revenue).where("grain = 'YEAR'").select("year", "ip_recaudado", "ild_recaudado", "ip_sobre_ild_pct"),
        spending.groupBy(F.year("fecha").alias("year")).agg(
            amount(non_earmarked_condition()).alias("non_earmarked"), amount(earmarked_condition()).alias("earmarked")
        ),
        balance.groupBy(F.year("full_date").alias("year")).agg(F.sum("amount").cast("decimal(30,2)").alias("total_balance")),
    ]
    totals = reduce(lambda left, right: left.join(right, "year", "full"), [part.where("year is not null") for part in parts])
    real = {"ild_real": "ild_recaudado", "non_earmarked_real": "non_earmarked", "earmarked_real": "earmarked", "balance_real": "total_balance"}
    return (
        with_price_factor(totals, rates)
        .withColumns({name: F.col(nominal).cast("double") * F.col("price_factor") for name, nominal in real.items()})
        .orderBy("year")
    )


#: Balance lines whose details are in the revenue ledger, by folded section.
REVENUE_LINES = {"A1": REGULAR_ILD_SECTION, "A2": "TRANSFERENCIAS FEDERALES ETIQUETADAS"}
#: Balance sublabels with the revenue and the spending column that they sum up.
STAGES = {
    "Estimado o aprobado": ("estimado", "aprobado"),
    "Devengado": ("devengado", "devengado"),
    "Recaudado o pagado": ("recaudado", "pagado"),
}


def balance_against_ledgers(balance: DataFrame, revenue: DataFrame, spending: DataFrame) -> DataFrame:
    """Published balance lines beside the sums of the ledgers that they summarise, per quarter and stage.

    ``revenue`` is staged, ``spending`` and ``balance`` are conformed. Outgoings
    are negative in the balance and compared with their sign turned.
    """
    line = F.regexp_extract("concept", r"^(A1|A2|B1|B2)\.", 1)
    key = lambda date: (F.year(date).alias("year"), F.quarter(date).alias("quarter"))
    money = "decimal(38,2)"
    reported = (
        balance.withColumn("line", line)
        .where((F.col("line") != "") & F.col("sublabel").isin(*STAGES))
        .groupBy(*key("full_date"), "line", F.col("sublabel").alias("stage"))
        .agg(F.sum("amount").alias("total"))
        .select("year", "quarter", "line", "stage", F.when(F.col("line").startswith("B"), -F.col("total")).otherwise(F.col("total")).cast(money).alias("reported"), F.lit(None).cast(money).alias("detailed"))
    )

    def detailed(ledger: DataFrame, line: Column, side: int) -> DataFrame:
        sums = [F.sum(columns[side]).cast(money).alias(stage) for stage, columns in STAGES.items()]
        return (
            ledger.withColumn("line", line)
            .where("line is not null")
            .groupBy(*key("fecha"), "line")
            .agg(*sums)
            .unpivot(["year", "quarter", "line"], list(STAGES), "stage", "detailed")
            .select("year", "quarter", "line", "stage", F.lit(None).cast(money).alias("reported"), "detailed")
        )

    section = fold_label(F.col("seccion"))
    revenue_line = F.coalesce(*[F.when(section == label, name) for name, label in REVENUE_LINES.items()])
    spending_line = F.when(non_earmarked_condition(), "B1").when(earmarked_condition(), "B2")
    return (
        reported.union(detailed(revenue, revenue_line, 0))
        .union(detailed(spending, spending_line, 1))
        .groupBy("year", "quarter", "line", "stage")
        .agg(F.sum("reported").cast(money).alias("reported"), F.sum("detailed").cast(money).alias("detailed"))
        .withColumn("difference", (F.col("reported") - F.col("detailed")).cast(money))
    )


def own_revenue_share_revisions(staged: DataFrame) -> DataFrame:
    """Each year's own-source revenue share as known after each load run, and its change since the run before.

    ``staged`` is staged revenue with ``_loader_id`` and ``_load_run``. An entry
    counts with its last version delivered so far.
    """
    money = "decimal(38,0)"
    amounts = {name: F.when(rule, F.col("recaudado")) for name, rule in regular_categories().items()}
    amounts = [F.coalesce(amount, F.lit(0)).cast(money).alias(name) for name, amount in amounts.items()]
    versions = entry_versions(staged.select("_loader_id", "_load_run", "surrogate_key", "fecha", *amounts)).withColumn("year", F.year("fecha"))

    # A version adds its amounts in its own run and takes them back in the run that replaces it.
    came = versions.select("year", F.col("valid_from_run").alias("run"), F.lit(1).alias("n"), "ip_recaudado", "ild_recaudado")
    went = versions.where("valid_to_run is not null").select(
        "year", "valid_to_run", F.lit(-1), (-F.col("ip_recaudado")).cast(money), (-F.col("ild_recaudado")).cast(money)
    )
    columns = ("n", "ip_recaudado", "ild_recaudado")
    changes = came.union(went).groupBy("year", "run").agg(*[F.sum(c).alias(c) for c in columns])

    by_run = Window.partitionBy("year").orderBy("run")
    runs = staged.agg(F.array_sort(F.collect_set("_load_run"))).scalar()
    known = (
        changes.select("year", "run", F.lead("run").over(by_run).alias("until"), *[F.sum(c).over(by_run).alias(c) for c in columns])
        .where("n > 0")
        .withColumn("runs", runs)
        .withColumn("as_of_run", F.explode(F.expr("filter(runs, r -> r >= run and (until is null or r < until))")))
        .withColumn("place", F.array_position("runs", F.col("as_of_run")))
    )
    by_report = Window.partitionBy("year").orderBy("as_of_run")
    follows = F.lag("place").over(by_report) == F.col("place") - 1
    change = lambda c: F.when(follows, F.col(c) - F.lag(c).over(by_report)).cast(money)
    return known.select(
        "as_of_run",
        "year",
        F.col("ip_recaudado").cast(money).alias("ip_recaudado"),
        F.col("ild_recaudado").cast(money).alias("ild_recaudado"),
        regular_share_ratio().alias("ip_sobre_ild_pct"),
        change("ip_recaudado").alias("ip_change"),
        change("ild_recaudado").alias("ild_change"),
    )
