"""Analytical reports built on the staged and conformed ledgers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesoro.operators.aggregates import conditional_sum
from tesoro.operators.incremental import WATERMARK_FLOOR
from tesoro.operators.slices import earmarked_condition, non_earmarked_condition, section_group

EXECUTION_COLUMNS = ("aprobado", "ampliaciones_reducciones", "modificado", "devengado", "pagado", "subejercicio")


def spending_execution_by_section(conformed: DataFrame) -> DataFrame:
    """Budget execution per calendar year and section as stored."""
    return conformed.groupBy(F.year("fecha").cast("int").alias("year"), "seccion").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(c).cast("decimal(30,2)").alias(c) for c in EXECUTION_COLUMNS],
    )


def earmarked_share_by_quarter(conformed: DataFrame) -> DataFrame:
    """Per quarter label: amended non-earmarked and earmarked totals and the earmarked share.

    One scan and one aggregation over the classified rows (NULL sections are
    excluded); the two slices become conditional sums instead of a join.
    """
    totals = (
        conformed.filter(F.col("seccion").isNotNull())
        .groupBy("cuarto")
        .agg(
            conditional_sum(non_earmarked_condition(), "modificado").cast("decimal(30,2)").alias("non_earmarked"),
            conditional_sum(earmarked_condition(), "modificado").cast("decimal(30,2)").alias("earmarked"),
        )
    )
    both = F.col("non_earmarked") + F.col("earmarked")
    return totals.select(
        "cuarto",
        "non_earmarked",
        "earmarked",
        F.when(both != 0, F.col("earmarked").cast("double") / both.cast("double") * F.lit(100.0)).alias(
            "earmarked_pct"
        ),
    )


def expenditure_edition_reconciliation(regular: DataFrame, cp: DataFrame) -> DataFrame:
    """Amended and paid totals per year and section group, regular against CP.

    Both conformed editions are aggregated first (one row per group), then
    matched with a NULL-safe full outer join on (year, group).
    """

    def totals(df: DataFrame, suffix: str) -> DataFrame:
        return df.groupBy(
            F.year("fecha").cast("int").alias("year"), section_group().alias("section_group")
        ).agg(
            F.sum("modificado").cast("decimal(30,2)").alias(f"modificado_{suffix}"),
            F.sum("pagado").cast("decimal(30,2)").alias(f"pagado_{suffix}"),
        )

    left = totals(regular, "regular").withColumnsRenamed({"year": "_y1", "section_group": "_g1"})
    right = totals(cp, "cp").withColumnsRenamed({"year": "_y2", "section_group": "_g2"})
    joined = left.join(
        right, F.col("_y1").eqNullSafe(F.col("_y2")) & (F.col("_g1") == F.col("_g2")), "full_outer"
    )
    return joined.select(
        F.coalesce("_y1", "_y2").alias("year"),
        F.coalesce("_g1", "_g2").alias("section_group"),
        "modificado_regular",
        "modificado_cp",
        (F.col("modificado_cp") - F.col("modificado_regular")).cast("decimal(31,2)").alias("modificado_diff"),
        "pagado_regular",
        "pagado_cp",
    )


def revenue_edition_reconciliation(regular_share: DataFrame, cp_annual_share: DataFrame) -> DataFrame:
    """IP and ILD per year, regular (YEAR rows) against CP, NULL year included."""
    left = regular_share.filter(F.col("grain") == "YEAR").select(
        F.col("year").alias("_y1"),
        F.col("ip_recaudado").alias("ip_regular"),
        F.col("ild_recaudado").alias("ild_regular"),
    )
    right = cp_annual_share.select(
        F.col("year").alias("_y2"),
        F.col("ip_recaudado").alias("ip_cp"),
        F.col("ild_recaudado").alias("ild_cp"),
    )
    joined = left.join(right, F.col("_y1").eqNullSafe(F.col("_y2")), "full_outer")
    return joined.select(
        F.coalesce("_y1", "_y2").cast("int").alias("year"),
        "ip_regular",
        "ip_cp",
        (F.col("ip_cp") - F.col("ip_regular")).cast("decimal(38,0)").alias("ip_diff"),
        "ild_regular",
        "ild_cp",
        (F.col("ild_cp") - F.col("ild_regular")).cast("decimal(38,0)").alias("ild_diff"),
    )


def revenue_quarter_label_conflicts(staged: DataFrame) -> DataFrame:
    """Quarter labels whose dated rows fall in more than one calendar year."""
    return (
        staged.filter(F.col("cuarto").isNotNull() & F.col("fecha").isNotNull())
        .groupBy("cuarto")
        .agg(
            F.count_distinct(F.year("fecha")).alias("n_years"),
            F.min(F.year("fecha")).cast("int").alias("first_year"),
            F.max(F.year("fecha")).cast("int").alias("last_year"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.col("n_years") > 1)
    )


def revenue_restatements(staged_with_runs: DataFrame, key: str = "surrogate_key") -> DataFrame:
    """Keys delivered in two or more load runs: first and last delivered values.

    Rows are first reduced to one per (key, run) with the largest amount and
    date of that run, then to one per key with ``min_by``/``max_by`` over the
    run, so no key's rows are ever gathered in one place.
    """
    per_run = (
        staged_with_runs.filter(F.col(key).isNotNull())
        .groupBy(key, "_load_run")
        .agg(
            F.max("recaudado").alias("recaudado"),
            F.max("fecha").alias("fecha"),
            F.count(F.lit(1)).alias("_rows"),
        )
    )
    values = F.struct("fecha", "recaudado")
    return (
        per_run.groupBy(key)
        .agg(
            F.min("_load_run").alias("first_run"),
            F.max("_load_run").alias("last_run"),
            F.min_by(values, "_load_run").alias("_first"),
            F.max_by(values, "_load_run").alias("_last"),
            F.sum("_rows").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("_runs"),
        )
        .filter(F.col("_runs") >= 2)
        .select(
            key,
            "first_run",
            "last_run",
            F.col("_first.fecha").alias("first_fecha"),
            F.col("_last.fecha").alias("last_fecha"),
            F.col("_first.recaudado").alias("first_recaudado"),
            F.col("_last.recaudado").alias("last_recaudado"),
            "n_rows",
        )
    )


def load_run_watermarks(
    staged_with_runs: DataFrame,
    date_col: str = "fecha",
    floor: date = WATERMARK_FLOOR,
) -> DataFrame:
    """Per load run: its load time and the date watermark that run-by-run loading applies.

    Load k is applied at ``T_k``, the run's latest ``_extracted_at``. The first
    load takes every row; load k > 1 keeps rows dated strictly after the
    target's latest date. Kept rows only raise that maximum, so it is the
    running maximum of the runs' dates from the first run that put a dated row
    into the target (the first run itself if it has any date, else the first
    later run with a date after the floor); before that run the floor holds.
    Computed over one row per run, so the unpartitioned window is tiny.
    """
    per_run = staged_with_runs.groupBy("_load_run").agg(
        F.max("_extracted_at").alias("run_time"),
        F.max(date_col).alias("_max_date"),
        F.max(F.when(F.col(date_col) > F.lit(floor).cast("date"), F.col(date_col))).alias("_max_after_floor"),
    )
    ordered = Window.orderBy("_load_run")
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_run = F.min("_load_run").over(everything)
    seeds = F.when(
        ((F.col("_load_run") == first_run) & F.col("_max_date").isNotNull())
        | ((F.col("_load_run") != first_run) & F.col("_max_after_floor").isNotNull()),
        F.col("_load_run"),
    )
    with_start = per_run.withColumn("_start", F.min(seeds).over(everything))
    running = F.max(F.when(F.col("_load_run") >= F.col("_start"), F.col("_max_date"))).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_max = with_start.withColumn("_target_max", running)
    prior = F.lag("_target_max", 1).over(ordered)
    return with_max.select(
        "_load_run",
        "run_time",
        F.when(F.col("_load_run") == first_run, F.lit(None).cast("date"))
        .otherwise(F.coalesce(prior, F.lit(floor).cast("date")))
        .alias("watermark"),
    )


def revenue_watermark_losses(staged_with_runs: DataFrame, date_col: str = "fecha") -> DataFrame:
    """Staged rows of later loads that the strict date watermark skipped.

    ``reason`` is ``null_date``, ``same_day`` (dated on the watermark) or
    ``back_dated``. The per-run watermarks are one row per run.
    """
    marks = load_run_watermarks(staged_with_runs, date_col).filter(F.col("watermark").isNotNull())
    lost = staged_with_runs.join(F.broadcast(marks.select("_load_run", "watermark")), "_load_run", "inner").filter(
        F.col(date_col).isNull() | (F.col(date_col) <= F.col("watermark"))
    )
    reason = (
        F.when(F.col(date_col).isNull(), F.lit("null_date"))
        .when(F.col(date_col) == F.col("watermark"), F.lit("same_day"))
        .otherwise(F.lit("back_dated"))
    )
    return lost.select(
        "_load_run",
        "_loader_id",
        "surrogate_key",
        F.col(date_col).alias("fecha"),
        "watermark",
        reason.alias("reason"),
    )


def ledger_of(model: str) -> str:
    """The raw ledger that a model is built from, by the model's name."""
    kind = next((k for k in ("balance", "revenue") if k in model), "expenditure")
    return f"{kind}_ledger" + ("_cp" if model.endswith("_cp") else "")


def models_due_for_reload(control: DataFrame, ledgers: Mapping[str, DataFrame], models: Sequence[str]) -> DataFrame:
    """For each model, the rows its raw ledger received after the start of its last finished load.

    A model's ledger follows from its name. A model without a load-control row,
    or whose last load never ended, counts every row since 2000.
    """
    spark = control.sparkSession
    names = spark.createDataFrame([(m, ledger_of(m)) for m in models], "model_name string, ledger string")
    started = control.where("end_time is not null").select("model_name", "start_time")
    never = F.lit("2000-01-01 00:00:00").cast("timestamp")
    wanted = names.join(started, "model_name", "left").select("model_name", "ledger", F.coalesce("start_time", never).alias("last_start"))
    # Each ledger shrinks to one row for each time of extraction before it meets the models.
    arrived = None
    for name, rows in ledgers.items():
        part = rows.groupBy(F.lit(name).alias("ledger"), "_load_run", "_extracted_at").agg(F.count(F.lit(1)).alias("n"))
        arrived = part if arrived is None else arrived.unionByName(part)
    pending = F.col("_extracted_at") > F.col("last_start")
    return (
        wanted.join(arrived, "ledger", "left")
        .groupBy("model_name", "ledger", "last_start")
        .agg(
            F.coalesce(F.sum(F.when(pending, F.col("n"))), F.lit(0)).cast("bigint").alias("n_pending_rows"),
            F.count_distinct(F.when(pending, F.col("_load_run"))).alias("n_pending_runs"),
        )
        .withColumn("is_due", F.col("n_pending_rows") > 0)
    )
