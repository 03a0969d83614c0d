"""The load-control table: one row per model with its latest run window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tesoro.schemas import LOAD_CONTROL_SCHEMA

RUNS_SCHEMA = StructType(
    [
        StructField("model_name", StringType(), False),
        StructField("start_time", TimestampType(), True),
    ]
)

DEFAULT_START = datetime(2000, 1, 1, tzinfo=timezone.utc)


def _utc_text(ts, session_zone: str, fmt: str):
    """Render an instant as UTC wall-clock text, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(ts, session_zone), fmt)


def runs_frame(spark: SparkSession, runs: Sequence[tuple[str, datetime]]) -> DataFrame:
    """A DataFrame of ``(model_name, start_time)`` runs, made of literals, so it takes no Python worker."""
    if not runs:
        return spark.createDataFrame([], RUNS_SCHEMA)
    rows = [F.struct(F.lit(model).alias("model_name"), F.lit(start).cast("timestamp").alias("start_time")) for model, start in runs]
    return spark.range(1).select(F.inline(F.array(*rows)))


def record_loads(control: DataFrame, runs: DataFrame, now: datetime) -> DataFrame:
    """Upsert one row per run: its start time, with end and update time ``now``.

    Models without a run keep their row; run models missing from the table are
    inserted. Names match exactly, and no history is kept. ``runs`` holds one
    row per model (its latest start) and is built from a short list of model
    runs, so their names fit in one value: the upsert is a filter and a union, with
    no shuffle of the control table. A broadcast takes 32 MB of Spark's driver however
    short the list, which adds up over many loads.
    """
    now_col = F.lit(now).cast("timestamp")
    latest = runs.select("model_name", "start_time")
    ran = F.array_contains(latest.select(F.collect_set("model_name")).scalar(), F.col("model_name"))
    kept = control.select(*LOAD_CONTROL_SCHEMA.fieldNames()).where(~F.coalesce(ran, F.lit(False)))
    updated = latest.select(
        "model_name",
        F.col("start_time").cast("timestamp").alias("start_time"),
        now_col.alias("end_time"),
        now_col.alias("last_updated"),
    )
    return kept.unionByName(updated)


def last_load_windows(control: DataFrame, models: DataFrame, now: datetime) -> DataFrame:
    """Per requested model: latest start and latest end as ``yyyy-MM-dd HH:mm:ss`` text.

    A model never loaded starts at 2000-01-01 00:00:00 UTC; a missing or NULL
    end defaults to ``now``. Times are rendered in UTC whatever the session
    time zone, truncated to the second.
    """
    session_zone = control.sparkSession.conf.get("spark.sql.session.timeZone")
    windows = control.groupBy("model_name").agg(
        F.max("start_time").alias("_start"),
        F.max("end_time").alias("_end"),
    )
    fmt = "yyyy-MM-dd HH:mm:ss"
    return (
        models.select("model_name")
        .distinct()
        .join(windows, "model_name", "left")
        .select(
            "model_name",
            _utc_text(F.coalesce(F.col("_start"), F.lit(DEFAULT_START).cast("timestamp")), session_zone, fmt).alias(
                "start_time"
            ),
            _utc_text(F.coalesce(F.col("_end"), F.lit(now).cast("timestamp")), session_zone, fmt).alias("end_time"),
        )
    )
