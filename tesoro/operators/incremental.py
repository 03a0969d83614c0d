"""Incremental loading: date watermark, widening and upsert by key.

These are pure functions from DataFrames to DataFrames; writing the result
and recording the load are the caller's job (see ``tesoro.plans.replay``).
Plain Parquet has no ``MERGE``, so an upsert produces the whole new target. A table
that is loaded again and again is better kept as the rows that each load
accepted: ``accepted_rows`` gives what a load adds, and ``rows_after_loads``
what the table then holds, which is what upserting load by load would give.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WATERMARK_FLOOR = date(2000, 1, 1)


class UpsertConflict(RuntimeError):
    """Several batch rows match one target row (named in the raised Spark error)."""


def watermark(target: DataFrame, col: str = "fecha", floor: date = WATERMARK_FLOOR) -> Column:
    """The target's latest value of ``col`` (or ``floor``) as a scalar subquery."""
    return target.select(F.coalesce(F.max(col), F.lit(floor).cast("date"))).scalar()


def rows_after_watermark(
    source: DataFrame,
    target: DataFrame,
    col: str = "fecha",
    floor: date = WATERMARK_FLOOR,
) -> DataFrame:
    """Source rows strictly later than the target's latest ``col``.

    Rows dated on the watermark itself, earlier (late, back-dated rows) or
    NULL never pass: such corrections wait for a full refresh. The bound is a
    scalar subquery that Spark evaluates once.
    """
    return source.filter(F.col(col) > watermark(target, col, floor))


def append_new_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Widen ``target`` with the columns only ``batch`` has, NULL on old rows.

    Names match case-insensitively; the target's columns keep their order and
    the new ones follow in the batch's order. No column is ever dropped.
    """
    have = {c.lower() for c in target.columns}
    extra = [f for f in batch.schema.fields if f.name.lower() not in have]
    if not extra:
        return target
    return target.withColumns({f.name: F.lit(None).cast(f.dataType) for f in extra})


def _align(batch: DataFrame, columns: Sequence[str], types: dict) -> DataFrame:
    """``batch`` in the target's column order; columns it lacks become NULL."""
    have = {c.lower(): c for c in batch.columns}
    return batch.select(
        *[
            (F.col(have[c.lower()]).cast(types[c]) if c.lower() in have else F.lit(None).cast(types[c])).alias(c)
            for c in columns
        ]
    )


def _all_present(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str] = (),
) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``; returns the merged target.

    A batch row matches the target rows with the same non-NULL keys. Matched
    target rows take every column that the batch has from the batch row, except
    those in ``preserve``. Batch rows that match nothing - including rows with a NULL
    key and repeated unmatched rows - are inserted. Nothing is deleted.

    If two batch rows match one target row, computing the result fails with
    an error naming the conflict (``raise_error`` inside the merge), so a
    writer commits nothing and the previous table version stays current.

    Plan: the batch is reduced to one row per key with its row count, the
    target is left-joined to it (the only join that touches whole target
    rows; adaptive execution broadcasts the reduced batch when it is small
    and splits skewed keys otherwise), and the inserts are the batch rows
    anti-joined to the target's distinct keys.
    """
    keys = list(keys)
    columns = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    aligned = _align(batch, columns, types)
    delivered = {c.lower() for c in batch.columns}
    payload = [c for c in columns if c not in keys and c not in preserve and c.lower() in delivered]
    keyed = _all_present(keys)

    per_key = (
        aligned.filter(keyed)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_batch_rows"),
            F.first(F.struct(F.lit(True).alias("_matched"), *payload)).alias("_new"),
        )
    )
    conflict = F.raise_error(
        F.concat(F.lit(f"{UpsertConflict.__name__}: several batch rows match the target row with key "),
                 F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    )
    # In a filter, the check holds for every action, whichever columns it reads.
    single = F.when(F.coalesce("_batch_rows", F.lit(1)) == 1, True).otherwise(conflict.cast("boolean"))
    updated = (
        target.filter(keyed)
        .join(per_key, keys, "left")
        .filter(single)
        .select(*[F.when(F.col("_new._matched"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in payload else F.col(c) for c in columns])
    )
    # Distinct keys are deduplicated map-side first, so a key repeated on many
    # target rows reaches the anti-join as one row.
    target_keys = target.select(*keys).filter(keyed).distinct()
    inserted = aligned.filter(keyed).join(target_keys, keys, "left_anti")
    # Rows without a key match nothing and take part in no join.
    return updated.unionByName(inserted).unionByName(target.filter(~keyed)).unionByName(aligned.filter(~keyed))


def load_counts(
    staged: DataFrame,
    target: DataFrame | None,
    key: str = "surrogate_key",
    date_col: str = "fecha",
    floor: date = WATERMARK_FLOOR,
) -> DataFrame:
    """What a load of ``staged`` does to ``target``, as one row.

    ``watermark`` (NULL without a target), ``n_kept`` rows after it, ``n_matched``
    of them whose key the target has, ``n_updated`` target rows that these
    replace, and ``n_conflicts``: keys of the target that several rows match.
    """
    if target is None:
        target, kept, bound = staged.limit(0), staged, F.lit(None).cast("date")
    else:
        kept, bound = rows_after_watermark(staged, target, date_col, floor), watermark(target, date_col, floor)
    # Both sides are counted by key first, so a frequent key is one row in the join.
    batch = kept.groupBy(key).agg(F.count("*").alias("n"))
    held = target.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n_held"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    return (
        batch.join(held, key, "left")
        .agg(
            total("n").alias("n_kept"),
            total(F.when(F.col("n_held") > 0, F.col("n"))).alias("n_matched"),
            total("n_held").alias("n_updated"),
            F.count_if((F.col("n_held") > 0) & (F.col("n") > 1)).alias("n_conflicts"),
        )
        .withColumn("watermark", bound)
    )


def load_revenue_incrementally(
    staged: DataFrame,
    target: DataFrame | None,
    run_ts,
    full_refresh: bool = False,
    key: str = "surrogate_key",
    date_col: str = "fecha",
    ts_col: str = "create_dttm",
    floor: date = WATERMARK_FLOOR,
) -> DataFrame:
    """One incremental load of staged revenue into the intermediate table.

    With no target (or ``full_refresh``) every staged row is loaded. Otherwise
    the rows after the date watermark are stamped with the load time, the
    target is widened with new batch columns, and the rows are upserted by
    key, keeping each matched row's original load time.
    """
    from tesoro.operators.staging import stamp_audit

    if target is None or full_refresh:
        return stamp_audit(staged, run_ts, ts_col)
    kept = stamp_audit(rows_after_watermark(staged, target, date_col, floor), run_ts, ts_col)
    widened = append_new_columns(target, kept)
    return upsert_by_key(widened, kept, [key], preserve=[ts_col])


# Columns that accepted rows carry beside their own: the load's number, whether the row
# replaces rows of earlier loads with its key, and the columns that the load brought.
LOAD_COLUMNS = ("_load", "_replaces", "_brought")


def first_rows(batch: DataFrame, load: int, run_ts, ts_col: str = "create_dttm") -> DataFrame:
    """What a table's first or full load adds: all rows of ``batch``."""
    from tesoro.operators.staging import stamp_audit

    brought = F.array(*map(F.lit, batch.columns))
    return stamp_audit(batch, run_ts, ts_col).withColumns({"_load": F.lit(load), "_replaces": F.lit(False), "_brought": brought})


def accepted_rows(
    accepted: DataFrame,
    batch: DataFrame,
    latest: date | None,
    load: int,
    run_ts,
    key: str = "surrogate_key",
    date_col: str = "fecha",
    ts_col: str = "create_dttm",
    floor: date = WATERMARK_FLOOR,
) -> DataFrame:
    """What one more load adds to the rows accepted so far.

    Rows dated after ``latest``, the latest date accepted so far, are kept. Those whose
    key an earlier load has are marked as replacing. If several of them have the same
    such key, computing the result fails, so nothing is written.

    Of the rows accepted so far only the keys are read, and only the batch's keys are
    looked up among them. Both joins are always sorted: keys hardly compress, so file sizes
    make them look small enough to broadcast when they are not, and one broadcast for each
    load adds up.
    """
    kept = first_rows(batch.filter(F.col(date_col) > F.lit(latest or floor)), load, run_ts, ts_col)
    per_key = kept.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    held = per_key.hint("merge").join(accepted.where(~F.col("_replaces")).select(key), key, "left_semi")
    conflict = F.raise_error(F.concat(F.lit(f"{UpsertConflict.__name__}: several batch rows match the target row with key "), F.col(key)))
    return (
        kept.join(held.hint("merge"), key, "left")
        .where(F.when(F.coalesce("_rows", F.lit(1)) == 1, True).otherwise(conflict.cast("boolean")))
        .withColumn("_replaces", F.col("_rows").isNotNull())
        .select(*kept.columns)
    )


def rows_after_loads(accepted: DataFrame, key: str = "surrogate_key", ts_col: str = "create_dttm", changed: bool = True) -> DataFrame:
    """The rows that a table holds after all its loads.

    Each row stays as often as the first load with its key had it, with its load time
    from there; every column has the value of the last load that brought the column
    for this key. ``changed`` False says that no row replaces another.

    The replacing rows grow with the table and every read joins them, so that join is
    always sorted and never sends them through Spark's driver.
    """
    columns = [c for c in accepted.columns if c not in LOAD_COLUMNS]
    if not changed:
        return accepted.select(*columns)
    values = [c for c in columns if c not in (key, ts_col)]
    first = accepted.where(~F.col("_replaces")).select(*columns)
    when_brought = lambda c: F.when(F.array_contains("_brought", F.lit(c)), F.col("_load"))
    last = accepted.where("_replaces").groupBy(key).agg(*[F.max_by(F.struct(c), when_brought(c)).alias(f"_last_{c}") for c in values])
    replaced = first.where(F.col(key).isNotNull()).join(last.hint("merge"), key, "left")
    present = {c: F.when(F.col(f"_last_{c}").isNotNull(), F.col(f"_last_{c}.{c}")).otherwise(F.col(c)).alias(c) for c in values}
    # Rows without a key match nothing and take part in no join.
    return replaced.select(*[present.get(c, F.col(c)) for c in columns]).unionByName(first.where(F.col(key).isNull()))
