"""Version history of ledger entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def entry_versions(staged: DataFrame, key: str = "surrogate_key", date_col: str = "fecha") -> DataFrame:
    """Number the delivered versions of each entry and state when each was valid.

    Copies (equal ``_loader_id``) count once. Records with the same non-NULL key
    are versions of one entry, ordered by load run, date (NULL first) and
    ``_loader_id``; a record without a key is an entry of its own. Adds
    ``version`` from 1, ``valid_from_run``, ``valid_to_run`` (the next version's
    run, NULL for the last) and ``is_current``. No date watermark applies.
    """
    # Without a key, the record's own id keeps such rows apart and spread over the tasks.
    entry = Window.partitionBy(F.coalesce(F.col(key), F.concat(F.lit("\n"), "_loader_id"))).orderBy(
        "_load_run", F.asc_nulls_first(date_col), "_loader_id"
    )
    following = F.lead("_load_run").over(entry)
    business = [c for c in staged.columns if c not in ("_loader_id", "_load_run")]
    return staged.dropDuplicates(["_loader_id"]).select(
        "_loader_id",
        *business,
        F.row_number().over(entry).cast("bigint").alias("version"),
        F.col("_load_run").alias("valid_from_run"),
        following.alias("valid_to_run"),
        following.isNull().alias("is_current"),
    )
