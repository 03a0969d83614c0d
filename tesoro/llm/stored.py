"""Intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tesoro.session import fresh_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to a new folder that all executors share, and read it from there.

    This cuts the lineage: a lost executor costs no work before this point.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame) -> DataFrame:
    """Add ``_row_key``, which no two rows share: the number of the row's file, and its place there.

    Every read gives a row the same key, and keys ascend in the order of the files. Rows
    that don't come straight from Parquet files are written first. No other column may have that name.
    """
    columns = rows.columns
    try:
        files = rows.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        rows = stored(rows, "numbered-rows")
        files = rows.select("_metadata.file_path")
    paths = sorted(r[0] for r in files.select("file_path").distinct().collect())
    numbers = rows.sparkSession.createDataFrame(list(enumerate(paths)), "_file_number long, _file_path string")
    place = rows.select(*columns, F.col("_metadata.file_path").alias("_file_path"), F.col("_metadata.row_index").alias("_row_index"))
    key = F.shiftleft("_file_number", 40) + F.col("_row_index")
    return place.join(F.broadcast(numbers), "_file_path").select(*columns, key.alias("_row_key"))
