"""Scans of the raw ledgers and the check of their columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tesoro.schemas import LEDGER_COLUMNS, raw_types


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Scan a raw ledger given as a catalog table name or a Parquet path.

    The scan is lazy: later projections and filters reach the Parquet reader,
    so only the columns a job uses are read.
    """
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


_CHECK_SCHEMA = StructType(
    [
        StructField("ledger", StringType(), False),
        StructField("column_name", StringType(), False),
        StructField("expected_type", StringType(), False),
        StructField("found_type", StringType(), True),
        StructField("ok", BooleanType(), False),
    ]
)


def validate_raw_ledger_schemas(spark: SparkSession, ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (ledger, expected business column): expected and found type.

    Columns are matched by exact lower-case name; position and extra columns
    do not matter. Only the schemas are inspected, so this costs no scan.
    """
    rows = []
    for ledger, df in ledgers.items():
        found = {f.name: f.dataType for f in df.schema.fields}
        expected = raw_types(ledger)
        for column in LEDGER_COLUMNS[ledger]:
            want = expected[column]
            got = found.get(column)
            rows.append(
                (
                    ledger,
                    column,
                    want.simpleString(),
                    got.simpleString() if got is not None else None,
                    got is not None and got == want,
                )
            )
    return spark.createDataFrame(rows, _CHECK_SCHEMA)


def require_valid_schemas(report: DataFrame) -> None:
    """Raise if any expected column is missing or has another type."""
    bad = report.filter(~F.col("ok")).collect()
    if bad:
        listed = ", ".join(f"{r.ledger}.{r.column_name} ({r.found_type})" for r in bad)
        raise ValueError(f"raw ledgers do not have the expected columns: {listed}")
