"""Cleaning functions and staged views in the session catalog, for users of SQL.

Functions and views are stored as SQL text. They hold no rows and run no Python,
and any session that shares the catalog finds them by name.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.functions.sql import CLEANING_FUNCTIONS
from tesoro.schemas import BALANCE_COLUMNS, EXPENDITURE_COLUMNS, REVENUE_AMOUNT_COLUMNS, REVENUE_COLUMNS, REVENUE_TEXT_COLUMNS

#: Which raw revenue columns each function cleans.
CLEANED_COLUMNS = {
    "clean_text": REVENUE_TEXT_COLUMNS,
    "clean_numeric": REVENUE_AMOUNT_COLUMNS,
    "clean_date": ("fecha",),
    "fold_label": ("seccion", "concepto"),
}


def publish_functions(spark: SparkSession, database: str = "default") -> None:
    """Store the cleaning functions in a catalog database, replacing earlier ones."""
    for name, (returns, comment, body) in CLEANING_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE FUNCTION {database}.{name}(value STRING) RETURNS {returns} COMMENT '{comment}' RETURN {body}")


def cleaned_texts(spark: SparkSession, ledgers: Mapping[str, DataFrame], database: str = "default") -> DataFrame:
    """What the published functions make of each distinct text of raw revenue ledgers.

    One row for each function and text, with the number of places that hold it. Texts are
    counted first, so each is cleaned once however often it occurs.
    """
    places = [F.struct(F.lit(name).alias("function_name"), F.col(c).alias("raw_value")) for name, columns in CLEANED_COLUMNS.items() for c in columns]
    texts = reduce(DataFrame.unionByName, [ledger.select(F.inline(F.array(*places))) for ledger in ledgers.values()])
    counted = texts.groupBy("function_name", "raw_value").agg(F.count("*").alias("n_rows"))
    cleaned = " ".join(f"WHEN '{name}' THEN CAST({database}.{name}(raw_value) AS STRING)" for name in CLEANED_COLUMNS)
    return spark.sql(f"SELECT function_name, raw_value, CASE function_name {cleaned} END AS cleaned_value, n_rows FROM {{texts}}", texts=counted)


def _staged_columns(ledger: str) -> list[str]:
    if ledger == "balance":
        return list(BALANCE_COLUMNS)
    if ledger == "expenditure":
        return list(EXPENDITURE_COLUMNS)
    by_column = {c: name for name in ("clean_text", "clean_numeric", "clean_date") for c in CLEANED_COLUMNS[name]}
    return [f"default.{by_column[c]}({c}) AS {c}" for c in REVENUE_COLUMNS]


#: The staged views and the raw ledgers that they read.
STAGED_VIEWS = {
    f"{view}{edition}": f"{ledger}_ledger{edition}"
    for edition in ("", "_cp")
    for view, ledger in (("stg_budget_balance", "balance"), ("stg_expenditure_detail", "expenditure"), ("stg_revenue_detail", "revenue"))
}


def publish_staging_views(spark: SparkSession, ledger_paths: Mapping[str, str], database: str = "staging") -> None:
    """Create or replace lasting views of the staged ledgers over their raw Parquet files.

    A view lists its files whenever it is read, so rows that land later appear in it.
    Revenue views call the cleaning functions, which are published with them.
    """
    publish_functions(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    for view, ledger in STAGED_VIEWS.items():
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger_paths[ledger])
        files = path.getFileSystem(hadoop).makeQualified(path).toString().replace("`", "``")
        columns = ", ".join(_staged_columns(ledger.split("_")[0]))
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} COMMENT 'Staged rows of {ledger}' AS SELECT {columns} FROM parquet.`{files}`")


def describe_views(spark: SparkSession, views: Mapping[str, str] = STAGED_VIEWS, database: str = "staging") -> DataFrame:
    """One row for each column of the views: its type, the view's rows, and how many of them fill it."""
    found = []
    for view in views:
        rows = spark.table(f"{database}.{view}")
        filled = rows.agg(F.count("*").alias("n_rows"), *[F.count(c).alias(f"filled_{c}") for c in rows.columns])
        columns = [
            F.struct(F.lit(c).alias("column_name"), F.lit(kind.lower()).alias("data_type"), "n_rows", F.col(f"filled_{c}").alias("n_filled"))
            for c, kind in rows.dtypes
        ]
        found.append(filled.select(F.lit(view).alias("view_name"), F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, found)
