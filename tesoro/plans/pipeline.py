"""The full build: all twenty relations in dependency order.

1. Check the raw ledgers' columns and the rate table (the build stops on a
   failure).
2. Balance chains (regular and CP): staged view, conformed table, quarterly mart.
3. Expenditure chains: staged views, conformed tables, the two slices, the
   growth mart and the data tests. Failed tests are reported with the relation
   they look at; with ``block_on_failed_tests`` they also keep the growth mart
   from being published.
4. Revenue chains: staged views, the run-by-run incremental loads of both
   editions, then the three revenue-share marts from the loaded tables.

Every written model records its run in the load-control table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tesoro.operators.staging import stage_revenue
from tesoro.plans import models
from tesoro.plans.control import LoadControl
from tesoro.plans.replay import replay_revenue_loads
from tesoro.schemas import INTERMEDIATE_MODELS, LEDGERS, MART_MODELS, STAGED_MODELS
from tesoro.sources.ledgers import read_table, require_valid_schemas, table_path, validate_raw_ledger_schemas
from tesoro.sources.rates import read_rate_table
from tesoro.sources.tables import Warehouse, publish_table, publish_view

_SUMMARY_SCHEMA = StructType(
    [
        StructField("relation", StringType(), False),
        StructField("tier", StringType(), False),
        StructField("status", StringType(), False),
        StructField("n_rows", LongType(), True),
    ]
)


# Marts under the names that the data tests give them.
TESTED_AS = {
    "mart_spending_non_earmarked": "non_earmarked_spending",
    "mart_spending_earmarked": "earmarked_spending",
    "mart_real_spending_growth": "real_spending_growth",
}


def build_all(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    control: LoadControl,
    run_ts: datetime,
    actor: str,
    block_on_failed_tests: bool = False,
) -> DataFrame:
    """Run the whole build; returns one row per relation with its status and row count."""
    raw = {name: read_table(spark, data_dir, name) for name in LEDGERS}
    require_valid_schemas(validate_raw_ledger_schemas(spark, raw))
    rates = models.read_rates_validated(spark, read_rate_table(spark, table_path(data_dir, "inflation_rates")))

    models.build_budget_balance_indicator(raw["balance_ledger"], warehouse, control, run_ts, actor)
    models.build_budget_balance_indicator(raw["balance_ledger_cp"], warehouse, control, run_ts, actor, cp=True)

    models.build_expenditure_table(raw["expenditure_ledger_cp"], warehouse, control, run_ts, cp=True)
    non_earmarked, earmarked = models.build_spending_marts(raw["expenditure_ledger"], warehouse, control, run_ts)
    results = models.build_tested_growth(non_earmarked, earmarked, rates, warehouse, control, run_ts, block_on_failed_tests)
    failed = [test.test_name for test in results.where("not passed").orderBy("test_name").collect()]

    publish_view(stage_revenue(raw["revenue_ledger"]), "stg_revenue_detail")
    publish_view(stage_revenue(raw["revenue_ledger_cp"]), "stg_revenue_detail_cp")
    revenue = replay_revenue_loads(raw["revenue_ledger"], warehouse, control, "int_revenue_detail")
    revenue_cp = replay_revenue_loads(raw["revenue_ledger_cp"], warehouse, control, "int_revenue_detail_cp")
    models.publish_own_revenue_share(revenue, warehouse, control, run_ts)
    models.publish_own_revenue_share_cp(revenue_cp, warehouse, control, run_ts)

    rows = []
    for name in STAGED_MODELS:
        rows.append((name, "staged", "view", spark.table(name).count()))
    for tier, names in (("intermediate", INTERMEDIATE_MODELS), ("mart", MART_MODELS)):
        for name in names:
            table = warehouse.current(name)
            own = [test for test in failed if test.startswith(f"{TESTED_AS.get(name)}__")]
            status = "not published" if table is None else "written"
            rows.append((name, tier, f"{status}; failed tests: {', '.join(own)}" if own else status, table and table.count()))
    return spark.createDataFrame(rows, _SUMMARY_SCHEMA)


CATALOG_SCHEMA = "table_name string, table_description string, column_name string, position int, data_type string, n_rows long, description string"


def publish_to_catalog(warehouse: Warehouse, tables: Sequence[str], database: str = "marts") -> DataFrame:
    """Register written tables in the catalog; returns what it then says, one row per table and column."""
    spark, rows = warehouse.spark, []
    for table in tables:
        n_rows = publish_table(warehouse, table, database).count()
        about = spark.catalog.getTable(f"{database}.{table}").description
        for position, column in enumerate(spark.catalog.listColumns(f"{database}.{table}"), 1):
            rows.append((table, about, column.name, position, column.dataType.lower(), n_rows, column.description))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
