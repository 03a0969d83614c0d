"""Column contracts of the ledgers and of the published tables.

Ledger column names are the publisher's, in lower case. Each ledger has a
regular and a CP (second, audited) edition with the same columns; CP files
store them in another order, so every reader selects by name and restores the
order below.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(20, 2)

BALANCE_COLUMNS = (
    "type",
    "amount",
    "concept",
    "sublabel",
    "full_date",
    "year_quarter",
    "surrogate_key",
)

EXPENDITURE_COLUMNS = (
    "fecha",
    "codigo",
    "cuarto",
    "pagado",
    "seccion",
    "aprobado",
    "concepto",
    "devengado",
    "modificado",
    "subejercicio",
    "surrogate_key",
    "ampliaciones_reducciones",
)
EXPENDITURE_AMOUNTS = (
    "pagado",
    "aprobado",
    "devengado",
    "modificado",
    "subejercicio",
    "ampliaciones_reducciones",
)

REVENUE_COLUMNS = (
    "fecha",
    "cuarto",
    "seccion",
    "concepto",
    "estimado",
    "devengado",
    "recaudado",
    "diferencia",
    "modificado",
    "surrogate_key",
    "clave_primaria",
    "clave_secundaria",
    "ampliaciones_reducciones",
)
REVENUE_TEXT_COLUMNS = (
    "cuarto",
    "seccion",
    "concepto",
    "surrogate_key",
    "clave_primaria",
    "clave_secundaria",
)
REVENUE_AMOUNT_COLUMNS = (
    "estimado",
    "devengado",
    "recaudado",
    "diferencia",
    "modificado",
    "ampliaciones_reducciones",
)

# Columns the outside loader appends to every raw ledger.
LOADER_COLUMNS = ("_loader_id", "_load_run", "_extracted_at")

# The six raw ledgers, by table name, with the business columns staging needs.
LEDGER_COLUMNS = {
    "balance_ledger": BALANCE_COLUMNS,
    "balance_ledger_cp": BALANCE_COLUMNS,
    "expenditure_ledger": EXPENDITURE_COLUMNS,
    "expenditure_ledger_cp": EXPENDITURE_COLUMNS,
    "revenue_ledger": REVENUE_COLUMNS,
    "revenue_ledger_cp": REVENUE_COLUMNS,
}
LEDGERS = tuple(LEDGER_COLUMNS)


def raw_types(ledger: str) -> dict[str, DataType]:
    """Expected Spark types of a raw ledger's business columns."""
    if ledger.startswith("revenue"):
        return {c: StringType() for c in REVENUE_COLUMNS}
    if ledger.startswith("expenditure"):
        return {c: (MONEY if c in EXPENDITURE_AMOUNTS else StringType()) for c in EXPENDITURE_COLUMNS}
    if ledger.startswith("balance"):
        types: dict[str, DataType] = {c: StringType() for c in BALANCE_COLUMNS}
        types["amount"] = MONEY
        types["full_date"] = DateType()
        return types
    raise ValueError(f"unknown ledger {ledger!r}")


RATE_SCHEMA = StructType(
    [
        StructField("year", IntegerType(), True),
        StructField("inflation", DoubleType(), True),
    ]
)

LOAD_CONTROL_SCHEMA = StructType(
    [
        StructField("model_name", StringType(), True),
        StructField("start_time", TimestampType(), True),
        StructField("end_time", TimestampType(), True),
        StructField("last_updated", TimestampType(), True),
    ]
)

# Names of the twenty relations one full build produces.
STAGED_MODELS = (
    "stg_budget_balance",
    "stg_budget_balance_cp",
    "stg_expenditure_detail",
    "stg_expenditure_detail_cp",
    "stg_revenue_detail",
    "stg_revenue_detail_cp",
)
INTERMEDIATE_MODELS = (
    "int_budget_balance",
    "int_budget_balance_cp",
    "int_expenditure_detail",
    "int_expenditure_detail_cp",
    "int_revenue_detail",
    "int_revenue_detail_cp",
)
MART_MODELS = (
    "mart_budget_balance_quarterly",
    "mart_budget_balance_quarterly_cp",
    "mart_spending_non_earmarked",
    "mart_spending_earmarked",
    "mart_real_spending_growth",
    "mart_own_revenue_share",
    "mart_own_revenue_share_annual_cp",
    "mart_own_revenue_share_quarterly_cp",
)
# Models that record their runs in the load-control table.
AUDITED_MODELS = INTERMEDIATE_MODELS + MART_MODELS
