"""Data tests: each returns its violations, and an empty result is a pass.

``run_data_tests`` turns a list of declared tests into one row per test with
its violation count; the counts are computed by Spark aggregations, never by
pulling rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL (empty strings are not NULL)."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with ``n_rows``."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside the accepted list (compared exactly), with ``n_rows``."""
    return (
        df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL value has no parent row (an anti-join)."""
    parents = parent.select(F.col(key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull()).distinct()
    return child.filter(F.col(col).isNotNull()).join(
        parents, F.col(col) == F.col("_parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class DataTest:
    """One declared test on a relation's column."""

    relation: str
    column: str
    test: str  # not_null, unique, accepted_values or relationship
    values: tuple = ()
    parent: str | None = None
    parent_key: str | None = None

    @property
    def name(self) -> str:
        return f"{self.relation}__{self.column}__{self.test}"


def violations(test: DataTest, relations: dict[str, DataFrame]) -> DataFrame:
    """The violation rows of one test."""
    df = relations[test.relation]
    if test.test == "not_null":
        return check_not_null(df, test.column)
    if test.test == "unique":
        return check_unique(df, test.column)
    if test.test == "accepted_values":
        return check_accepted_values(df, test.column, test.values)
    if test.test == "relationship":
        return check_relationship(df, test.column, relations[test.parent], test.parent_key)
    raise ValueError(f"unknown test {test.test!r}")


def _breaks(test: DataTest) -> Column | None:
    """Whether a row violates a test that looks at each row by itself; None for other tests."""
    if test.test == "not_null":
        return F.col(test.column).isNull()
    if test.test == "accepted_values":
        return ~F.col(test.column).isin(*test.values)
    return None


def failure_counts(tests: Sequence[DataTest], relations: dict[str, DataFrame]) -> list[DataFrame]:
    """Rows ``(test_name, failures)`` for all tests.

    not_null counts NULL rows, unique counts repeated values, accepted_values
    counts rows outside the list and relationship counts orphan child rows. The
    tests that look at each row by itself share one scan of their relation.
    """
    parts, by_row = [], {}
    for test in tests:
        broken = _breaks(test)
        if broken is None:
            found = violations(test, relations).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(found.select(F.lit(test.name).alias("test_name"), "failures"))
        else:
            by_row.setdefault(test.relation, {})[test.name] = F.count_if(broken).alias(test.name)
    for relation, counts in by_row.items():
        parts.append(relations[relation].agg(*counts.values()).unpivot([], list(counts), "test_name", "failures"))
    return parts


_RESULT_SCHEMA = StructType(
    [
        StructField("test_name", StringType(), False),
        StructField("failures", LongType(), False),
        StructField("passed", BooleanType(), False),
    ]
)


def run_data_tests(spark: SparkSession, tests: Sequence[DataTest], relations: dict[str, DataFrame]) -> DataFrame:
    """One row per test: ``test_name``, ``failures`` and ``passed``."""
    parts = failure_counts(tests, relations)
    if not parts:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("test_name", "failures", (F.col("failures") == 0).alias("passed"))


class DataTestFailure(RuntimeError):
    """Raised when a declared test fails and downstream writes must not run."""


def require_passing(results: DataFrame) -> DataFrame:
    """Raise :class:`DataTestFailure` if any test failed; returns the results."""
    failed = results.filter(~F.col("passed")).collect()
    if failed:
        listed = ", ".join(f"{r.test_name}={r.failures}" for r in failed)
        raise DataTestFailure(f"data tests failed: {listed}")
    return results


# The project's declared tests.
RATE_TESTS = (
    DataTest("inflation_rates", "year", "not_null"),
    DataTest("inflation_rates", "year", "unique"),
    DataTest("inflation_rates", "inflation", "not_null"),
)
SPENDING_TESTS = (
    DataTest("non_earmarked_spending", "fecha", "not_null"),
    DataTest("non_earmarked_spending", "seccion", "not_null"),
    DataTest("non_earmarked_spending", "modificado", "not_null"),
    DataTest("non_earmarked_spending", "surrogate_key", "not_null"),
    DataTest("non_earmarked_spending", "seccion", "accepted_values", values=("I",)),
    DataTest("earmarked_spending", "fecha", "not_null"),
    DataTest("earmarked_spending", "seccion", "not_null"),
    DataTest("earmarked_spending", "modificado", "not_null"),
    DataTest("earmarked_spending", "surrogate_key", "not_null"),
)
GROWTH_TESTS = (
    DataTest("real_spending_growth", "year", "not_null"),
    DataTest(
        "real_spending_growth",
        "year",
        "relationship",
        parent="inflation_rates",
        parent_key="year",
    ),
)
ALL_TESTS = RATE_TESTS + SPENDING_TESTS + GROWTH_TESTS
