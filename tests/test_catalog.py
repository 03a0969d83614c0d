"""Cleaning functions and staged views, as SQL users find them in the catalog."""

from test_functions import AMOUNTS, DATES

from tesoro.functions import clean_text, fold_label
from tesoro.operators.staging import stage_balance, stage_expenditure, stage_revenue
from tesoro.schemas import LEDGERS
from tesoro.sources import catalog
from tesoro.sources.ledgers import read_table, table_path


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_functions_follow_the_rules_in_another_session(spark):
    catalog.publish_functions(spark)
    catalog.publish_functions(spark)  # replaces them
    other = spark.newSession()
    amounts = other.createDataFrame([(raw, want) for raw, want, _ in AMOUNTS], "v string, want decimal(38,0)")
    dates = other.createDataFrame([(raw, want) for raw, want, _ in DATES], "v string, want date")
    for function, cases in (("clean_numeric", amounts), ("clean_date", dates)):
        found = other.sql(f"SELECT v, want, {function}(v) AS found FROM {{cases}}", cases=cases)
        assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
        for row in found.collect():
            assert row.found == row.want, row
    labels = other.createDataFrame([(v,) for v in (" Disposición ", "  ", None, "\taño", "à", "NaN")], "v string")
    found = other.sql("SELECT clean_text(v), fold_label(v) FROM {labels}", labels=labels)
    assert _rows(found) == _rows(labels.select(clean_text("v"), fold_label(clean_text("v"))))


def test_each_text_is_counted_once_for_each_place(spark, odd_dir):
    catalog.publish_functions(spark)
    ledgers = {name: read_table(spark, odd_dir, name) for name in ("revenue_ledger", "revenue_ledger_cp")}
    rows = catalog.cleaned_texts(spark, ledgers).collect()
    assert len({(r.function_name, r.raw_value) for r in rows}) == len(rows)
    total = sum(ledger.count() for ledger in ledgers.values())
    for name, columns in catalog.CLEANED_COLUMNS.items():
        assert sum(r.n_rows for r in rows if r.function_name == name) == total * len(columns)


def test_views_show_the_staged_rows_to_any_session(spark, small_dir):
    paths = {name: table_path(small_dir, name) for name in LEDGERS}
    catalog.publish_staging_views(spark, paths)
    first = _rows(catalog.describe_views(spark.newSession()))
    catalog.publish_staging_views(spark, paths)
    assert _rows(catalog.describe_views(spark.newSession())) == first and len(first) == 2 * (7 + 12 + 13)
    staging = {"balance": stage_balance, "expenditure": stage_expenditure, "revenue": stage_revenue}
    for view, ledger in catalog.STAGED_VIEWS.items():
        shown, staged = spark.newSession().table(f"staging.{view}"), staging[ledger.split("_")[0]](read_table(spark, small_dir, ledger))
        assert shown.dtypes == staged.dtypes and _rows(shown) == _rows(staged)


def test_views_show_rows_that_land_later(spark, small_dir, tmp_path):
    paths = {name: f"{tmp_path}/{name}" for name in LEDGERS}
    for name, path in paths.items():
        read_table(spark, small_dir, name).limit(5).write.parquet(path)
    catalog.publish_staging_views(spark, paths, database="staging_of_a_test")
    read_table(spark, small_dir, "revenue_ledger").limit(3).write.mode("append").parquet(paths["revenue_ledger"])
    assert spark.newSession().table("staging_of_a_test.stg_revenue_detail").count() == 8
