"""Stages of the corpus pipeline on small made-up rows."""

import pyarrow as pa

from tesoro.llm.stored import stored

PASSAGE = " ".join(f"word{i}" for i in range(60))


def test_near_copies_without_ids_and_repeated_rows(spark):
    from corpus_pipeline import keep_one_of_near_copies

    other = PASSAGE.replace("word", "other")
    rows = [(5, PASSAGE), (5, PASSAGE), (3, PASSAGE + " more"), (None, PASSAGE), (None, other), (None, other), (None, "alone"), (8, "by itself"), (8, "same id")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "near-copies-test")
    got = sorted(map(tuple, keep_one_of_near_copies(spark, docs, "").collect()), key=repr)
    assert got == sorted([(3, PASSAGE + " more"), (None, other), (None, "alone"), (8, "by itself"), (8, "same id")], key=repr)
    assert keep_one_of_near_copies(spark, stored(docs.limit(0), "near-copies-test"), "").count() == 0


LINES = [f"line {n} of a made-up passage with some more words" for n in range(6)]


def test_repeated_lines_of_rows_with_the_same_id(spark):
    """Rows are told apart even if they share an id or have none; unique text stays."""
    from corpus_pipeline import drop_repeated_lines

    passage, unique, short = "\n".join(LINES), "\n".join(line.replace("line", "other") for line in LINES), " ".join(["thirty"] * 30)
    rows = [(1, passage), (5, passage), (5, unique), (7, short), (7, short), (None, unique), (None, None), (9, f"{unique}\nand its own end")]
    schema = "doc_id long, text string, n_chars int, lines int, lines_removed int"
    docs = stored(spark.createDataFrame([(*r, len(r[1] or ""), 3, 4) for r in rows], schema).repartition(3), "repeated-lines-test")
    got = drop_repeated_lines(spark, docs, "")
    assert got.columns == docs.columns
    kept = [(1, passage), (5, unique), (7, short), (7, short), (None, None), (9, "and its own end")]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(*r, len(r[1] or ""), 3, 4) for r in kept], key=repr)


def test_stages_leave_columns_with_clashing_names_alone(spark, tmp_path):
    from corpus_pipeline import STAGES

    good = [f"The {a} river ran by the {b} mill, and people walked along its bank." for a in ("old", "wide", "slow", "cold") for b in ("red", "tall", "new", "dark", "lost")]
    bad = [f"zzz {n} !!! click click click $$$ {n * 7}" for n in range(20)]
    texts = [text for pair in zip(good, bad) for text in pair]
    extra = {"score": 0.25, "lang_pred": "xx", "lines": 7, "lines_removed": 8, "log_weight": 9.5, "drawn": 1.0}
    rows = [(n, text, "en", len(text), *extra.values()) for n, text in enumerate(texts)] + [(99, None, None, 0, *extra.values())]
    schema = "doc_id long, text string, lang string, n_chars int, score double, lang_pred string, lines int, lines_removed int, log_weight double, drawn double"
    docs = stored(spark.createDataFrame(rows, schema), "clashing-names-test")
    spark.createDataFrame([(n, 1 - n % 2) for n in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "clashing-names-test")
        found = docs.collect()
        assert docs.columns == [c.split()[0] for c in schema.split(", ")], name
        assert {tuple(r[c] for c in extra) for r in found} == {tuple(extra.values())}, name
        assert {r.text for r in found} <= set(good), name
    assert len(found) > 5
    packed = STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in found}


def test_long_texts_reach_python_in_small_batches(spark):
    from corpus_pipeline import STAGES

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    docs = stored(spark.range(4000).selectExpr("id doc_id", "repeat('made up ', 500) text").coalesce(1), "long-texts-test")
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(key)
    STAGES[-1][1](spark, docs, "")
    assert max(r.bytes for r in docs.select("text").mapInArrow(sizes, "bytes long").collect()) < 5 << 20


def test_a_rule_fits_whatever_the_case_of_its_host(spark):
    from tesoro.llm.url_rules import judge_urls

    pages = spark.createDataFrame([("http://www.EXAMPLE.net/a",), ("http://example.org/a",)], "url string")
    got = {r.host: (r.rule, r.verdict) for r in judge_urls(pages, [("Example.NET", "/", "block")]).collect()}
    assert got == {"www.example.net": ("Example.NET/", "block"), "example.org": (None, "allow")}
