"""Line dedup: delete runs of lines that repeat earlier ones, found with a suffix array.

The corpus is read as sequences of line ids. Prefix doubling ranks all suffixes
by their first 1, 2, 4, ... lines: a suffix's rank for twice the length comes
from its own and that of the suffix so many lines on. Suffixes of equal rank are
an interval of the suffix array with that common prefix, so every interval of
two or more is a repeated run. Suffixes whose rank is unique drop out.

A run counts from ``min_words`` words. Each line is looked at with the shortest
such run that it begins or ends; a longer repeated run is made up of these, so
they are all it takes to find every maximal one, and their lengths bound the
number of doublings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.llm.stored import numbered, stored

#: Shorter repeated runs, such as headings and notices, are left alone.
MIN_WORDS = 50

#: Scripts that don't put white space between words; each of their characters counts as a word.
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))
#: Characters that are part of spaced words, told by their range: looking up a script takes far longer. Unspaced scripts start at U+0E01.
_PLAIN = r"[!-~\x{A1}-\x{DFF}]"
_WORD = rf"(?:{_PLAIN}++|[^\s\x{{85}}\p{{Z}}{_UNSPACED}])++|(?=[\x{{E00}}-\x{{10FFFF}}])[{_UNSPACED}]\p{{M}}*+"


def _ranked(rows: DataFrame, *keys: str) -> DataFrame:
    """Replace ``keys`` with a rank in their order, and drop rows whose keys occur once.

    The distinct keys are sorted over all tasks and numbered in that order, so a
    line with very many copies is one row here.
    """
    repeated = rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").orderBy(*keys)
    return rows.join(repeated.select(*keys, F.monotonically_increasing_id().alias("new_rank")), [*keys]).drop(*keys).withColumnRenamed("new_rank", "rank")


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """For each line the shortest runs of at least ``min_words`` words that it begins and ends."""
    in_order = Window.partitionBy("row_key").orderBy("line")
    lines = lines.withColumn("after", F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).withColumn("before", F.col("after") - F.col("words"))
    ahead = Window.partitionBy("row_key").orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("row_key").orderBy("after").rangeBetween(1 - min_words, 0)
    found = lines.withColumns(
        {
            "end": F.max("line").over(ahead),
            "words_ahead": F.max("after").over(ahead) - F.col("before"),
            "start": F.min("line").over(behind),
            "words_behind": F.col("after") - F.min("before").over(behind),
        }
    ).select(
        "row_key", F.explode(F.expr("array(struct(line as start, end, words_ahead as words), struct(start, line as end, words_behind as words))")).alias("run")
    )
    return found.where(F.col("run.words") >= min_words).select("row_key", "run.start", (F.col("run.end") - F.col("run.start") + 1).alias("length")).distinct()


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines (``row_key``, ``lines``: positions from 0) in runs that occurred before.

    The first copy by ``row_key`` and position stays.
    """
    lines = documents.select("row_key", F.posexplode(_lines(F.col("text"))).alias("line", "value")).select(
        "row_key", "line", F.regexp_count("value", F.lit(_WORD)).cast("long").alias("words"), F.xxhash64("value").alias("id")
    )
    ranks = stored(_ranked(lines, "id"), "line-ranks")
    runs = stored(_shortest_runs(ranks, min_words), "runs")
    ranks = ranks.select("row_key", "line", "rank")
    longest = runs.agg(F.max("length")).first()[0] or 0

    size, named = 1, []
    while size <= longest:
        # Two overlapping parts of the present size make up each run of up to twice the size.
        due = runs.where((F.col("length") >= size) & (F.col("length") < 2 * size))
        head = ranks.select("row_key", F.col("line").alias("start"), F.col("rank").alias("head"))
        tail = ranks.select("row_key", F.col("line").alias("tail_start"), F.col("rank").alias("tail"))
        found = (
            due.join(head, ["row_key", "start"])
            .withColumn("tail_start", F.col("start") + F.col("length") - size)
            .join(tail, ["row_key", "tail_start"])
            .select("row_key", "start", "length", "head", "tail")
        )
        # Written at once, so that the last plan stays small however many doublings there are.
        named.append(stored(found, "named-runs"))
        if 2 * size <= longest:
            in_order = Window.partitionBy("row_key").orderBy("line")
            pairs = ranks.withColumns({"next": F.lead("rank", size).over(in_order), "at": F.lead("line", size).over(in_order)})
            ranks = stored(_ranked(pairs.where(F.col("at") == F.col("line") + size).drop("at"), "rank", "next"), "line-ranks")
        size *= 2
    if not named:
        return documents.select("row_key", F.array().cast("array<int>").alias("lines")).limit(0)

    named = reduce(DataFrame.union, named)
    key = ["length", "head", "tail"]
    # Stored, so that Spark can split the rows of a run with very many copies when it joins them.
    first = stored(named.groupBy(*key).agg(F.min(F.struct("row_key", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-runs")
    return (
        named.join(first, key)
        .where(F.struct("row_key", "start") != F.col("first"))
        .groupBy("row_key")
        .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", (F.col("start") + F.col("length") - 1).cast("int"))))).alias("lines"))
    )


def dedup_lines(documents: DataFrame, min_words: int = MIN_WORDS, removed: str = "lines_removed") -> DataFrame:
    """Delete from every ``text`` the line runs of at least ``min_words`` words that occurred before.

    All rows and columns stay; the column named by ``removed`` is added (or replaced) and
    counts the lines deleted. Of equal runs the first by ``doc_id`` (null last) and position stays.
    Rows are told apart by where they are stored, so ``doc_id`` may be repeated. A text all of whose
    lines are copies becomes empty. Null texts stay null. Words are what stands
    between white space, or single characters in scripts such as Chinese, Japanese
    and Thai that don't separate words.
    """
    rows = numbered(documents)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row_key").alias("row_key")
    runs = repeated_lines(rows.select(key, "text"), min_words).select("row_key._row_key", F.col("lines").alias("_lines"))
    lines = _lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines"))
    rest = F.array_join(F.transform(kept, lambda at: F.get("_all_lines", at)), "\n")
    cleaned = rows.join(runs, "_row_key", "left").withColumn("_all_lines", F.when(F.col("_lines").isNotNull(), lines))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(rest).alias("text")
    count = F.when(F.col("_lines").isNull(), 0).otherwise(F.size("_lines")).alias(removed)
    return cleaned.select(*[text if c == "text" else c for c in documents.columns if c != removed], count)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without line runs that repeat earlier ones."""
    return dedup_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
