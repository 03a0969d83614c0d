"""License scans: find license phrases and notices in texts by diagonal voting.

All rolling word n-grams of the texts are joined with the positions of the
same n-grams in license templates. A match votes for the diagonal on which text
and template line up; neighbouring diagonals, which inserted or missing words
cause, are merged into a span. A span is verified by the different template
positions that it covers, so a phrase that merely repeats doesn't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.llm import words

GRAM_WORDS = 3
#: A span's diagonals are at most this many words apart, so it is at most that much longer than its template.
SLACK = 3
#: Least part of a notice's n-grams that a span must have.
COVERAGE = 0.8

#: Phrases that name a license; all their words must stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening words of common license notices; small changes to them are tolerated.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this work is licensed under the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "this work is licensed under a creative commons attribution": "cc-by",
}


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each n-gram position of each template; as small as the templates."""
    rows = []
    for n, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        grams, _ = words.shingles(*words.hash_words(pa.array([text]), words.ALPHANUMERIC), GRAM_WORDS)
        rows += [(int(g), n, label, n < len(phrases), at, len(grams)) for at, g in enumerate(grams.view(np.int64))]
    return F.broadcast(spark.createDataFrame(rows, "gram long, template int, label string, exact boolean, at int, n_grams int"))


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document a row with its id and length, then a row for each word n-gram."""
    key = TaskContext.get().partitionId() << 33
    names = ["doc_key", "doc_id", "n_words", "position", "gram"]
    for batch in words.slices(batches, most_bytes=1 << 20):
        hashes, counts = words.hash_words(batch.column("text"), words.ALPHANUMERIC)
        grams, n_grams = words.shingles(hashes, counts, GRAM_WORDS)
        keys = np.arange(key, key + batch.num_rows)
        key += batch.num_rows
        none = pa.nulls(batch.num_rows, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(keys), batch.column("doc_id"), pa.array(counts), none.cast(pa.int32()), none], names)
        positions = np.arange(len(grams)) - np.repeat(np.cumsum(n_grams) - n_grams, n_grams)
        none = pa.nulls(len(grams), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(keys, n_grams)), none, none, pa.array(positions.astype(np.int32)), pa.array(grams.view(np.int64))], names)


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """License labels of every document, one row for each row of ``documents``.

    ``n_base`` counts the places where a phrase stands in full, ``first_word``
    and ``last_word`` are the smallest and largest word such a place starts at,
    ``base_labels`` has the phrases' labels. ``labels`` adds those of notices of
    which a span covers at least COVERAGE, each part counted once; ``score`` is the largest coverage.
    Documents without a license have no labels (empty strings), null words and
    score 0; so do null and empty texts. Phrases need GRAM_WORDS words or more.
    """
    grams = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _grams, "doc_key long, doc_id long, n_words long, position int, gram long"
    )
    found = grams.join(_templates(documents.sparkSession, phrases, notices), "gram", "left").where("n_words is not null or template is not null")
    # One exchange serves all that follows; a document has few matches.
    diagonals = (
        found.repartition("doc_key")
        .groupBy("doc_key", "template", "label", "exact", "n_grams", (F.col("position") - F.col("at")).alias("diagonal"))
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.collect_set("at").alias("covered"))
    )
    # Each diagonal opens a span with the few that follow it closely.
    near = Window.partitionBy("doc_key", "template").orderBy("diagonal").rangeBetween(0, SLACK)
    merged = F.array_distinct(F.flatten(F.collect_list("covered").over(near)))
    spans = (
        diagonals.withColumn("covered", F.when(F.col("exact"), F.col("covered")).otherwise(merged))
        .withColumn("coverage", F.when(F.col("template").isNotNull(), F.size("covered") / F.col("n_grams")))
        .withColumn("valid", F.col("coverage") >= F.when(F.col("exact"), 1.0).otherwise(COVERAGE))
    )
    place = F.when(F.col("valid") & F.col("exact"), F.col("diagonal").cast("long"))
    joined = lambda label: F.concat_ws(",", F.array_sort(F.collect_set(label)))
    return (
        spans.groupBy("doc_key")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.count(place).alias("n_base"),
            F.min(place).alias("first_word"),
            F.max(place).alias("last_word"),
            joined(F.when(place.isNotNull(), F.col("label"))).alias("base_labels"),
            joined(F.when(F.col("valid"), F.col("label"))).alias("labels"),
            F.coalesce(F.max(F.when(F.col("valid"), F.col("coverage"))), F.lit(0.0)).alias("score"),
        )
        .drop("doc_key")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
