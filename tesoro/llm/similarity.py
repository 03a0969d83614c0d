"""N-gram Jaccard join: link documents whose sets of word n-grams are nearly equal.

Two sets that are similar enough share one of the first few n-grams of each, in
any order that all documents follow. Rare n-grams go first, so few documents
meet there. Length, positional and suffix filters drop most of the pairs that
meet, and the rest is verified once on the whole sets.

Texts with equal sets are treated as one. In a group of near copies, comparing
each with one of them mostly connects the whole group; pairs that are connected
already need no comparison, so the group's pairs are never listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm import words
from tesoro.llm.components import components
from tesoro.llm.stored import stored

#: N-grams are counted in so many bins; the table's size doesn't grow with the data.
BINS_BITS = 20
#: The suffix filter compares how many n-grams two documents have in each of so many parts of the hash range.
PARTS = 64
#: Bits of the filter that picks documents to verify; wrong picks cost time only.
PICKS_BITS = 24


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    hashes, counts = words.hash_words(texts)
    return (np.unique(part) for part in words.per_text(*words.shingles(hashes, counts, width)))


def _frequencies(documents: DataFrame, width: int) -> np.ndarray:
    """How often n-grams of each bin occur in the corpus, on a logarithmic scale."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BINS_BITS, np.int64)
        for batch in words.slices(batches):
            grams, _ = words.shingles(*words.hash_words(batch.column(0)), width)
            total += np.bincount(grams >> np.uint64(64 - BINS_BITS), minlength=len(total))
        bins = np.flatnonzero(total)
        for at in range(0, len(bins), 1 << 16):
            part = bins[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["bin", "n"])

    found = documents.select("text").mapInArrow(count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    scale = np.zeros(1 << BINS_BITS, np.uint8)
    scale[found["bin"].to_numpy()] = np.minimum(255, 6 * np.log2(found["n"].to_numpy() + 1)).astype(np.uint8)
    return scale


def _described(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """For each document: size and digest of its set, its first n-grams, and counts by part."""
    frequency = documents.sparkSession.sparkContext.broadcast(_frequencies(documents, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            sizes, digests, first, parts = [], [], [], []
            for grams in _sets(batch.column("text"), width):
                n = len(grams)
                order = np.lexsort((grams, frequency.value[grams >> np.uint64(64 - BINS_BITS)]))
                sizes.append(n)
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if n else None)
                first.append(grams[order[: n - -(-percent * n // 100) + 1]].view(np.int64))
                parts.append(np.bincount(grams & np.uint64(PARTS - 1), minlength=PARTS).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(first, pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "digest", "first", "parts"],
            )

    schema = "doc_id long, n_shingles long, digest binary, first array<long>, parts array<int>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, schema)


def _verified(pairs: DataFrame, described: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar enough."""

    def side(name: str) -> DataFrame:
        return described.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("parts").alias(f"parts_{name}"))

    # Suffix filter: two sets share no more in any part than the smaller has there.
    most = F.aggregate(F.zip_with("parts_a", "parts_b", lambda m, n: F.least(m, n)), F.lit(0), lambda total, n: total + n)
    enough = lambda shared: shared * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent
    near = stored(pairs.join(side("a"), "a").join(side("b"), "b").where(enough(most)).select("a", "b", "n_a", "n_b"), "near-pairs")

    # From 1, as Spark's first bitmap begins there.
    bit = lambda column: F.pmod(F.xxhash64(column), F.lit(1 << PICKS_BITS)) + 1
    picked = near.select(F.explode(F.array("a", "b")).alias("doc_id")).select(bit("doc_id").alias("bit"))
    maps = picked.groupBy(F.expr("bitmap_bucket_number(bit)")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))")).collect()
    picks = np.zeros((1 << PICKS_BITS) + (1 << 16), bool)
    for bucket, bitmap in maps:
        at = (bucket - 1) * len(bitmap) * 8 + 1
        picks[at : at + len(bitmap) * 8] = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(picks))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        for batch in words.slices(batches):
            batch = batch.filter(pa.array(wanted[batch.column("bit").to_numpy()]))
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([s.tobytes() for s in _sets(batch.column("text"), width)], pa.binary())], ["doc_id", "grams"]
                )

    @F.pandas_udf("long")
    def overlap(a, b):
        import pandas as pd

        return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True)) for x, y in zip(a, b)], dtype="int64")

    whole = stored(documents.select(F.col("doc_id").cast("long"), "text", bit(F.col("doc_id").cast("long")).alias("bit")).mapInArrow(sets, "doc_id long, grams binary"), "sets")
    return (
        near.join(whole.withColumnsRenamed({"doc_id": "a", "grams": "grams_a"}), "a")
        .join(whole.withColumnsRenamed({"doc_id": "b", "grams": "grams_b"}), "b")
        .withColumn("shared", overlap("grams_a", "grams_b"))
        .where(enough(F.col("shared")))
        .select("a", "b")
    )


def similar_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between those at least ``percent`` % similar.

    Similarity is the Jaccard index of the sets of ``width``-word shingles, words
    being separated by white space, with A-Z in lower case. One row for each
    document: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``,
    the smallest ``doc_id`` that links lead to. A text of fewer words is one
    shingle; null and blank texts have none and are linked with nothing. Other
    columns are left out. ``doc_id`` has to be unique.
    """
    described = stored(_described(documents, width, percent), "described")
    copies = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("kept"))
    kept = described.join(copies.select(F.col("kept").alias("doc_id")), "doc_id", "left_semi").where("n_shingles > 0")

    met = kept.select("doc_id", "n_shingles", F.posexplode("first").alias("place", "gram"))
    hubs = met.groupBy("gram").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("gram", "hub")
    # Spark takes exploded arrays for far smaller than they are, and would broadcast them through its driver.
    met = stored(met.join(hubs.hint("merge"), "gram"), "met")

    # First each document is compared with one other for each n-gram where it meets any.
    by_hub = met.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = stored(_verified(by_hub, kept, documents, width, percent), "links")
    group = components(links)

    # Then with all that it meets and isn't connected to yet.
    known = met.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = known.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("gram")
    known = stored(known.join(mixed, "gram", "left_semi"), "unconnected")
    a, b = (known.select("gram", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "n_shingles", "place", "component", "hub"))) for side in "ab")
    # The smaller set of a pair needs fewer of its first n-grams, so texts that share only what many have don't meet.
    a = a.where((F.col("n_shingles_a") - F.col("place_a")) * (100 + percent) >= 2 * percent * F.col("n_shingles_a"))
    left = F.least(F.col("n_shingles_a") - F.col("place_a"), F.col("n_shingles_b") - F.col("place_b"))
    rest = (
        a.join(b, "gram")
        .where(F.struct("n_shingles_a", "doc_id_a") < F.struct(F.col("n_shingles_b").alias("n_shingles_a"), F.col("doc_id_b").alias("doc_id_a")))
        .where("component_a != component_b and doc_id_a != hub_a and doc_id_b != hub_b")
        .where(F.col("n_shingles_a") * 100 >= F.col("n_shingles_b") * percent)
        .where(left * (100 + percent) >= (F.col("n_shingles_a") + F.col("n_shingles_b")) * percent)
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
        .distinct()
    )
    more = _verified(rest, kept, documents, width, percent)
    group = components(group.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    classes = copies.join(group.withColumnRenamed("node", "kept"), "kept", "left").select("digest", F.coalesce("component", "kept").alias("component_id"))
    return described.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents that are 90 % alike in their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
