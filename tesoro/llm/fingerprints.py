"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every distinct shingle hash below a fixed fraction of the
hash range, so it grows with its text, and the share of a short text that a
very long one contains can be estimated from the two fingerprints alone. A
text with fewer than ``LEAST`` hashes below the fraction keeps its ``LEAST``
smallest (or all), and the fingerprint records up to which hash it is
complete. Fingerprints merge: unite the hashes up to the smaller limit.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm import words

SHINGLE_WORDS = 5
FRACTION = 1 / 4
LEAST = 64
_TOP = 2**64 - 1


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a text's shingle hashes: its limit, then the kept hashes, ascending."""
    distinct = np.unique(shingles)
    limit = int(_TOP * FRACTION)
    if len(distinct) <= LEAST:
        limit = _TOP
    elif distinct[LEAST - 1] > limit:
        limit = int(distinct[LEAST - 1])
    return np.concatenate([np.array([limit], np.uint64), distinct[distinct <= np.uint64(limit)]])


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts taken together."""
    limit = min(a[0], b[0])
    both = np.union1d(a[1:], b[1:])
    return np.concatenate([np.array([limit], np.uint64), both[both <= limit]])


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other has too, 0 to 1.

    Two texts without words are alike (1); one without words is like no other (0).
    Of a short text beside a long one, only hashes below FRACTION count, and with
    none the result is 0. A text wholly within one of 5000 shingles more got 0 in 7 %
    of trials if it had 10 shingles, and in none of 2000 with 30. With half of it
    there, the mean error was 0.27 for 10 shingles, 0.14 for 30 and 0.07 for 100.
    """
    limit = min(a[0], b[0])
    x = a[1 : np.searchsorted(a[1:], limit, "right") + 1]
    y = b[1 : np.searchsorted(b[1:], limit, "right") + 1]
    if not len(x) or not len(y):
        return float(len(a) == len(b) == 1)
    return len(np.intersect1d(x, y, assume_unique=True)) / min(len(x), len(y))


def encode(a: np.ndarray) -> str:
    """A sketch as text; equal sketches have equal texts."""
    return base64.b64encode(a.astype("<u8").tobytes()).decode()


def decode(text: str) -> np.ndarray:
    """The sketch that ``encode`` wrote."""
    return np.frombuffer(base64.b64decode(text), "<u8")


def sketches(texts: list[str]) -> list[np.ndarray]:
    """Sketches of many texts."""
    hashes, counts = words.hash_words(pa.array(texts, pa.large_string()))
    return [sketch(part) for part in words.per_text(*words.shingles(hashes, counts, SHINGLE_WORDS))]


def fingerprint(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add a ``fingerprint`` column to the documents.

    Null and empty texts have the fingerprint of no words; other columns pass through.
    """

    @F.pandas_udf("string")
    def of(column: pd.Series) -> pd.Series:
        return pd.Series([encode(s) for s in sketches(column.fillna("").tolist())])

    return documents.withColumn("fingerprint", of(F.col(text)))


def _in_order(documents: DataFrame) -> DataFrame:
    """Deal the documents out by ascending id, each part ending with the next part's first document.

    The columns are ``doc_id``, ``text`` and ``guest``, which marks those added
    documents. After the last document comes the first.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("place"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [i / parts for i in range(1, parts)] or [0.5]
    found = rows.agg(F.percentile_approx("place", quantiles, 100 * parts)).first()[0] or []
    bounds = np.array(sorted(set(found)), np.int64)

    @F.pandas_udf("int")
    def part_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, place.to_numpy(), "right").astype(np.int32))

    # One row for each part: the document it starts with.
    heads = sorted(rows.select("place", part_of("place").alias("part")).groupBy("part").agg(F.min("place")).collect())
    before = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    guests = F.broadcast(spark.createDataFrame(before or [(0, 0)], "head long, before int"))
    return (
        rows.withColumn("part", part_of("place"))
        .join(guests, F.col("place") == F.col("head"), "left")
        .withColumn("to", F.explode(F.expr("if(before is null, array(struct(part, false as guest)), array(struct(part, false as guest), struct(before as part, true as guest)))")))
        .select("place", "doc_id", "text", "to.guest", "to.part")
        .repartitionById(len(bounds) + 1, F.col("part"))
        .sortWithinPartitions("guest", "place", "text")
        .select("doc_id", "text", "guest")
    )


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare both and the next document.

    The edited copy has the last quarter of the text's characters replaced by
    the first ones of the next document (by ascending ``doc_id``; after the last
    comes the first). ``near_edited`` and ``near_next`` are estimated
    containments. A null text reads as empty, a null id comes first, and rows
    with equal ids follow each other by text. Other columns are left out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in words.slices(batches):
            ids, texts, guests = (batch.column(i).to_pylist() for i in range(3))
            own = sketches(texts)
            if held:
                ids, texts, guests, own = [held[0], *ids], [held[1], *texts], [False, *guests], [held[2], *own]
            held = None if guests[-1] else (ids[-1], texts[-1], own[-1])
            if True in guests:  # only the first of them is the next document
                end = guests.index(True)
                held = None
            else:
                end = len(ids) - 1
            if end <= 0:
                continue
            edited = [a[: len(a) - len(a) // 4] + b[: len(a) // 4] for a, b in zip(texts[:end], texts[1 : end + 1])]
            other = sketches(edited)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[:end], pa.int64()),
                    pa.array(map(len, texts[:end]), pa.int64()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                    pa.array(map(encode, own[:end])),
                    pa.array(map(encode, other)),
                    pa.array(map(containment, own[:end], other), pa.float64()),
                    pa.array(map(containment, own[:end], own[1 : end + 1]), pa.float64()),
                ],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _in_order(documents).mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and the next document."""
    return compare_with_edited(spark.read.parquet(f"{data_dir}/documents.parquet"))
