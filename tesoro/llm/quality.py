"""Quality classifier: importance resampling with hashed n-gram models.

Two generative models give each text's probability under target text and under
raw text that the target leaves out; both are fitted on labelled documents. The
log ratio is a document's importance weight. Gumbel noise on the weights turns
the k largest sums into a sample without replacement, drawn in proportion to
the weights. Unless k is given, it is the number of documents that the target model explains better.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm import words
from tesoro.llm.stored import stored

#: Words and runs of punctuation are counted in so many bins, and pairs of words in as many others.
BINS_BITS = 14
#: The last bin is for any word that follows itself, so that repetition counts whatever the word.
BINS = (2 << BINS_BITS) + 1
#: Labelled documents that the models are fitted on, at most about.
LABELLED_ROWS = 50_000
#: Counts added to each bin of both models.
PRIOR = 10.0
#: Scale of the Gumbel noise: small, so that sampling only shuffles doubtful documents.
TEMPERATURE = 0.1

_PUNCTUATION = ~words.ALPHANUMERIC
_PUNCTUATION[:33] = False


def _bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each word, pair of words and run of punctuation, and the text it belongs to."""
    bins, owners = [], []
    for table in (words.ALPHANUMERIC, _PUNCTUATION):
        hashes, counts = words.hash_words(texts, table)
        owner = np.repeat(np.arange(len(counts)), counts)
        bins.append((hashes >> np.uint64(64 - BINS_BITS)).astype(np.int64))
        owners.append(owner)
        if table is words.ALPHANUMERIC:
            # Odd factors make a pair's hash depend on the order of its words.
            pairs = words.mix(hashes[:-1] * np.uint64(3) + hashes[1:] * np.uint64(5)) >> np.uint64(64 - BINS_BITS)
            pairs = np.where(hashes[:-1] == hashes[1:], BINS - 1, pairs.astype(np.int64) + (1 << BINS_BITS))
            inside = owner[:-1] == owner[1:]
            bins.append(pairs[inside])
            owners.append(owner[1:][inside])
    return np.concatenate(bins), np.concatenate(owners)


def fit_weights(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of the target's and the raw text's probability for each bin.

    ``labels`` has ``doc_id`` and ``quality``: 1 for target text, 0 for text to
    leave out. Beyond LABELLED_ROWS, an even share of the labels is used. Without
    labels of both kinds all ratios are 0.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, LABELLED_ROWS / max(labels.count(), 1))
    # At most about LABELLED_ROWS rows, so they can be sent to all tasks.
    chosen = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).distinct())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BINS), np.int64)
        for batch in words.slices(batches, most_bytes=1 << 20):
            bins, owners = _bins(batch.column("text"))
            target = batch.column("quality").to_numpy(zero_copy_only=False)[owners].astype(bool)
            total[1] += np.bincount(bins[target], minlength=total.shape[1])
            total[0] += np.bincount(bins[~target], minlength=total.shape[1])
        kind, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(at), pa.array(total[kind, at])], ["quality", "bin", "n"])

    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality")
    found = rows.mapInArrow(count, "quality long, bin long, n long").groupBy("quality", "bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((2, BINS))
    counts[found["quality"].to_numpy(), found["bin"].to_numpy()] = found["n"].to_numpy()
    raw, target = counts
    if not raw.sum() or not target.sum():
        return np.zeros(len(raw))
    scaled = raw * (target.sum() / raw.sum())
    return np.log((target + PRIOR) / (scaled + PRIOR))


def _kth_largest(values: DataFrame, k: int) -> float:
    """The ``k``-th largest value of the only column, by counting ever narrower ranges."""
    column = F.col(values.columns[0])
    low, high = values.agg(F.min(column), F.max(column)).first()
    above, bins = 0, 1000
    while low is not None and np.nextafter(low, np.inf) < high:
        width = (high - low) / bins
        within = values.where((column >= low) & (column <= high))
        counts = dict(within.groupBy(F.least(F.floor((column - low) / width), F.lit(bins - 1)).alias("bin")).count().collect())
        for n in sorted(counts, reverse=True):
            if above + counts[n] >= k:
                break
            above += counts[n]
        if counts[n] == 1 or len(counts) == 1:
            return within.where(F.least(F.floor((column - low) / width), F.lit(bins - 1)) == n).agg(F.min(column)).first()[0]
        low, high = low + n * width, low + (n + 1) * width
    return low


def _drawn(documents: DataFrame, labels: DataFrame, temperature: float, k: int | None) -> DataFrame:
    """The documents drawn, with ``_log_weight``."""
    ratios = documents.sparkSession.sparkContext.broadcast(fit_weights(documents, labels))

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        weights = [np.zeros(0)]
        for part in words.slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), most_bytes=1 << 20):
            bins, owners = _bins(part.column(0))
            weights.append(np.bincount(owners, ratios.value[bins], minlength=part.num_rows))
        return pa.array(np.concatenate(weights))

    chance = (F.pmod(F.xxhash64(F.lit("gumbel"), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = documents.where(F.col("text").rlike(r"\S")).withColumn("_log_weight", weigh("text"))
    drawn: Column = F.col("_log_weight") - temperature * F.log(-F.log(chance))

    keys = stored(weighed.select(drawn.alias("drawn"), "_log_weight"), "weights")
    k = keys.where("_log_weight >= 0").count() if k is None else min(k, keys.count())
    if not k:
        return weighed.limit(0)
    return weighed.where(drawn >= _kth_largest(keys.select("drawn"), k))


def resample(documents: DataFrame, labels: DataFrame, temperature: float = TEMPERATURE, k: int | None = None) -> DataFrame:
    """The documents sampled as target-like, with their ``log_weight`` (a column of that name is replaced).

    ``k`` documents are drawn (all, if there are fewer; more only if rows share a ``doc_id`` and a
    weight), by default as many as have a weight of 0 or more. ``temperature`` scales the noise: with a
    small one nearly the same documents are drawn, with 1 each is drawn in proportion to its weight.
    Null and blank texts are never drawn. Equal texts have equal weights, but each row is drawn by
    itself; the noise depends on ``doc_id`` alone, so every run draws the same sample.
    """
    return _drawn(documents, labels, temperature, k).select(*[c for c in documents.columns if c != "log_weight"], F.col("_log_weight").alias("log_weight"))


def target_like(documents: DataFrame, labels: DataFrame, temperature: float = TEMPERATURE, k: int | None = None) -> DataFrame:
    """The documents that ``resample`` draws, with their own columns alone."""
    return _drawn(documents, labels, temperature, k).drop("_log_weight")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps, with their weights."""
    kept = resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return kept.select("doc_id", "log_weight")
