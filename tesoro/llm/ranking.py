"""Rank all documents for each of a set of queries by their common terms.

Terms are hashed into the coordinates of a sketch. A document's sketch holds in each
coordinate the largest impact of its terms there. Weighted by a query's terms, this
gives an upper bound of the document's score; one matrix product bounds a whole
batch of documents for a whole batch of queries. Exact scores are then computed in
descending order of the bounds, until these fall below the worst of the best scores so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.llm import words
from tesoro.llm.stored import stored

#: Documents that each query returns.
TOP = 50
#: Coordinates of a sketch.
COORDINATES = 1024
#: Queries, and terms in them, that are looked up at once; further ones follow in another pass.
BATCH_QUERIES, BATCH_TERMS = 1024, 1 << 20
#: Documents whose sketches are held at once.
BATCH_DOCUMENTS = 2048
#: Documents whose exact scores are computed before the bounds are looked at again.
_STEP = 64
#: Tasks whose results are merged first, so that no task merges those of all.
_MERGED_TASKS = 1000
_NO_ID = np.iinfo(np.int64).max


class Queries:
    """A batch of queries: their distinct terms' hashes, and the places of each query's terms in these."""

    def __init__(self, ids: list, texts: list[str | None]):
        hashes, counts = words.hash_words(pa.array(texts, pa.large_string()), words.ALPHANUMERIC)
        self.ids = ids
        self.terms = np.unique(hashes)
        self.of_query = [np.unique(np.searchsorted(self.terms, part)) for part in words.per_text(hashes, counts)]
        self.weights = np.zeros(len(self.terms), np.int64)
        self.documents = self.length = 0

    def weigh(self, documents: int, length: int, frequencies: np.ndarray) -> None:
        """Set the number of documents, their terms in all, and how many documents hold each term of the queries."""
        self.documents, self.length = documents, length
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequencies.tolist()], np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are terms of the queries, and the places of these."""
        places = np.searchsorted(self.terms, hashes)
        known = np.zeros(len(hashes), bool)
        within = places < len(self.terms)
        known[within] = self.terms[places[within]] == hashes[within]
        return known, places[known]


def _batches(queries: DataFrame) -> Iterator[Queries]:
    """The queries in batches of limited size; a single very long query is a batch of its own."""
    held: list[Row] = []
    size = 0
    for row in queries.toLocalIterator():
        more = len(row.text or "") // 2
        if held and (len(held) == BATCH_QUERIES or size + more > BATCH_TERMS):
            yield Queries(*map(list, zip(*held)))
            held, size = [], 0
        held.append(row)
        size += more
    if held:
        yield Queries(*map(list, zip(*held)))


def _frequencies(documents: DataFrame, queries: Queries) -> None:
    """Count over all documents what the queries' weights need."""
    shared = documents.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        found, totals = np.zeros(len(queries.terms), np.int64), np.zeros(2, np.int64)
        for batch in words.slices(batches):
            hashes, counts = words.hash_words(batch.column("text"), words.ALPHANUMERIC)
            totals += [np.count_nonzero(counts), counts.sum()]
            known, places = queries.find(hashes)
            document = np.repeat(np.arange(len(counts)), counts)[known]
            found += np.bincount(np.unique(places * len(counts) + document) // max(len(counts), 1), minlength=len(found))
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": np.concatenate([[-2, -1], at]), "n": np.concatenate([totals, found[at]])})

    counted = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    terms, n = (counted.column(name).to_numpy() for name in ("term", "n"))
    totals = dict(zip(terms[terms < 0].tolist(), n[terms < 0].tolist()))
    frequencies = np.zeros(len(queries.terms), np.int64)
    frequencies[terms[terms >= 0]] = n[terms >= 0]
    queries.weigh(totals.get(-2, 0), totals.get(-1, 0), frequencies)


class Ranking:
    """The best documents so far for each query of a batch."""

    def __init__(self, queries: Queries, top: int):
        self.queries, self.top = queries, top
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]  # scores, documents
        self.floor = np.ones(len(queries.ids))
        self.lookup = np.zeros((len(queries.ids), COORDINATES))
        for query, terms in enumerate(queries.of_query):
            np.add.at(self.lookup[query], self._coordinates(queries.terms[terms]), queries.weights[terms])

    @staticmethod
    def _coordinates(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(COORDINATES)).astype(np.int64)

    def add(self, doc_ids: np.ndarray, texts: pa.Array) -> None:
        """Take in a batch of documents."""
        hashes, counts = words.hash_words(texts, words.ALPHANUMERIC)
        if not len(hashes):
            return
        # Sorted by term and then document, equal ones are neighbours.
        order = np.argsort(hashes, kind="stable")
        hashes, document = hashes[order], np.repeat(np.arange(len(counts)), counts)[order]
        start = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (document[1:] != document[:-1])]))
        often = np.diff(np.append(start, len(hashes)))
        hashes, document = hashes[start], document[start]
        length = 50 + 50 * counts * self.queries.documents // self.queries.length
        impacts = 1_000_000_000 * often // (1000 * often + 20 * length[document])

        sketches = np.zeros((len(counts), COORDINATES))
        np.maximum.at(sketches.reshape(-1), document * COORDINATES + self._coordinates(hashes), impacts.astype(float))
        # Rounding must not take a bound below the score.
        bounds = self.lookup @ sketches.T * (1 + 1e-9)

        known, places = self.queries.find(hashes)
        self._rescore(doc_ids, bounds, places * len(counts) + document[known], impacts[known])

    def _rescore(self, doc_ids: np.ndarray, bounds: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> None:
        """Compute exact scores, highest bounds first, while a bound reaches the floor. ``keys`` ascend by term and document."""
        for query in np.flatnonzero(bounds.max(1) >= self.floor):
            terms = self.queries.of_query[query]
            likely = np.flatnonzero(bounds[query] >= self.floor[query])
            likely = likely[np.argsort(-bounds[query, likely], kind="stable")]
            for at in range(0, len(likely), _STEP):
                some = likely[at : at + _STEP]
                some = some[bounds[query, some] >= self.floor[query]]
                if not len(some) or not len(keys):
                    break
                wanted = terms[:, None] * bounds.shape[1] + some
                place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                scores = (np.where(keys[place] == wanted, impacts[place], 0) * self.queries.weights[terms, None]).sum(0)
                self._keep(query, scores[scores > 0], doc_ids[some[scores > 0]])

    def _keep(self, query: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = (np.concatenate(both) for both in zip(self.best[query], (scores, doc_ids)))
        order = np.lexsort((doc_ids, -scores))[: self.top]
        self.best[query] = scores[order], doc_ids[order]
        if len(order) == self.top:
            self.floor[query] = scores[order[-1]]

    def rows(self) -> pa.RecordBatch:
        """All documents kept, with the queries' places in the batch."""
        sizes = [len(scores) for scores, _ in self.best]
        scores, doc_ids = (np.concatenate(side) for side in zip(*self.best))
        return pa.RecordBatch.from_pydict(
            {"query": np.repeat(np.arange(len(sizes)), sizes), "doc_id": pa.array(doc_ids, mask=doc_ids == _NO_ID), "score": scores}
        )


def _search(documents: DataFrame, queries: Queries, top: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(shared.value, top)
        for batch in words.slices(batches):
            for at in range(0, batch.num_rows, BATCH_DOCUMENTS):
                part = batch.slice(at, BATCH_DOCUMENTS)
                ranking.add(pc.fill_null(part.column("doc_id"), _NO_ID).to_numpy(), part.column("text"))
        yield ranking.rows()

    return documents.mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. Terms are runs of
    ASCII letters and digits and of all non-ASCII characters; A-Z count as a-z. A score adds up, over a
    query's distinct terms, the term's rarity times its share in the document, which falls with the
    document's length (BM25 in whole numbers). Only scores above 0 count; equal ones rank by ascending ``doc_id``, null last.

    Null texts have no terms. Every row of ``queries`` is a query of its own, and every row of ``documents``
    a document, repeated or not. All documents are compared: each task keeps the best of its own,
    and these are merged.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    best_first = (F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    found = []
    for batch in _batches(queries.select("item_id", "text")):
        _frequencies(documents, batch)
        if not batch.length:
            continue
        kept = _search(documents, batch, top).withColumn("tasks", F.floor(F.spark_partition_id() / _MERGED_TASKS))
        for group in (["query", "tasks"], ["query"]):
            kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best_first))).where(F.col("rank") <= top)
        ids = F.array(*map(F.lit, batch.ids)) if len(batch.ids) else None
        found.append(stored(kept.select(F.get(ids, F.col("query").cast("int")).alias("item_id"), "rank", "doc_id", "score"), "ranked-documents"))
    if not found:
        return queries.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best of all documents for each benchmark item."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
