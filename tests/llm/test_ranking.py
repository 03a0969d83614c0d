"""Ranked search over small made-up documents, against plain scoring of every pair."""

import math
import random
import re
from collections import Counter

import pytest

from tesoro.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(documents, queries, top):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    rows = []
    for item_id, text in queries:
        scored = []
        for doc_id, bag in bags:
            score = 0
            for t in set(terms(text)) & set(bag):
                m = 50 + 50 * bag.total() * n_docs // total
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1000000000 * bag[t] // (1000 * bag[t] + 20 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return rows


def key(row):
    return [(x is None, x or 0) for x in row]


@pytest.fixture(scope="module")
def tables():
    random.seed(11)
    vocabulary = [f"w{int(random.paretovariate(0.6)) % 700}" for _ in range(3000)] + ["ÑANDÚ", "ñandú", "12", "a_b", "日本語"]
    documents = [(n, " ".join(random.choices(vocabulary, k=random.choice((1, 5, 40, 300))))) for n in range(700)]
    documents += [(1000, None), (1001, ""), (1002, "?!"), (3, "w1 w2 w3"), (None, "w1 w2"), (None, None), (1003, "w5 " * 40_000)]
    documents += [(2000 + n, "w1 w2 w3 W4") for n in range(90)]  # ties beyond the limit
    queries = [(n, " ".join(random.choices(vocabulary, k=random.choice((1, 3, 30))))) for n in range(40)]
    return documents, [*queries, (90, None), (91, "absent"), (92, "w1 w2 w3 w4"), (92, "w1 w2 w3 w4"), (93, "Ñandú, 12")]


@pytest.mark.parametrize("batch", [1024, 7])
def test_all_pairs_give_the_same(spark, tables, monkeypatch, batch):
    monkeypatch.setattr(ranking, "BATCH_QUERIES", batch)
    documents, queries = tables
    found = ranking.rank_documents(
        spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, doc_id int"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(by_hand(documents, queries, 50), key=key)


def test_empty_tables(spark, tables):
    documents = spark.createDataFrame(tables[0][:5], "doc_id long, text string")
    queries = spark.createDataFrame(tables[1], "item_id long, text string")
    assert ranking.rank_documents(documents, queries.limit(0)).count() == 0
    assert ranking.rank_documents(documents.limit(0), queries).count() == 0


def test_bounds_spare_exact_scores(tables):
    """Later documents are scored only if their bound reaches the worst of the best so far."""
    import numpy as np
    import pyarrow as pa

    documents = [(n, t) for n, t in tables[0] if n is not None]
    queries = ranking.Queries([1], ["w1 w44 w97 w250"])
    queries.weigh(700, 60_000, np.array([400, 30, 9, 2]))
    search, scored = ranking.Ranking(queries, 5), []
    keep = search._keep
    search._keep = lambda query, scores, ids: (scored.extend(ids), keep(query, scores, ids))
    for _ in range(3):
        search.add(np.array([n for n, _ in documents]), pa.array([t for _, t in documents]))
    assert len(scored) < len(documents)
