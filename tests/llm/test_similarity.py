"""The similarity join on small made-up texts, against comparing every pair."""

import random

import pytest

from tesoro.llm.similarity import similar_documents


def by_hand(texts, width, percent):
    sets = []
    for text in texts:
        w = text.split()
        sets.append({tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))} if w else set())
    of = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and of[i] != of[j]:
                low, high = sorted((of[i], of[j]))
                of = [low if c == high else c for c in of]
    return [(n, len(s), c) for n, (s, c) in enumerate(zip(sets, of))]


@pytest.mark.parametrize("width, percent", [(5, 80), (3, 90)])
def test_no_link_is_lost(spark, width, percent):
    """Copies with some words changed, cut or added, near the limit on both sides."""
    draw = random.Random(width)
    texts = []
    for family in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(20, 120))]
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                at = draw.randrange(len(copy))
                copy[at : at + draw.randrange(2)] = [f"n{draw.randrange(9999)}"] * draw.randrange(2)
            texts.append(" ".join(copy[draw.randrange(3) : len(copy) - draw.randrange(8)]))
    # Form letters: alike but for two words, which is too much for a link.
    texts += [" ".join(f"f{i}" if i not in (15, 40) else f"name{n}{i}" for i in range(60)) for n in range(40)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, similar_documents(documents, width, percent).collect())) == by_hand(texts, width, percent)
