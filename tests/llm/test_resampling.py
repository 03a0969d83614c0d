"""Importance resampling, compared with sorting all noisy weights. All texts are made up for the test."""

import random

from tesoro.llm.quality import resample

GOOD, JUNK = "the river runs past an old stone mill and quiet fields".split(), "buy click free now win cash !!! $$$".split()


def test_the_k_largest_noisy_weights_are_drawn(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(GOOD, k=12) if i % 2 else draw.choices(JUNK, k=12)) for i in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 400, 3)], "doc_id long, quality int")
    weights = {r.doc_id: r.log_weight for r in resample(documents, labels, k=400).collect()}
    assert len(weights) == 400 and resample(documents, labels, k=0).count() == 0

    # Without noise to speak of, the documents with the largest weights are drawn.
    drawn = {r.doc_id for r in resample(documents, labels, temperature=1e-9, k=150).collect()}
    ranked = sorted(weights.values(), reverse=True)
    assert {i for i, w in weights.items() if w > ranked[149]} <= drawn <= {i for i, w in weights.items() if w >= ranked[149] - 1e-6}

    # With much noise, junk is drawn as well, but always k documents.
    mixed = {r.doc_id for r in resample(documents, labels, temperature=100.0, k=150).collect()}
    assert len(mixed) == 150 and {i % 2 for i in mixed} == {0, 1}
    assert {r.doc_id % 2 for r in resample(documents, labels).collect()} == {1}
