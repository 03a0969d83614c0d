"""License scans, compared with a plain search of every word position. All texts are made up for the test."""

import random
import re

from tesoro.llm.licenses import NOTICES, PHRASES, scan_licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def scan(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return {r.doc_id: r for r in scan_licenses(rows).collect()}


def test_phrases_match_a_plain_search(spark):
    draw = random.Random(7)
    parts = [*PHRASES, "under the", "MIT license", "mit", "cc by", "nc", "Version 2!", "apache"]
    texts = [" ".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(300)]
    got = scan(spark, texts)
    for i, text in enumerate(texts):
        found = WORDS.findall(text.lower())
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(found)) if found[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        expected = (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == expected


def test_notices_tolerate_small_changes_only(spark):
    notices = list(NOTICES)
    whole = [f"Some words before. {text} and after" for text in notices]
    inserted = [" ".join([*text.split()[:6], "really", *text.split()[6:]]) for text in notices if len(text.split()) > 14]
    halves = [" ".join(text.split()[: len(text.split()) // 2]) for text in notices]
    got = scan(spark, whole + inserted + halves)
    assert [got[i].labels for i in range(len(whole))] == list(NOTICES.values())
    assert all(got[len(whole) + i].labels for i in range(len(inserted)))
    assert all(not got[len(whole) + len(inserted) + i].labels for i in range(len(halves)))


def test_repeated_and_scattered_parts_of_a_notice_are_no_license(spark):
    free = next(text for text in NOTICES if text.startswith("this program")).split()
    scattered = " ".join(" ".join([*free[at : at + 3], *["filler"] * 9]) for at in range(len(free) - 2))
    got = scan(spark, ["copy of this " * 30, "free software you " * 500, scattered])
    assert all((r.labels, r.score) == ("", 0) for r in got.values())
