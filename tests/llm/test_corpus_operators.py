"""Corpus operators on small made-up rows, compared with plain versions of what they compute."""

import hashlib
import os
import re

import numpy as np
import pytest

SCHEMA = "doc_id long, text string, lang string, label string, digest string"
PASSAGE = " ".join(f"word{i}" for i in range(60))
# Made-up texts: null, empty, blank, copies, a near copy, one long text and one without letters.
TEXTS = [
    None, "", "  \n ", "One", "one two", PASSAGE, PASSAGE, PASSAGE + " more", f"Intro line\n{PASSAGE}\nend",
    "Released under the MIT License. CC BY-NC", "12 34 !!", "é É ß 日本語 <|endoftext|>", "a b c d e f g " * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_fingerprints(docs, empty):
    from tesoro.llm.fingerprints import compare_with_edited, containment, merge, sketches

    got = by_id(compare_with_edited(docs))
    whole = [t or "" for t in TEXTS]
    for i, text in enumerate(whole):
        cut = len(text) // 4
        edited = text[: len(text) - cut] + whole[(i + 1) % len(whole)][:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[5].fingerprint == got[6].fingerprint and got[5].near_next == 1 and got[3].near_next == 0
    assert compare_with_edited(empty).count() == 0
    part, all_words = sketches([PASSAGE, PASSAGE + " " + " ".join(f"other{i}" for i in range(9000))])
    assert containment(part, all_words) > 0.9 and containment(merge(part, all_words), all_words) == 1


def test_fingerprints_of_short_texts_within_a_long_one():
    from tesoro.llm.fingerprints import containment, sketches

    short = [" ".join(f"word{i}" for i in range(at, at + 40)) for at in range(0, 4000, 40)]
    *parts, whole = sketches([*short, " ".join(short)])
    assert all(containment(part, whole) == 1 for part in parts)


def test_licenses(docs, empty):
    from tesoro.llm.licenses import scan_licenses

    got = by_id(scan_licenses(docs))
    assert len(got) == len(TEXTS) and scan_licenses(empty).count() == 0
    assert (got[9].n_base, got[9].first_word, got[9].last_word, got[9].base_labels) == (2, 1, 5, "cc-by-nc,mit")
    assert (got[0].n_words, got[0].labels, got[0].score, got[0].first_word) == (0, "", 0, None)


def test_similar_documents(docs, empty):
    from tesoro.llm.similarity import similar_documents

    got = by_id(similar_documents(docs, 3, 90))
    sets = {}
    for i, text in enumerate(TEXTS):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert similar_documents(empty).count() == 0


def test_near_copies_with_an_id_whose_hash_ends_in_zeros(spark):
    from tesoro.llm.similarity import similar_documents

    rows = spark.createDataFrame([(25317696, PASSAGE), (7, PASSAGE + " more")], "doc_id long, text string")
    assert rows.where("pmod(xxhash64(doc_id), 1 << 24) = 0").count() == 1
    assert {r.component_id for r in similar_documents(rows, 3, 90).collect()} == {7}


def test_components_of_a_long_chain(spark):
    from tesoro.llm.components import components

    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_bpe_equals_the_library(docs):
    from tokenizers import Tokenizer

    from tesoro.llm.bpe import TOKENIZER_FILE, encode_and_decode

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    library, sha = Tokenizer.from_file(path), lambda t: hashlib.sha256(t.encode()).hexdigest()
    for i, row in by_id(encode_and_decode(docs, path)).items():
        ids = library.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert row.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_line_dedup(docs, empty):
    from tesoro.llm.line_runs import dedup_lines

    got = by_id(dedup_lines(docs))
    assert [got[i].text for i in (0, 1, 4, 5, 6, 8)] == [None, "", "one two", PASSAGE, "", "Intro line\nend"]
    assert got[8].lines_removed == 1 and got[5].label == "x" and len(got) == len(TEXTS)
    assert dedup_lines(empty).count() == 0


def test_line_dedup_counts_words_of_any_script(spark):
    from tesoro.llm.line_runs import dedup_lines

    # Made-up passages of 60 words or characters, and short lines that may repeat.
    long = [PASSAGE.replace(" ", "\t"), PASSAGE.replace(" ", "　"), "春夏秋冬東西" * 10, "กขคงจฉ" * 10]
    short = ["one  two" + " " * 80, "春夏秋冬"]
    rows = [(2 * i + n, text) for i, text in enumerate(long + short) for n in range(2)]
    got = by_id(dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[2 * i + 1].text for i in range(6)] == [""] * 4 + short
    assert all(got[2 * i].lines_removed == 0 for i in range(6))


def test_top_products(spark):
    from tesoro.llm.nearest import top_products

    rng = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(700, 8)))]
    vectors[3], vectors[4], vectors[5] = (3, None), (4, [None] * 8), (5, [float("inf")] * 8)
    vectors[6] = (6, vectors[7][1])
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_products(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()}
    held = {i: np.floor(256 * np.array(v)) for i, v in vectors if i not in (3, 4, 5)}
    for q in range(0, 700, 50):
        best = sorted((-int(held[q] @ v), i) for i, v in held.items() if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]


def test_language_and_quality(spark, docs, empty):
    from tesoro.llm.language import identify_language
    from tesoro.llm.quality import resample

    made_up = {"en": "the cat and the dog with that", "de": "der hund und die katze mit dem", "fr": "le chien et la chatte avec une"}
    known = spark.createDataFrame([(i, f"{text} {i}", lang, "", "") for lang, text in made_up.items() for i in range(20)], SCHEMA)
    assert identify_language(known, known).where("lang_pred != lang or score <= 0 or score > 1").count() == 0
    got = by_id(identify_language(docs, known))
    assert [got[i].lang_pred for i in (0, 1, 2, 10)] == ["und"] * 4
    assert identify_language(docs, empty).where("lang_pred != 'und'").count() == 0

    rows = [(i, PASSAGE if i % 2 else "spam $$$ *** " * 20, "", "", "") for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    assert sorted(by_id(resample(spark.createDataFrame(rows, SCHEMA), labels))) == list(range(1, 40, 2))
    # Without labels all texts are alike; blank ones are never drawn.
    assert resample(docs, labels.limit(0)).count() == sum(bool((t or "").strip()) for t in TEXTS) and resample(empty, labels).count() == 0


def test_quality_rejects_a_repeated_word(spark):
    from tesoro.llm.quality import resample

    # Made-up texts: good ones use the word "the" often, junk says one word over and over.
    good = " ".join(f"the word{i}" for i in range(60))
    rows = [(i, good if i % 2 else f"junk{i} " * 100, "", "", "") for i in range(40)] + [(40, "the " * 100, "", "", "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    assert sorted(by_id(resample(spark.createDataFrame(rows, SCHEMA), labels))) == list(range(1, 40, 2))


def test_known_languages(spark, docs, empty):
    from tesoro.llm.language import in_known_languages

    # Made-up texts: words of three languages, and one that is as much in each of them as in the others.
    made_up = {"en": "the cat and dog with that from this have", "es": "el perro y la gata con una casa para", "ru": "собака и кошка с домом на что это как"}
    rows = [(i * 20 + n, " ".join((text.split() * 5)[n : n + 30]), lang, "", "") for i, (lang, text) in enumerate(made_up.items()) for n in range(20)]
    known = spark.createDataFrame(rows, SCHEMA)
    strange = spark.createDataFrame([(100, "el the perro and la dog собака и", None, "", ""), (101, "12 34", None, "", ""), (102, None, None, "", "")], SCHEMA)
    assert sorted(by_id(in_known_languages(known.union(strange), known))) == list(range(60))
    assert sorted(by_id(in_known_languages(docs, empty))) == [i for i, t in enumerate(TEXTS) if re.search("[^\\W\\d_]", t or "")]


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    from tesoro.llm.packing import TOKENIZER_FILE, pack_documents

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(docs, path).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        size = sum(n for _, n in own)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and size <= 2048 and size & (size - 1) == 0
    assert pack_documents(empty, path).count() == 0


def test_packing_limits_tokens_that_bear_loss(spark):
    from tokenizers import Tokenizer

    from tesoro.llm.packing import TOKENIZER_FILE, pack_documents

    # Made-up questions and answers; only the answers bear loss.
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    asked, answered = " é why" * 30, " because" * 20
    rows = [(i, asked + answered, [(len(asked), len(asked + answered))]) for i in range(40)]
    turns = spark.createDataFrame(rows, "doc_id long, text string, answers array<struct<start: int, end: int>>").coalesce(1)
    pieces = pack_documents(turns, path, loss_tokens=100, loss="answers").collect()
    bearing = {*Tokenizer.from_file(path).encode(" because", add_special_tokens=False).ids, 1}
    counts = {}
    for p in pieces:
        counts[p.sequence_id] = counts.get(p.sequence_id, 0) + sum(i in bearing for i in np.frombuffer(p.ids, "<u4").tolist())
    assert 50 < max(counts.values()) <= 100
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())


def test_packing_limits():
    from tesoro.llm.packing import Packer

    packer = Packer(tokens=64, segments=4, loss_tokens=20)
    pieces = []
    for n in range(40):
        size = n % 30 + 1
        pieces += packer.add(n, np.arange(size), np.arange(size) % 2 == 0)
    pieces += packer.fill()
    assert sum(len(p[2]) for p in pieces) == sum(n % 30 + 1 for n in range(40))
    for sequence in {p[3] for p in pieces}:
        own = [p for p in pieces if p[3] == sequence]
        assert len(own) <= 4 and sum((p[2] % 2 == 0).sum() for p in own) <= 20


def test_url_rules(spark):
    from tesoro.llm.url_rules import judge_urls

    urls = {
        None: (None, "allow"), "no url": (None, "allow"), "http://a.net/x": ("net/", "block"), "http://a.net": (None, "allow"),
        "https://WWW.Example.NET/en/1?q": ("example.net/en/", "allow"), "http://example.com/de/": ("example.com/de/", "block"),
        "http://notexample.com/de/": (None, "allow"), "http://x.org/fr/a#b": ("org/fr/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*urls, "http://a.net/x"])], "page_id long, url string, rule string")
    got = judge_urls(pages).collect()
    assert len(got) == len(urls) + 1 and all((r.rule, r.verdict) == urls[r.url] for r in got)
    nested = [("org", "/", "block"), ("org", "/a", "allow"), ("org", "/a/b", "block")]
    pages = spark.createDataFrame([(1, "u://x.org/a/c"), (2, "u://org/a/b/c"), (3, "u://org/b")], "page_id long, url string")
    assert {r.page_id: r.rule for r in judge_urls(pages, nested).collect()} == {1: "org/a", 2: "org/a/b", 3: "org/"}
    assert judge_urls(pages.limit(0)).count() == 0
