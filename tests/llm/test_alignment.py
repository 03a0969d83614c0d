"""Alignment of two tokenizers' tokens, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tesoro.llm import alignment

BYTE_FILE, PIECE_FILE = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def by_hand(texts):
    """The same result by comparing all tokens of a text with each other."""
    a_side, b_side = Tokenizer.from_file(BYTE_FILE), sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    a_side.encode_special_tokens = True
    values = {c: b for b, c in enumerate(alignment.byte_alphabet())}
    rows, linked = [], []
    for text in texts:
        whole = f" {text}".encode()
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        bytes_a = [bytes(values[c] for c in a_side.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, b_side.id_to_piece(b))]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            rows.append((0, 0, 0, 0, ""))
            linked.append(Counter())
            continue
        spans = []
        for side in (bytes_a, bytes_b):
            ends = np.cumsum([len(t) for t in side]).tolist()
            spans.append(list(zip([0, *ends], ends)))
        links = Counter((a[i], b[j]) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e)
        groups, at = [], [0, 0]
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            upto = [sum(e <= end for _, e in side) for side in spans]
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip((a, b), at, upto)))
            at = upto
        rows.append((len(a), len(b), len(groups), sum(links.values()), ";".join(groups)))
        linked.append(links)
    counts = Counter(pair for links in linked for pair in links)
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [
        (*row, sum(n for p, n in links.items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in links.items()))
        for row, links in zip(rows, linked)
    ]


ODD = ["", " ", "a", "  two  spaces ", "a\n\tb\r\n", "▁ already a mark", "<s>x</s> <0x41> <unk> <|endoftext|>", "日本語のテキスト", "é̀ ﬁne ½", "\x00\x01", "👩‍👩‍👧 smile", "a" * 300]


def test_documents_match_a_comparison_of_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", 400)  # several chunks in every task
    random.seed(5)
    texts = [*ODD, None, *("".join(random.choices("the rain in Spain, ñandú 12.5\n é", k=random.randrange(1, 90))) for _ in range(60)), "the rain", "the rain"]
    rows = [(n, t, "clash") for n, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    found = {row.doc_id: tuple(row)[1:] for row in alignment.align_documents(documents, BYTE_FILE, PIECE_FILE).collect()}
    assert [found[n] for n in range(len(texts))] == by_hand([t or "" for t in texts])
    digests = {row.doc_id: row.groups for row in alignment.align_documents(documents, BYTE_FILE, PIECE_FILE, digest=True).collect()}
    assert digests == {n: hashlib.sha256(row[4].encode()).hexdigest() if row[4] else "" for n, row in found.items()}


def test_no_documents(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), BYTE_FILE, PIECE_FILE).count() == 0


@pytest.mark.parametrize("work", [1, 2, 3, 7, 100])
def test_pieces_of_any_size_find_the_same(work):
    rng = np.random.default_rng(work)
    for size in (1, 2, 10, 200):
        end = size * 3
        a, b = (np.append(np.flatnonzero(rng.random(end - 1) < 0.4) + 1, end) for _ in range(2))
        i, j = alignment.diagonal_cuts(a, b, work)
        assert (np.diff(i + j) <= work).all() and i[-1] == len(a) and j[-1] == len(b)
        link_a, link_b, last_a, last_b = alignment.overlaps(a, b, work)
        starts_a, starts_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        expected = {(x, y) for x in range(len(a)) for y in range(len(b)) if starts_a[x] < b[y] and starts_b[y] < a[x]}
        assert len(link_a) == len(expected) and set(zip(link_a.tolist(), link_b.tolist())) == expected
        assert a[last_a].tolist() == b[last_b].tolist() == sorted(set(a) & set(b))
