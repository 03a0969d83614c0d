"""Align the tokens of a byte-level and a sentence-piece tokenizer over the same bytes.

Both tokenizers cut a text into tokens, so both give an ascending list of byte
offsets where tokens end. Merging the two lists shows which tokens overlap and
where both end together. The merge is divided by diagonals: a binary search finds
where each crosses the merge path, so the pieces between them have equal work and
need nothing from each other. A piece emits the overlaps at its token ends; a group
that goes on over a boundary is stitched from the cuts on either side.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesoro.llm import words
from tesoro.llm.bpe import byte_alphabet
from tesoro.llm.packing import TOKENIZER_FILE, byte_level_encoding, encode_text
from tesoro.llm.stored import stored

PIECE_FILE = "piece_bpe_32k.model"
#: Token ends that each piece of a merge has.
PIECE_ENDS = 1 << 16
#: Text that is aligned, and whose overlapping pairs are listed, at once.
CHUNK_BYTES = 3 << 20


def diagonal_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where every ``work``-th diagonal crosses the merge path of two ascending arrays.

    ``a[:i]`` and ``b[:j]`` are then the first ``i + j`` of both; of equal values, that of ``a`` comes first.
    """
    total = len(a) + len(b)
    diagonals = np.append(np.arange(0, total, work), total)
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        more = open_.copy()
        more[open_] = a[middle[open_]] <= b[diagonals[open_] - 1 - middle[open_]]
        low = np.where(more, middle + 1, low)
        high = np.where(open_ & ~more, middle, high)
    return low, diagonals - low


def merge_piece(a: np.ndarray, b: np.ndarray, i0: int, i1: int, j0: int, j1: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlaps and common ends that a piece of the merge finds: indices in ``a`` and ``b`` of either."""
    x, y = a[i0:i1], b[j0:j1]
    # A token that ends at e overlaps the first one of the other side that doesn't end before e.
    in_b = j0 + np.searchsorted(y, x)
    in_a = i0 + np.searchsorted(x, y)
    both = np.zeros(len(y), bool)
    within = in_a < i1
    both[within] = a[in_a[within]] == y[within]
    if i0 and len(y) and a[i0 - 1] == y[0]:  # the piece before holds the other token that ends here
        both[0], in_a[0] = True, i0 - 1
    ends_b = np.arange(j0, j1)
    return np.concatenate([np.arange(i0, i1), in_a[~both]]), np.concatenate([in_b, ends_b[~both]]), in_a[both], ends_b[both]


def overlaps(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, and the last tokens of all groups, given both sides' ends."""
    i, j = diagonal_cuts(a, b, work)
    pieces = [merge_piece(a, b, *at) for at in zip(i[:-1], i[1:], j[:-1], j[1:])]
    return tuple(np.concatenate(found) for found in zip(*pieces)) if pieces else (np.zeros(0, np.int64),) * 4


class Tokenizers:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, settings: str, model: bytes):
        self.byte_level = byte_level_encoding(settings)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        by_piece = [bytes([int(p[3:-1], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        special = set(self.byte_level._special_tokens.values())
        by_byte = [b"" if i in special else self.byte_level.decode_single_token_bytes(i) for i in range(self.byte_level.n_vocab)]
        self.tokens = [pa.array(side, pa.large_binary()) for side in (by_byte, by_piece)]
        self.lengths = [np.array([len(t) for t in side], np.int64) for side in (by_byte, by_piece)]
        most = max(map(len, self.tokens))
        #: Each id in decimal, followed by each of the three signs that may stand after it.
        self.written = pa.array([f"{i}{sign}".encode() for i in range(most) for sign in ",|;"], pa.large_binary())

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side all texts' ids in one array, and how many each text has.

        Texts that are empty, or that a tokenizer changes, have none.
        """
        found = [
            [np.array(encode_text(self.byte_level, f" {t}") if t else [], np.int32) for t in texts],
            [np.array(self.pieces.encode(t), np.int32) for t in texts],
        ]
        whole = np.ones(len(texts), bool)
        sides = []
        for tokens, ids in zip(self.tokens, found):
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.concatenate(ids) if len(ids) else np.zeros(0, np.int32)
            joined, where = _joined(tokens, flat, counts)
            for at, text in enumerate(texts):
                whole[at] &= bool(text) and joined[where[at] : where[at + 1]] == f" {text}".encode()
            sides.append((flat, counts))
        return [(ids[np.repeat(whole, counts)], np.where(whole, counts, 0)) for ids, counts in sides]


def _joined(strings: pa.Array, at: np.ndarray, counts: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The strings at the given places, joined, and where each part of ``counts`` strings starts in them."""
    taken = strings.take(pa.array(at))
    _, offsets, data = taken.buffers()
    offsets = np.frombuffer(offsets, np.int64) if len(at) else np.zeros(1, np.int64)
    return memoryview(data or b"").cast("B"), offsets[np.concatenate([[0], np.cumsum(counts)])]


@functools.lru_cache(maxsize=1)
def _tokenizers(settings: str, model: bytes) -> Tokenizers:
    return Tokenizers(settings, model)


def align(tokenizers: Tokenizers, texts: list[str]) -> tuple[list[dict], dict]:
    """Align a list of texts; returns a row for each text and the pairs of ids that overlap.

    The pairs are ``pairs``, distinct over all texts, as ``a * 2**32 + b``;
    ``n_docs``, how many texts hold each; and for each text in turn (``sizes``
    entries each) the place in ``pairs`` and how often it occurs (``links``).
    """
    (ids_a, n_a), (ids_b, n_b) = tokenizers.encode(texts)
    ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(tokenizers.lengths, (ids_a, ids_b)))
    link_a, link_b, last_a, last_b = overlaps(ends_a, ends_b)

    # Groups in writing: the ids of one side, then those of the other.
    before_a, before_b = (np.concatenate([[0], last[:-1] + 1]) if len(last) else last for last in (last_a, last_b))
    written = np.empty(len(ids_a) + len(ids_b), np.int64)
    written[np.arange(len(ids_a)) + np.repeat(before_b, last_a + 1 - before_a)] = ids_a * 3
    written[np.arange(len(ids_b)) + np.repeat(last_a + 1, last_b + 1 - before_b)] = ids_b * 3
    written[last_a + before_b] += 1
    written[last_b + last_a + 1] += 2
    groups, where = _joined(tokenizers.written, written, n_a + n_b)

    first_a = np.concatenate([[0], np.cumsum(n_a)])
    of_text = np.repeat(np.arange(len(texts)), n_a)
    n_groups, n_links = (np.bincount(of_text[at], minlength=len(texts)) for at in (last_a, link_a))
    rows = [
        {"n_a": a, "n_b": b, "n_groups": g, "n_links": n, "groups": bytes(groups[start : max(end - 1, start)]).decode()}
        for a, b, g, n, start, end in zip(*(x.tolist() for x in (n_a, n_b, n_groups, n_links, where[:-1], where[1:])))
    ]

    width = np.int64(len(tokenizers.lengths[1]))
    all_pairs = width * len(tokenizers.lengths[0])
    keys, times = np.unique(of_text[link_a] * all_pairs + ids_a[link_a] * width + ids_b[link_b], return_counts=True)
    pairs, place, n_docs = np.unique(keys % all_pairs, return_inverse=True, return_counts=True)
    sizes = np.bincount(keys // all_pairs, minlength=len(texts))
    return rows, {"pairs": (pairs // width << 32) + pairs % width, "n_docs": n_docs, "sizes": sizes, "links": np.stack([place, times], 1).astype("<u4")}


_ROW = pa.struct([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string())])
_CHUNK = pa.schema(
    [("chunk", pa.int64()), ("texts", pa.list_(_ROW)), ("pairs", pa.list_(pa.int64())), ("n_docs", pa.list_(pa.int64())), ("sizes", pa.binary()), ("links", pa.binary())]
)
_CHUNK_DDL = (
    "chunk long, texts array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups: string>>,"
    " pairs array<long>, n_docs array<long>, sizes binary, links binary"
)


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each text's links."""
    for batch in batches:
        for at in range(batch.num_rows):
            texts, counts, best, sizes, links = (batch.column(name)[at] for name in ("texts", "counts", "best", "sizes", "links"))
            sizes, links = np.frombuffer(sizes.as_py(), "<i8"), np.frombuffer(links.as_py(), "<u4").reshape(-1, 2).astype(np.int64)
            sums = []
            for values in (best, counts):
                values = values.values.to_numpy(zero_copy_only=False).astype(np.int64) if len(links) else np.zeros(0, np.int64)
                running = np.concatenate([[0], np.cumsum(values[links[:, 0]] * links[:, 1])])
                ends = np.cumsum(sizes)
                sums.append(pa.array(running[ends] - running[ends - sizes]))
            fields = dict(zip([f.name for f in _ROW], texts.values.flatten()))
            yield pa.RecordBatch.from_pydict(fields | dict(zip(("n_best", "count_sum"), sums)))


def align_documents(documents: DataFrame, byte_file: str, piece_file: str, digest: bool = False) -> DataFrame:
    """How two tokenizers' tokens overlap in every ``text``: one row for each document.

    ``byte_file`` is a byte-level tokenizer file and reads a space before the text
    (side a); ``piece_file`` is a sentence-piece model that adds this space itself
    (side b). ``n_a`` and ``n_b`` count tokens, ``n_links`` pairs of overlapping
    tokens, and ``n_groups`` stretches that end where both sides' tokens end.
    ``groups`` writes them out, such as ``a1,a2|b1;a3|b2,b3``, or with ``digest``
    is their SHA-256. A pair of ids counts in as many documents as hold it linked:
    ``count_sum`` adds this up over the links, and ``n_best`` counts those links
    whose partner on side b is the most frequent one of their id on side a.

    Texts that are null or empty, or that a tokenizer changes, have no tokens: all
    counts are 0 and ``groups`` is ''. Repeated rows are documents of their own.

    Pairs are listed and counted for each chunk of texts, so a very common pair is
    one row for each chunk, not for each document.
    """
    with open(byte_file, encoding="utf-8") as settings, open(piece_file, "rb") as model:
        files = documents.sparkSession.sparkContext.broadcast((settings.read(), model.read()))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*files.value)
        number = TaskContext.get().partitionId() << 33
        for batch in words.slices(batches, most_bytes=CHUNK_BYTES):
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            rows, found = align(tokenizers, [t or "" for t in texts])
            row = {
                "chunk": number,
                "texts": [{"doc_id": i, **r} for i, r in zip(doc_ids, rows)],
                "pairs": found["pairs"],
                "n_docs": found["n_docs"],
                "sizes": found["sizes"].astype("<i8").tobytes(),
                "links": found["links"].tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row], _CHUNK)
            number += 1

    aligned = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(chunks, _CHUNK_DDL)
    if digest:
        hashed = lambda text: text.withField("groups", F.when(text["groups"] != "", F.sha2(text["groups"], 256)).otherwise(""))
        aligned = aligned.withColumn("texts", F.transform("texts", hashed))
    aligned = stored(aligned, "aligned-texts")

    pairs = aligned.select("chunk", F.inline(F.expr("transform(pairs, (pair, at) -> struct(at, pair, n_docs[at] as n_docs))")))
    counts = pairs.groupBy("pair").agg(F.sum("n_docs").alias("n"))
    # An id of side a has at most as many partners as side b has ids.
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = stored(counts.select("pair", "n", (F.col("n") == most).cast("long").alias("is_best")), "pair-counts")
    known = (
        pairs.join(counts, "pair")
        .groupBy("chunk")
        .agg(F.sort_array(F.collect_list(F.struct("at", "n", "is_best"))).alias("known"))
        .select("chunk", F.col("known.n").alias("counts"), F.col("known.is_best").alias("best"))
    )
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    return aligned.select("chunk", "texts", "sizes", "links").join(known, "chunk", "left").mapInArrow(_score, schema)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token overlaps of all documents, with a digest of their groups."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_documents(documents, os.path.join(folder, TOKENIZER_FILE), os.path.join(folder, PIECE_FILE), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
