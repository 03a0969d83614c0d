"""Pack tokenised documents into training sequences by vector bin packing.

A sequence has limits on its tokens, its segments and its loss-bearing tokens.
Each place goes to the document whose needs point most in the direction of what
is still free: the largest dot product of both, each as a share of its limit.
Documents may be cut, so what doesn't fit whole fills the rest of a sequence.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm import words
from tesoro.llm.bpe import byte_alphabet

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
#: Most segments in a sequence.
SEGMENTS = 512
#: Id that ends every document.
END_ID = 1
#: Documents that wait for a place in a task before sequences are filled.
POOL = 512
#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space of the pattern, in runs so long that the pattern's look-ahead can run out of memory.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


@functools.lru_cache(maxsize=1)
def byte_level_encoding(settings: str) -> tiktoken.Encoding:
    """The encoder of a byte-level tokenizer file's content."""
    content = json.loads(settings)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    values = {c: b for b, c in enumerate(byte_alphabet())}
    ranks = {bytes(map(values.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode_text(encoding: tiktoken.Encoding, text: str, special: bool = False) -> list[int]:
    """The ids of a text of any kind; with ``special``, strings of special tokens in it become these.

    The pattern takes a run of white space as one part, but for its last character
    where text follows. Very long runs are cut out here by the same rule.
    """
    allowed, ids, at = "all" if special else set(), [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) >= 100000 else ():
        apart = special and text.startswith(tuple(encoding.special_tokens_set), run.end())
        end = run.end() - (run.end() < len(text) and not apart)
        ids += encoding.encode(text[at : run.start()], allowed_special=allowed, disallowed_special=())
        ids += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special=allowed, disallowed_special=())


class Packer:
    """Fills sequences from a pool of documents.

    Results are tuples of document, start, ids, sequence and offset.
    """

    def __init__(self, tokens: int = SEQUENCE_TOKENS, segments: int = SEGMENTS, loss_tokens: int | None = None, first: int = 0):
        self.limits = np.array([tokens, segments, loss_tokens or tokens], float)
        self.size, self.sequence = tokens, first
        self.pool: list[tuple] = []  # document, start, ids, loss flags

    def add(self, document, ids: np.ndarray, loss: np.ndarray | None = None) -> Iterator[tuple]:
        """Take a document in; full sequences come out once POOL documents wait.

        ``loss`` flags the tokens that bear loss; without it, all do.
        """
        loss = np.ones(len(ids), bool) if loss is None else loss
        self.pool.append((document, 0, ids, loss))
        if len(self.pool) >= POOL:
            yield from self.fill(POOL // 2)

    def fill(self, keep: int = 0) -> Iterator[tuple]:
        """Fill sequences until ``keep`` documents are left."""
        pool = self.pool
        needs = np.array([[len(ids), 1, loss.sum()] for _, _, ids, loss in pool], float).reshape(-1, 3)
        while len(pool) > keep:
            free, placed = self.limits.copy(), []
            while len(pool) and free[0] >= 1 and free[1] >= 1:
                fits = (needs <= free).all(1)
                if free[1] == 1:  # the last segment has to fill the sequence
                    fits &= needs[:, 0] == free[0]
                if fits.any():
                    at = int(np.argmax(np.where(fits, needs @ (free / self.limits**2), -1)))
                    take = len(pool[at][2])
                else:
                    at = int(np.argmax(needs[:, 0]))
                    take = int(np.searchsorted(np.cumsum(pool[at][3]), free[2], "right"))
                    take = min(take, int(free[0]), len(pool[at][2]))
                    if not take:
                        break
                document, start, ids, loss = pool[at]
                placed.append((document, start, ids[:take]))
                free -= [take, 1, loss[:take].sum()]
                if take < len(ids):
                    pool[at] = (document, start + take, ids[take:], loss[take:])
                    needs[at] = [len(ids) - take, 1, loss[take:].sum()]
                else:
                    pool[at], needs[at] = pool[-1], needs[-1]
                    pool.pop()
                    needs = needs[:-1]
            yield from self._close(placed)

    def _close(self, placed: list[tuple]) -> Iterator[tuple]:
        """Number the segments of a sequence; what is not full is dealt to lengths that are powers of two."""
        left = sum(len(ids) for _, _, ids in placed)
        room = self.size if left == self.size else 1 << (left.bit_length() - 1)
        offset = 0
        for document, start, ids in placed:
            while len(ids):
                part = ids[: room - offset]
                yield document, start, part, self.sequence, offset
                start, ids, offset, left = start + len(part), ids[len(part) :], offset + len(part), left - len(part)
                if offset == room:
                    self.sequence += 1
                    offset, room = 0, 1 << max(left.bit_length() - 1, 0)


def _loss_flags(encoding: tiktoken.Encoding, text: str, ids: list[int], spans: list[dict]) -> np.ndarray:
    """Which tokens reach into one of the spans; the id that ends the document goes with the last token."""
    ends = np.cumsum([len(b) for b in encoding.decode_tokens_bytes(ids)], dtype=np.int64)
    starts = np.concatenate([[0], ends])[:-1]
    flags = np.zeros(len(ids) + 1, bool)
    for span in spans:
        first, last = (len(text[: span[side]].encode()) for side in ("start", "end"))
        if first < last:
            flags[:-1] |= (ends > first) & (starts < last)
    flags[-1] = flags[:-1][-1:].any()
    return flags


def pack_documents(
    documents: DataFrame, tokenizer_file: str, tokens: int = SEQUENCE_TOKENS, segments: int = SEGMENTS, loss_tokens: int | None = None, loss: str | None = None
) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most ``tokens`` tokens.

    Every document ends with END_ID; a null or empty text has that id alone. One
    row for each piece: its document, ``start`` in it, ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, and its place: sequence and
    ``offset``. Every id is in exactly one piece. Each task packs what it reads,
    without a shuffle; its last, unfilled sequence is split at powers of two.

    No sequence has more than ``loss_tokens`` tokens that bear loss. The column
    named by ``loss`` marks them: an array of structs ``start``, ``end``, the
    spans of characters in ``text`` that bear loss (``end`` is not included).
    Without the column, or where it is null, all tokens do.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = documents.sparkSession.sparkContext.broadcast(file.read())

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def rows(pieces: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*pieces))
        ids = columns[2]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([d[0] for d in columns[0]], pa.int64()),
                pa.array(columns[1], pa.int64()),
                pa.array(map(len, ids), pa.int64()),
                pa.array([i.tobytes() for i in ids], pa.binary()),
                pa.array([d[1] for d in columns[0]], pa.int64()),
                pa.array(columns[3], pa.int64()),
                pa.array(columns[4], pa.int64()),
            ],
            names,
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(settings.value)
        packer = Packer(tokens, segments, loss_tokens, first=TaskContext.get().partitionId() << 33)
        for batch in words.slices(batches, most_bytes=1 << 20):
            pieces = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                found = encode_text(encoding, text or "", special=True)
                flags = None if spans is None else _loss_flags(encoding, text or "", found, spans)
                ids = np.array([*found, END_ID], "<u4")
                pieces += packer.add((doc_id, len(ids)), ids, flags)
            if pieces:
                yield rows(pieces)
        if pieces := list(packer.fill()):
            yield rows(pieces)

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    spans = (F.col(loss) if loss else F.lit(None)).cast("array<struct<start: int, end: int>>").alias("spans")
    return documents.select(F.col("doc_id").cast("long"), "text", spans).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in packed sequences, with a checksum for each piece in place of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
