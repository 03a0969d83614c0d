"""BPE encoding and decoding as streaming transducers.

Reading symbols from left to right, the encoder keeps for each prefix the last
token of its encoding; it is the one token that may follow the encoding of
what stands before it. A later token can only start within the last
``lookahead`` symbols, the length of the longest token of the merge list. As
soon as the encodings of all prefixes ending there agree on a token, nothing
to come can change it, and it is emitted; only the undecided end of a word
stays in memory. The decoder turns ids back into text as they arrive.

The settings come from a tokenizer file in JSON: a BPE model whose words end
in a suffix, on lower-cased text without white space.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import itertools
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose encodings a task remembers; older ones are worked out again.
MEMORY_WORDS = 250_000
#: White space as Unicode defines it; ``\\s`` has four control characters more.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def _category(letter: str) -> str:
    """A regular expression's character class for a general category."""
    runs: list[list[int]] = []
    for code in range(sys.maxunicode + 1):
        if unicodedata.category(chr(code))[0] == letter:
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in runs)


class _Memory(dict):
    """Results by key; beyond ``most`` of them, only those used since the last turn stay."""

    def __init__(self, make, most: int):
        super().__init__()
        self.make, self.most, self.old = make, most, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class Merges:
    """A merge list, with what it takes to tell which tokens may stand side by side."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]]):
        self.ids = vocabulary
        self.rank: dict[tuple[str, str], int] = {}
        self.made: dict[str, tuple[int, str, str]] = {}
        for n, (left, right) in enumerate(merges):
            self.rank[left, right] = n
            self.made.setdefault(left + right, (n, left, right))
        self.whole: dict[str, bool] = {}
        #: Whether two tokens may follow each other, by pair.
        self.pairs = _Memory(lambda pair: self.side_by_side(*pair), MEMORY_WORDS)

    def side_by_side(self, left: str, right: str, before: float = float("inf")) -> bool:
        """Whether no merge ranked below ``before`` crosses the border of two tokens.

        Their merges are undone, latest first. At each step the two parts at the
        border existed together until the merge just undone; had a merge of the
        two come first, the border would be gone. Equal merges run left to right.
        """
        none = (-1, "", "")
        while True:
            if self.rank.get((left, right), float("inf")) < before:
                return False
            a, b = self.made.get(left, none), self.made.get(right, none)
            if a[0] > b[0]:
                before, left = a[0], a[2]
            elif b[0] >= 0:
                before, right = b[0] + 1, b[1]
            else:
                return True

    def reachable(self, token: str) -> bool:
        """Whether encoding a token's own text gives that token."""
        if token not in self.whole:
            made = self.made.get(token)
            self.whole[token] = made is None or (
                self.reachable(made[1]) and self.reachable(made[2]) and self.side_by_side(made[1], made[2], made[0])
            )
        return self.whole[token]


class WordEncoder:
    """Streams the symbols of words into tokens."""

    def __init__(self, merges: Merges, suffix: str):
        self.merges, self.suffix = merges, suffix
        self.tokens = {t for t in merges.ids if merges.reachable(t)}
        self.lookahead = max(len(t.removesuffix(suffix)) for t in merges.ids)

    def encode(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one word, whose symbols may come in parts of any size, each as soon as it is stable."""
        text, last, before, held = "", [""], "", ""
        for part in symbols:
            # The word's last symbol carries the suffix, so one is always held back.
            text, held = text + held + part[:-1], part[-1:] or held
            self._extend(text, last, before, "")
            if len(text) >= 4 * self.lookahead:
                stable = self._agreed(last)
                yield from stable
                if stable:
                    cut = sum(map(len, stable))
                    text, last, before = text[cut:], ["", *last[cut + 1 :]], stable[-1]
        self._extend(text + held, last, before, self.suffix)
        yield from self._path(last, len(last) - 1)

    def _extend(self, text: str, last: list[str], before: str, suffix: str) -> None:
        """Find the last token for each prefix of ``text`` that has none yet.

        ``last`` has the last token by prefix length; ``before`` is the token that
        the text follows, and ``suffix`` closes it.
        """
        tokens, pairs, reach, size = self.tokens, self.merges.pairs, self.lookahead, len(text)
        for end in range(len(last), size + 1):
            tail = text[:end] + suffix if end == size else text[:end]
            for start in range(end - reach if end > reach else 0, end):
                token = tail[start:]
                if token in tokens:
                    previous = last[start] if start else before
                    if not previous or pairs[previous, token]:
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for {tail[-1]!r}")

    def _path(self, last: list[str], end: int) -> list[str]:
        path = []
        while end > 0:
            path.append(last[end])
            end -= len(last[end].removesuffix(self.suffix))
        return path[::-1]

    def _agreed(self, last: list[str]) -> list[str]:
        """The tokens that the encodings of all prefixes a later token may follow begin with."""
        end = len(last)
        return os.path.commonprefix([self._path(last, at) for at in range(end - self.lookahead, end)])


class Tokenizer:
    """Encodes and decodes texts with the settings of a tokenizer file."""

    def __init__(self, settings: dict):
        model, added = settings["model"], settings["added_tokens"]
        suffix = model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.special = {t["content"]: t["id"] for t in added}
        self.tokens = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.decoder = settings.get("decoder")
        self.encoder = WordEncoder(Merges(model["vocab"], merges), suffix)
        self.alphabet = byte_alphabet()
        letters, numbers = _category("L"), _category("N")
        self.pieces = re.compile(f"[{letters}]+|'s|'t|'re|'ve|'m|'ll|'d|[{numbers}]|[^{WHITE_SPACE}{letters}{numbers}]+")
        self.space = re.compile(f"[{WHITE_SPACE}]+")
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = _Memory(self._encode_word, MEMORY_WORDS)
        self.memory = _Memory(self._encode_chunk, MEMORY_WORDS)
        #: Stands between the decoded texts of two words.
        self.gap = b"" if self.decoder else b" "

    def _encode_chunk(self, chunk: str) -> tuple[int, bytes, bytes]:
        """A chunk's number of tokens, their ids as decimal numbers, and the text they decode to."""
        words = self.words
        if chunk.isalpha() and len(chunk) < 100:  # letters only: a single piece
            return self._written(words[chunk])
        return self._written(tuple([i for piece in self.pieces.findall(chunk) for i in (words[piece] if len(piece) < 100 else self._encode_word(piece))]))

    def _encode_word(self, word: str) -> tuple[int, ...]:
        vocabulary, alphabet, data = self.encoder.merges.ids, self.alphabet, word.encode()
        whole = "".join([alphabet[b] for b in data]) + self.encoder.suffix
        if whole in self.encoder.tokens:
            return (vocabulary[whole],)
        parts = ("".join([alphabet[b] for b in data[at : at + 64]]) for at in range(0, len(data), 64))
        return tuple([vocabulary[token] for token in self.encoder.encode(parts)])

    def _written(self, ids: tuple[int, ...]) -> tuple[int, bytes, bytes]:
        text = "".join(self.decode([ids])) if self.decoder else " ".join([self.tokens[i] for i in ids])
        return len(ids), " ".join(map(str, ids)).encode(), text.encode()

    def chunks(self, text: str) -> Iterator[tuple[int, bytes, bytes]]:
        """``_encode_chunk`` of each part of a text between white space or special tokens."""
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                yield self._written((self.special[part],))
                continue
            part = self.space.sub(" ", unicodedata.normalize("NFC", part)).replace("Σ", "σ").lower()
            memory = self.memory
            for chunk in part.split(" "):
                if chunk:
                    yield memory[chunk] if len(chunk) < 100 else self._encode_chunk(chunk)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        return [i for _, ids, _ in self.chunks(text) for i in map(int, ids.split())]

    def decode(self, groups: Iterable[Iterable[int]]) -> Iterator[str]:
        """The text of token ids, as far as each group settles it.

        A byte-level decoder holds back the bytes of an unfinished character.
        Without a decoder in its file, a tokenizer's text is its tokens with one
        space between them.
        """
        if not self.decoder:
            join = ""
            for group in groups:
                for i in group:
                    yield join + self.tokens[i]
                    join = " "
            return
        values = {c: b for b, c in enumerate(self.alphabet)}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for group in groups:
            yield state.decode(b"".join(bytes([values[c]]) if c in values else c.encode() for i in group for c in self.tokens[i]))
        yield state.decode(b"", True)

    def digest(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, SHA-256 of the ids as decimal numbers with spaces, and of the decoded text."""
        ids, decoded, n, first = hashlib.sha256(), hashlib.sha256(), 0, True
        chunks = self.chunks(text)
        while part := list(itertools.islice(chunks, 8192)):
            ids.update((b"" if first else b" ") + b" ".join([c[1] for c in part]))
            decoded.update((b"" if first else self.gap) + self.gap.join([c[2] for c in part]))
            n += sum([c[0] for c in part])
            first = False
        return n, ids.hexdigest(), decoded.hexdigest()


@functools.lru_cache(maxsize=1)
def load_tokenizer(settings: str) -> Tokenizer:
    """The tokenizer of a file's content; a process builds it once."""
    return Tokenizer(json.loads(settings))


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token counts and digests of every document's encoding and of the text it decodes to.

    One row for each row of ``documents``: ``doc_id``, ``n_tokens``,
    ``ids_sha256``, ``decoded_sha256``. Null, empty and blank texts have no
    tokens. The names of special tokens in a text give those tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        tokenizer = load_tokenizer(settings.value)
        rows = [tokenizer.digest(t or "") for t in texts]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("digest")).select("doc_id", "digest.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, with the tokenizer in ``TOKENIZER_DIR``."""
    return encode_and_decode(
        spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
