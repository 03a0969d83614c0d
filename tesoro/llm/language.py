"""Language identification in two steps: the family first, then the language.

A linear support vector machine for each language family picks the family from
a text's character n-grams. Within it, one machine for each pair of languages
votes, so that each only has to tell two close relatives apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesoro.llm import words

#: Languages by family; any other is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
UNDETERMINED = "und"
FEATURES = 4096
#: Labelled documents of each language that the machines are fitted on, at most about.
ROWS_PER_LANGUAGE = 1000
#: Texts with a lower score are in none of the languages learned. Of texts that nothing was learned from,
#: 3 in 64101 score less; so do most short texts of random letters or in other languages.
LEAST_SCORE = 0.48

_LETTER = r"\p{L}"


def profiles(texts: pa.Array) -> np.ndarray:
    """A unit vector for each text: square roots of its hashed 2- and 3-byte counts, A-Z as a-z."""
    raw, offsets = words.text_bytes(texts)
    low = raw + np.where((raw >= 65) & (raw <= 90), 32, 0).astype(np.uint8)
    rows = len(offsets) - 1
    counts = np.zeros((rows, FEATURES), np.float32)
    for start in range(0, rows, 128):
        ends = offsets[start : start + 129]
        n = len(ends) - 1
        data = low[ends[0] : ends[-1]].astype(np.uint32)
        owner = np.repeat(np.arange(n), np.diff(ends))
        for size in (2, 3):
            if len(data) < size:
                continue
            grams = data[: len(data) - size + 1].copy()
            for i in range(1, size):
                grams = grams * np.uint32(0x01000193) + data[i : len(data) - size + 1 + i]
            grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(20)
            inside = owner[size - 1 :] == owner[: len(grams)]
            flat = owner[: len(grams)][inside] * FEATURES + grams[inside]
            counts[start : start + n] += np.bincount(flat, minlength=n * FEATURES).reshape(n, FEATURES)
    np.sqrt(counts, out=counts)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """A linear support vector machine (squared hinge loss, both sides weighing the same), by accelerated descent."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = before = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 + penalty)
    for step in range(steps):
        ahead = w + (step / (step + 3)) * (w - before)
        loss = np.maximum(0, 1 - y * (x @ ahead))
        before, w = w, ahead - rate * (penalty * ahead - 2 * ((share * y * loss) @ x))
    return w


class Classifier:
    """The machines for families and for pairs of languages."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        family_of = {language: family for family, members in FAMILIES.items() for language in members}
        families = np.array([family_of.get(language, language) for language in languages])
        self.families = sorted(set(families))
        self.members = {f: sorted(set(languages[families == f])) for f in self.families}
        self.by_family = np.array([fit_machine(x, families == f) for f in self.families]).reshape(-1, FEATURES)
        self.pairs = {}
        for members in self.members.values():
            for a, b in combinations(members, 2):
                own = np.isin(languages, [a, b])
                self.pairs[a, b] = fit_machine(x[own], languages[own] == a)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row, and how sure that is, from 0 to 1."""
        sure = lambda margin: 1 / (1 + np.exp(-4 * margin))
        margins = x @ self.by_family.T
        best = margins.argmax(1)
        score = sure(margins.max(1)) if len(self.families) > 1 else np.ones(len(x))
        found = np.empty(len(x), object)
        for n, family in enumerate(self.families):
            rows, members = np.flatnonzero(best == n), self.members[family]
            votes, total = np.zeros((len(rows), len(members))), np.zeros((len(rows), len(members)))
            for i, j in combinations(range(len(members)), 2):
                first = sure(x[rows] @ self.pairs[members[i], members[j]])
                votes[:, i] += first > 0.5
                votes[:, j] += first <= 0.5
                total[:, i] += first
                total[:, j] += 1 - first
            winner = (votes + total / (len(members) + 1)).argmax(1)
            found[rows] = np.array(members, object)[winner]
            if len(members) > 1:
                score[rows] *= total[np.arange(len(rows)), winner] / (len(members) - 1)
        return found, score


def fit_classifier(documents: DataFrame) -> Classifier | None:
    """Learn from documents with a ``lang``; None if there are none.

    Of languages with more than ROWS_PER_LANGUAGE documents, an even share is used.
    """
    known = documents.where("lang is not null and text is not null")
    counts = {lang: n for lang, n in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == lang, min(1.0, ROWS_PER_LANGUAGE / n)) for lang, n in counts.items()])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("lang", "text", F.xxhash64("doc_id").alias("key"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches):
            rows = profiles(batch.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("key"), pa.array([pa.compress(r.tobytes(), "zstd", asbytes=True) for r in rows], pa.binary())],
                ["lang", "key", "profile"],
            )

    rows = chosen.mapInArrow(profile, "lang string, key long, profile binary").toArrow()
    if not rows.num_rows:
        return None
    # In an order that doesn't depend on how the documents are spread over tasks.
    rows = rows.sort_by([("lang", "ascending"), ("key", "ascending")])
    x = np.empty((rows.num_rows, FEATURES), np.float32)
    for n, packed in enumerate(rows["profile"]):
        x[n] = np.frombuffer(pa.decompress(packed.as_buffer(), 2 * FEATURES, "zstd"), np.float16)
    return Classifier(x, np.array(rows["lang"].to_pylist(), object))


def identify_language(documents: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to the documents, judged by ``text`` alone; columns of these names are replaced.

    The language is one that ``learn_from`` has in ``lang``; ``und`` with score 0
    if a text is null or has no letter, or if nothing could be learned.
    """
    return _identified(documents, fit_classifier(learn_from)).select(*[c for c in documents.columns if c not in ("lang_pred", "score")], "_found.*")


def _identified(documents: DataFrame, classifier: Classifier | None) -> DataFrame:
    """Add ``_found``: the language and its score."""
    fitted = documents.sparkSession.sparkContext.broadcast(classifier)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [np.zeros(0, object)], [np.zeros(0)]
        for start in range(0, len(texts), 1024):
            rows = pa.RecordBatch.from_arrays([texts.slice(start, 1024)], ["text"])
            for part in words.slices(iter([rows]), most_bytes=1 << 20):
                languages, score = fitted.value.predict(profiles(part.column(0))) if fitted.value else ([UNDETERMINED] * len(part), np.zeros(len(part)))
                found.append(languages)
                scores.append(score)
        lettered = pc.fill_null(pc.match_substring_regex(texts, _LETTER), False)
        return pa.StructArray.from_arrays(
            [
                pc.if_else(lettered, pa.array(np.concatenate(found), pa.string()), UNDETERMINED),
                pc.if_else(lettered, pa.array(np.concatenate(scores), pa.float64()), 0.0),
            ],
            ["lang_pred", "score"],
        )

    return documents.withColumn("_found", predict("text"))


def in_known_languages(documents: DataFrame, learn_from: DataFrame) -> DataFrame:
    """The documents whose text is in a language that ``learn_from`` has in ``lang``.

    Texts that are null, have no letter or score less than LEAST_SCORE are left out.
    If nothing can be learned, all texts with a letter stay.
    """
    classifier = fit_classifier(learn_from)
    if classifier is None:
        return documents.where(F.col("text").rlike(_LETTER))
    found = _identified(documents, classifier)
    return found.where((F.col("_found.lang_pred") != UNDETERMINED) & (F.col("_found.score") >= LEAST_SCORE)).drop("_found")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_language(documents.select("doc_id", "text"), documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
