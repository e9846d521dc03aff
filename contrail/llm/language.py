"""Language identification by the rank order of letter sequences.

A profile lists the most frequent sequences of one to three letters of a language, most
frequent first. A document gets such a list too. Its distance to a language is how far
each of its sequences is out of place in the profile, with the length of the profile for
sequences that are missing. The nearest language wins.

Profiles are learned from a bounded sample per language; every document is read whole.

Rules for odd input: texts that are null or without a letter are ``und``, with score 0;
documents without a language teach nothing; with nothing to learn from, all are ``und``;
an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Above all letters of Unicode, which need 18 bits.
_BITS = 18


@dataclass(frozen=True)
class ProfileParams:
    """``length``: sequences in a profile. ``documents``: about how many teach a language.
    ``contrast``: how sharply scores follow distances."""

    length: int = 400
    documents: int = 2000
    contrast: float = 20.0


@functools.cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(1 << _BITS)])


def letter_sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of one to three letters, or of two with the edge of a word,
    as numbers, and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    points = np.concatenate([[0], np.where(points < 1 << _BITS, points, 0), [0]])
    letter = _letters()[points]
    points = np.where(letter, points, 0)
    one = points[letter]
    two = letter[:-1] & letter[1:]
    pairs = (points[:-1] << _BITS | points[1:])[two] | 1 << 3 * _BITS
    middle = letter[1:-1] & (letter[:-2] | letter[2:])
    triples = (points[:-2] << 2 * _BITS | points[1:-1] << _BITS | points[2:])[middle] | 2 << 3 * _BITS
    return np.unique(np.concatenate([one, pairs, triples]), return_counts=True)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_language: dict[str, list] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            grams, times = letter_sequences("\n".join(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(times, pa.int64())],
                ["lang", "gram", "times"],
            )


class Profiles:
    """The ranks of all profiles' sequences in every language."""

    def __init__(self, ranked: list[tuple[str, int, int]], params: ProfileParams):
        self.languages = sorted({language for language, _, _ in ranked})
        self.grams = np.unique(np.array([gram for _, gram, _ in ranked], np.int64))
        self.ranks = np.full((len(self.grams), len(self.languages)), -1)
        for language, gram, rank in ranked:
            self.ranks[np.searchsorted(self.grams, gram), self.languages.index(language)] = rank
        self.params = params

    def nearest(self, text: str | None) -> tuple[str, float]:
        grams, times = letter_sequences(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        length = self.params.length
        own = grams[np.lexsort((grams, -times))[:length]]
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], -1)
        places = np.where(ranks < 0, length, np.abs(ranks - np.arange(len(own))[:, None]))
        distance = places.mean(axis=0) / length
        likeness = np.exp(-self.params.contrast * (distance - distance.min()))
        best = int(np.argmin(distance))
        return self.languages[best], float(likeness[best] / likeness.sum())


def learn_profiles(docs: DataFrame, params: ProfileParams = ProfileParams()) -> Profiles:
    """Profiles from a sample of the given documents, about as many for each language. The
    result has ``length`` rows per language."""
    known = docs.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return Profiles([], params)
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], params.documents / row["count"])])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * F.element_at(share, F.col("lang"))
    order = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    ranked = (
        known.where(drawn).select("lang", "text")
        .mapInArrow(_counts, "lang string, gram long, times long")
        .groupBy("lang", "gram").agg(F.sum("times").alias("times"))
        .withColumn("rank", F.row_number().over(order) - 1)
        .where(F.col("rank") < params.length)
    )
    return Profiles([tuple(row) for row in ranked.select("lang", "gram", "rank").collect()], params)


def languages(docs: DataFrame, learn_from: Column, params: ProfileParams = ProfileParams()) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, with profiles learned from
    those for which ``learn_from`` holds."""
    profiles = learn_profiles(docs.where(learn_from), params)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(text.as_py()) for text in batch.column(1)]
            names, scores = [f[0] for f in found], [f[1] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
