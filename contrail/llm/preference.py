"""Document quality from preferences, by a Bradley-Terry model.

Labels say which documents are good and which are not. Each pair of one of either kind is
a preference, and the chance that the good one wins is the logistic function of the
difference of two scores. A score is a weighted sum of a text's features, so fitting it is
a logistic regression on feature differences. The cut between good and bad is the quantile
of scores at the share of bad documents, and is mapped to a fixed probability.

The model is fitted on a bounded sample of labelled documents; every document is scored on
its whole text.

Rules for odd input: null and empty texts are scored like any others; without labels of
both kinds all documents get the score of the cut; labels that are null teach nothing; an
empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text_arrays import distinct_in_rows, shingles, text_slices, word_hashes

#: Every ASCII sign that is no letter or digit counts by itself; the rest by kind.
_KINDS = np.zeros(256, np.int64)
_KINDS[[*b"abcdefghijklmnopqrstuvwxyz"]] = 1
_KINDS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 2
_KINDS[[*b"0123456789"]] = 3
_SIGNS = [*b"\n !\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]
_KINDS[_SIGNS] = np.arange(4, 4 + len(_SIGNS))
_N_KINDS = 4 + len(_SIGNS)


@dataclass(frozen=True)
class PreferenceParams:
    """``documents``: the most that are used for fitting. ``pairs``: preferences drawn.
    ``shrink``: weight of the penalty on large weights. ``cut``: the score of the cut."""

    documents: int = 20_000
    pairs: int = 50_000
    shrink: float = 1e-3
    cut: float = 0.7


def text_features(column: pa.Array) -> np.ndarray:
    """Per text: how its bytes spread over letters, digits and signs, and how varied its
    words, word pairs and length are."""
    found = []
    for first, last, data, starts in text_slices(column):
        n = last - first
        lengths = np.diff(starts)
        of = np.repeat(np.arange(n), lengths)
        kinds = np.bincount(of * _N_KINDS + _KINDS[data], minlength=n * _N_KINDS).reshape(n, _N_KINDS)
        shares = np.log1p(100 * kinds / np.maximum(lengths, 1)[:, None])
        words, rows = word_hashes(data, starts)
        many = np.bincount(rows, minlength=n)
        distinct = np.array([len(s) for s in distinct_in_rows(words, rows, n)])
        pairs = np.array([len(s) for s in distinct_in_rows(*shingles(words, rows, 2), n)])
        size = np.log1p(many)
        varied = np.log1p(distinct) / np.maximum(size, 1e-9)
        fresh = pairs / np.maximum(many - 1, 1)
        found.append(np.column_stack([shares, size, varied, np.minimum(fresh, 1), lengths / np.maximum(many, 1)]))
    return np.concatenate(found) if found else np.empty((0, _N_KINDS + 4))


@dataclass
class Ranking:
    """``weights`` of features, and the scores' ``threshold`` and ``scale``."""

    weights: np.ndarray
    threshold: float
    scale: float
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        margin = (features @ self.weights - self.threshold) / self.scale + np.log(self.cut / (1 - self.cut))
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)))


def fit_ranking(features: np.ndarray, good: np.ndarray, params: PreferenceParams = PreferenceParams()) -> Ranking:
    """Weights that make good documents win against bad ones, by Newton's method."""
    better, worse = features[good], features[~good]
    if not len(better) or not len(worse):
        return Ranking(np.zeros(features.shape[1]), 0.0, 1.0, params.cut)
    spread = features.std(axis=0)
    spread[spread < 1e-9] = np.inf
    draw = np.random.default_rng(0)
    differences = (
        better[draw.integers(len(better), size=params.pairs)] - worse[draw.integers(len(worse), size=params.pairs)]
    ) / spread
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        loses = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
        slope = differences.T @ loses / params.pairs - params.shrink * weights
        bend = (differences * (loses * (1 - loses))[:, None]).T @ differences / params.pairs
        weights += np.linalg.solve(bend + params.shrink * np.eye(len(weights)), slope)
    weights /= spread
    scores = features @ weights
    threshold = float(np.quantile(scores, len(worse) / len(features), method="midpoint"))
    return Ranking(weights, threshold, float(scores.std()) / 4 or 1.0, params.cut)


def learn_ranking(docs: DataFrame, labels: DataFrame, params: PreferenceParams = PreferenceParams()) -> Ranking:
    """Fits the model on at most ``documents`` rows of ``labels(doc_id, quality)``, chosen
    by the hash of their id. So few ids can go to every task, and no text is shuffled."""
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select(F.col("doc_id").alias("labelled"), "quality")
        .orderBy(F.xxhash64("labelled"), "labelled").limit(params.documents)
    )
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select(
        "quality", F.coalesce("text", F.lit("")).alias("text")
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(text_features(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), values], ["quality", "features"])

    table = rows.mapInArrow(features, "quality int, features array<double>").toPandas()
    if not len(table):
        return fit_ranking(np.empty((0, _N_KINDS + 4)), np.empty(0, bool), params)
    return fit_ranking(np.stack(table["features"]), table["quality"].to_numpy() == 1, params)


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, params: PreferenceParams = PreferenceParams()) -> DataFrame:
    """``doc_id``, ``score`` between 0 and 1, and ``predicted``, 1 from the cut on, for every
    document. Labels teach only where ``learn_from``, a condition on ``doc_id``, holds."""
    ranking = learn_ranking(docs, labels.where(learn_from), params)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(ranking.scores(text_features(batch.column(1))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    scored = docs.select("doc_id", F.coalesce("text", F.lit(""))).mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= params.cut).cast("int"))
