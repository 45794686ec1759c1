"""Text classifiers learned from trusted positives and unlabelled text.

Reviewers confirm examples of one class; nobody labels the rest of the corpus.
Treating unlabelled text as negative would teach a model that the positives it
contains are wrong. The non-negative unbiased risk corrects for them with the
class prior p, the share of positives in the corpus:

    p * E_positive[loss(+)] + max(0, E_unlabelled[loss(-)] - p * E_positive[loss(-)])

The second part estimates the loss on true negatives. It can only fall below
zero by overfitting, so a step that finds it there pushes it back up.

Fitting reads a bounded sample: ``MAX_SAMPLE`` positives and as many unlabelled
texts. Spark finds the features that set the two apart, and numpy trains a
linear model on them. Scoring covers every text, whole, in Arrow batches and
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of each kind that a fit reads at most (on average over the hash sample).
MAX_SAMPLE = 12_000
# Features a model may use, and the least number of sampled texts that hold one.
MAX_FEATURES = 512
MIN_TEXTS = 3

Extractor = Callable[[str], Iterable[str]]


@dataclass(frozen=True)
class TextClassifier:
    """A linear model over text features; ``score`` gives P(positive | text)."""

    extract: Extractor
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        known = self.weights.get
        total = self.bias + sum(known(name, 0.0) for name in self.extract(text or ""))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    def column(self, text: str) -> Column:
        """The score of a text column; null counts as empty."""

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(x) for x in texts], dtype="float64")

        return scores(F.col(text))


def minimise_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    steps: int = 400,
    rate: float = 0.05,
    decay: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk of a logistic model.

    Both matrices (float32) hold one row per text and one column per feature.
    """
    point = np.zeros(positive.shape[1] + 1, dtype=np.float32)
    point[-1] = np.log(prior / (1 - prior))
    momentum, scale = np.zeros_like(point), np.zeros_like(point)

    def pull(rows: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.append(slope @ rows, slope.sum()) / len(rows)

    for step in range(1, steps + 1):
        on_positive = positive @ point[:-1] + point[-1]
        on_unlabelled = unlabelled @ point[:-1] + point[-1]
        negative_risk = (
            np.logaddexp(0, on_unlabelled).mean() - prior * np.logaddexp(0, on_positive).mean()
        )
        chance = 1 / (1 + np.exp(-on_positive))
        negative_pull = pull(unlabelled, 1 / (1 + np.exp(-on_unlabelled))) - prior * pull(
            positive, chance
        )
        if negative_risk < 0:
            gradient = -negative_pull
        else:
            gradient = prior * pull(positive, chance - 1) + negative_pull
        gradient[:-1] += decay * point[:-1]
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.999 * scale + 0.001 * gradient**2
        point -= (
            rate * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.999**step)) + 1e-8)
        )
    return point[:-1], float(point[-1])


def cut_point(totals: np.ndarray, prior: float, margin: float) -> float:
    """The score that parts the prior's share of unlabelled texts from the rest.

    The prior is an estimate, so the cut goes to the widest gap between scores
    within ``margin`` of it.
    """
    falling = np.sort(totals)[::-1]
    first = max(int((prior - margin) * len(falling)) - 1, 0)
    near = falling[first : int((prior + margin) * len(falling)) + 2]
    if len(near) < 2:
        return 0.0
    widest = int(np.argmax(near[:-1] - near[1:]))
    return float(near[widest] + near[widest + 1]) / 2


def hash_share(key: str, share: float) -> Column:
    """True for about ``share`` of the keys, always the same ones."""
    return F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 32)) < int(
        share * (1 << 32)
    )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    fold: Column,
    extract: Extractor,
    without_labels: float,
    max_sample: int = MAX_SAMPLE,
    max_features: int = MAX_FEATURES,
) -> TextClassifier:
    """Learn ``label`` from the rows of ``labels`` that hold 1, in ``fold`` only.

    ``fold`` is a condition on ``doc_id``. The prior is the share of 1 among the
    reviewed rows of the fold. Where the fold has no confirmed example, every
    text scores ``without_labels``.
    """
    reviewed = labels.where(fold & F.col(label).isNotNull()).select("doc_id", label)
    n, n_positive = reviewed.agg(
        F.count("*"), F.coalesce(F.sum((F.col(label) == 1).cast("long")), F.lit(0))
    ).first()
    if not n_positive:
        return TextClassifier(extract, {}, float(30 if without_labels >= 0.5 else -30))
    prior = min(max(n_positive / n, 0.001), 0.999)

    confirmed = (
        reviewed.where((F.col(label) == 1) & hash_share("doc_id", max_sample / n_positive))
        .select("doc_id", F.lit(True).alias("confirmed"))
        .distinct()
    )
    in_corpus = hash_share("doc_id", max_sample / max(documents.count(), 1))

    @F.pandas_udf("array<string>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(extract(x or ""))) for x in texts])

    # The confirmed sample is bounded by max_sample ids, so it is broadcast.
    sample = (
        documents.where(fold)
        .select("doc_id", "text", in_corpus.alias("unlabelled"))
        .join(F.broadcast(confirmed), "doc_id", "left")
        .where("confirmed or unlabelled")
        .select(
            F.coalesce("confirmed", F.lit(False)).alias("confirmed"),
            "unlabelled",
            features("text").alias("features"),
        )
        .checkpoint()
    )
    texts, positives = sample.agg(
        F.sum(F.col("unlabelled").cast("long")), F.sum(F.col("confirmed").cast("long"))
    ).first()
    if not texts or not positives:
        return TextClassifier(extract, {}, float(np.log(prior / (1 - prior))))

    # How far a feature's share of texts differs between both kinds, in standard errors.
    in_positive, in_unlabelled = F.col("p") / positives, F.col("u") / texts
    pooled = (F.col("p") + F.col("u") + 1) / (positives + texts + 2)
    differs = F.abs(in_positive - in_unlabelled) / F.sqrt(
        pooled * (1 - pooled) * (1 / positives + 1 / texts)
    )
    chosen = [
        row.feature
        for row in sample.select("confirmed", "unlabelled", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            F.sum(F.col("confirmed").cast("long")).alias("p"),
            F.sum(F.col("unlabelled").cast("long")).alias("u"),
        )
        .where(F.col("p") + F.col("u") >= MIN_TEXTS)
        .orderBy(differs.desc(), "feature")
        .limit(min(max_features, max(positives // 2, 16)))
        .select("feature")
        .collect()
    ]
    rows = sample.select(
        "confirmed",
        "unlabelled",
        F.array_intersect("features", F.lit(chosen).cast("array<string>")).alias("features"),
    ).collect()
    place = {name: i for i, name in enumerate(chosen)}

    def matrix(kind: str) -> np.ndarray:
        kept = [row.features for row in rows if row[kind]]
        out = np.zeros((len(kept), len(chosen)), dtype=np.float32)
        for i, names in enumerate(kept):
            out[i, [place[name] for name in names]] = 1
        return out

    unlabelled = matrix("unlabelled")
    weights, _ = minimise_risk(matrix("confirmed"), unlabelled, prior)
    margin = 2 * np.sqrt(prior * (1 - prior) * (1 / n + 1 / texts))
    bias = -cut_point(unlabelled @ weights, prior, margin)
    return TextClassifier(extract, dict(zip(chosen, weights.tolist(), strict=True)), bias)
