"""Quality classifier for web text.

Learns from documents that reviewers confirmed as good, and from unlabelled web
text (see ``positive_unlabelled``). The features describe how a text is written
and not what it is about: how often each character occurs, how long words and
lines are, and how much repeats. So the model carries over to unseen topics.

A null or empty text has no features and gets the model's base score.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.positive_unlabelled import TextClassifier, fit


def _step(value: float) -> int:
    """Shares in steps of a factor of two, so that rare and common both count."""
    return int(np.log2(value + 1e-4) - 1e-9)


def style_features(text: str) -> list[str]:
    """Names of the style features that a text has."""
    words = text.split()
    if not words:
        return []
    size = len(words)
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    found = [
        f"upper:{_step(upper / (upper + lower + 1))}",
        f"digits:{_step(counts[48:58].sum() / len(raw))}",
        f"word length:{min(len(text) // size, 30)}",
        f"line length:{_step(size / (counts[10] + 1))}",
        f"repeats:{_step(sum(map(eq, words, words[1:])) / size)}",
        f"words:{int(np.log2(size))}",
        f"distinct:{int(np.log2(size))}:{int(8 * len(set(words)) / size)}",
    ]
    marks = [c for c in range(33, 127) if counts[c] and not chr(c).isalnum()]
    return found + [f"{chr(c)}:{_step(counts[c] / size)}" for c in marks]


def fit_quality(documents: DataFrame, labels: DataFrame, fold: Column) -> TextClassifier:
    """Learn from ``labels.quality`` = 1 in ``fold``; without labels all texts pass."""
    return fit(documents, labels, "quality", fold, style_features, without_labels=1.0)


def score_quality(documents: DataFrame, model: TextClassifier) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    Columns of these names are replaced; all rows and other columns stay.
    """
    scored = documents.withColumn("score", model.column("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
