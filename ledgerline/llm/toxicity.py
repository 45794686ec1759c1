"""Toxicity classifier.

Learns from confirmed toxic documents and unlabelled text (see
``positive_unlabelled``). The features are the words a text contains, so one
abusive sentence in a long text counts as much as in a short one.

A null or empty text contains no word and gets the model's base score.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.positive_unlabelled import TextClassifier, fit

WORD = re.compile(r"\w+")


def words_in(text: str) -> set[str]:
    """The distinct words of a text, in lower case and without punctuation."""
    return set(WORD.findall(text.lower()))


def fit_toxicity(documents: DataFrame, labels: DataFrame, fold: Column) -> TextClassifier:
    """Learn from ``labels.toxic`` = 1 in ``fold``; without labels no text is toxic."""
    return fit(documents, labels, "toxic", fold, words_in, without_labels=0.0)


def score_toxicity(documents: DataFrame, model: TextClassifier) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from 0.5 on).

    Columns of these names are replaced; all rows and other columns stay.
    """
    scored = documents.withColumn("score", model.column("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: TextClassifier) -> DataFrame:
    """The documents that the model does not call toxic, with their own columns."""
    return documents.where(model.column("text") < 0.5)
