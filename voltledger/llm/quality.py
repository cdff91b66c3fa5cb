"""Grade and filter documents by quality, using ordinal regression on hashed text features.

The model is fitted on a bounded sample of rated documents. Grading then reads each text once and
needs no shuffle.
"""

from __future__ import annotations

import re
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    when,
    xxhash64,
)

from voltledger.llm.ordinal import OrdinalModel
from voltledger.llm.rows import bounded_sample
from voltledger.sources.scratch import materialize
from voltledger.tasks import register_pickle_by_value

NUM_FEATURES = 1 << 22
JUNK, OFFENSIVE, CLEAN = range(3)

_TOKEN_PATTERN = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")
_STEM_BYTES = (4, 5, 6, 7)
_RATIO_THRESHOLDS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8)
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": string.punctuation.encode(),
}

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Ratings range from 0 to ``grades`` - 1. Training uses at most ``max_rows`` rated documents."""

    grades: int = 3
    max_rows: int = 8000
    penalty: float = 0.5
    min_feature_rows: int = 3


@dataclass(frozen=True)
class QualityClassifier:
    """Ordinal classifier: ascending ``features``, their ``weights``, and grade ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> QualityClassifier:
        """Train on ``docs`` (``doc_id``, ``text``) and ``ratings`` (``doc_id``, ``grade``).

        Ratings without an id or a grade in range are ignored. Texts rated several times, under one
        id or several, are deduplicated, keeping the lowest grade. Without training examples there
        is no evidence of low quality, so the model defaults to the top grade.
        """
        valid_ratings = materialize(
            ratings.filter(col("grade").between(0, settings.grades - 1))
            .groupBy("doc_id")
            .agg(F.min(col("grade").cast("long")).alias("grade"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
            "ratings",
        )
        examples = (
            docs.select("doc_id", "text")
            .join(
                broadcast(bounded_sample(valid_ratings, settings.max_rows, "doc_id")),
                "doc_id",
            )
            .groupBy(
                arrow_udf(_hash_texts, "binary")(_as_bytes("text")).alias("features")
            )
            .agg(F.min("grade").alias("grade"))
            .orderBy(xxhash64("features"))
            .limit(settings.max_rows)
            .toArrow()
        )
        if not len(examples):
            return cls(
                np.zeros(0, np.int64),
                np.zeros(0),
                np.full(settings.grades - 1, -np.inf),
            )
        model = OrdinalModel.fit(
            [np.frombuffer(row.as_buffer(), "<u4") for row in examples["features"]],
            examples["grade"].to_numpy(),
            settings.grades,
            settings.penalty,
            settings.min_feature_rows,
        )
        return cls(model.features, model.weights, model.thresholds)

    def grade(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Grade each (``doc_id``, ``text``) row on its full text, including duplicate rows.

        Returns ``doc_id``, ``score``, ``expected_grade``, ``tail_probability`` (of ``min_grade`` or
        better) and ``kept``: whether that is at least ``min_probability``. A null, empty or blank
        text gets a null score and the lowest grade with probability 1.
        """
        scored = docs.select("doc_id", self._score("text").alias("score"))
        tail_probs = [
            self._tail(col("score"), grade) for grade in range(len(self.thresholds) + 1)
        ]
        return scored.select(
            "*",
            sum(tail_probs[1:]).alias("expected_grade"),
            tail_probs[min_grade].alias("tail_probability"),
            (tail_probs[min_grade] >= min_probability).alias("kept"),
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that ``grade`` marks as ``kept``, preserving all columns."""
        return docs.filter(
            self._tail(self._score("text"), min_grade) >= min_probability
        )

    def _score(self, text_col: str) -> Column:
        weights = dict(zip(self.features.tolist(), self.weights.tolist()))

        def score_text(text: bytes) -> float | None:
            features = extract_hashed_features(text)
            return (
                sum(weights[i] for i in sorted(weights.keys() & features))
                if features
                else None
            )

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array([score_text(text.as_py()) for text in texts], pa.float64())

        return arrow_udf(score_batch, "double")(_as_bytes(text_col))

    def _tail(self, score: Column, grade: int) -> Column:
        if grade == 0:
            return lit(1.0)
        return coalesce(
            1 / (1 + exp(float(self.thresholds[grade - 1]) - score)), lit(0.0)
        )


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Convert ``quality`` and ``toxic`` flags to grades: junk, fluent but offensive, or clean.

    The grade is null if it depends on a null flag.
    """
    grade = (
        when(col("quality") == 0, JUNK)
        .when(col("quality").isNull(), None)
        .when(col("toxic") == 1, OFFENSIVE)
        .when(col("toxic") == 0, CLEAN)
    )
    return labels.select("doc_id", grade.alias("grade"))


def extract_hashed_features(text: bytes) -> set[int]:
    """Hash a text's words, stems, symbol runs and exceeded ratio thresholds into feature indices.

    Stems let inflected forms of a word share weights. The ratios (capitals, repetition and so on)
    capture document-level signals that individual words cannot. Features are binary, so an
    offensive word has the same weight in a long text as in a short one.
    """
    if not (tokens := _TOKEN_PATTERN.findall(text.lower())):
        return set()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ratios = {
        name: 1 - len(text.translate(None, characters)) / len(text)
        for name, characters in _CHARACTER_CLASSES.items()
    } | {
        "repeated pairs": 1 - (len(set(zip(tokens, tokens[1:]))) + 1) / len(tokens),
        "doubled words": sum(map(bytes.__eq__, tokens, tokens[1:])) / len(tokens),
        "repeated lines": 1 - len(set(lines)) / len(lines),
    }
    ratio_features = (
        f"{name} over {threshold}".encode()
        for name, ratio in ratios.items()
        for threshold in _RATIO_THRESHOLDS
        if ratio > threshold
    )
    words = set(tokens)
    stems = (word[:size] for size in _STEM_BYTES for word in words if len(word) > size)
    return {
        zlib.crc32(feature) % NUM_FEATURES
        for feature in words.union(stems, ratio_features)
    }


def _hash_texts(texts: pa.Array) -> pa.Array:
    hashed = (
        np.array(sorted(extract_hashed_features(text.as_py())), "<u4") for text in texts
    )
    return pa.array([features.tobytes() for features in hashed], pa.binary())


def _as_bytes(text_col: str) -> Column:
    return coalesce(text_col, lit("")).cast("binary")
