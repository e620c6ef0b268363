"""Shared utilities for text classifiers: bounded training samples and scoring on Spark."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    octet_length,
    xxhash64,
)

from shelfcast.llm.batches import split_batches_by_size
from shelfcast.llm.corpus import document_id, select_id_and_text, valid_utf8_text

SCORING_BATCH_BYTES = 4 * 1024 * 1024


class TextClassifier(Protocol):
    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


@dataclass(frozen=True)
class ConstantClassifier:
    """Fallback for data with fewer than two classes: always predicts the positive class rate."""

    share: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), self.share)


@dataclass(frozen=True)
class SampleBounds:
    """Limits on the collected training sample: rows and bytes per class, and bytes per text."""

    rows_per_class: int = 2000
    bytes_per_class: int = 8 * 1024 * 1024
    bytes_per_text: int = 256 * 1024


@dataclass(frozen=True)
class LabelledSample:
    """Full texts in reproducible random order; ``share`` is the positive rate before sampling."""

    texts: pa.Array
    labels: np.ndarray
    share: float

    def smaller_class(self) -> int:
        return int(np.bincount(self.labels, minlength=2).min())

    def prior_logit(self) -> float:
        return float(np.log(self.share / (1 - self.share)))


def draw_stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    bounds: SampleBounds,
    text_column: str,
) -> LabelledSample:
    """Sample each class independently so that the minority class stays represented.

    Labels other than 0 and 1, or with no matching document, are ignored. An id with both labels is
    treated as 1.
    """
    label = col("label")
    sample_key = xxhash64("doc_id")
    raw_labels = labels.select(
        document_id(), col(label_column).cast("int").alias("label")
    )
    valid_labels = (
        raw_labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    valid_labels = valid_labels.join(
        docs.select(document_id()).distinct(), "doc_id", "left_semi"
    )
    negatives, positives = (
        valid_labels.filter(label == value)
        .orderBy(sample_key, "doc_id")
        .limit(bounds.rows_per_class)
        for value in (0, 1)
    )
    text_bytes = octet_length("text")
    class_window = Window.partitionBy(label).orderBy(sample_key, "text")
    cumulative_window = class_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within_bounds = (
        F.sum(text_bytes).over(cumulative_window) <= bounds.bytes_per_class
    ) & (count("*").over(cumulative_window) <= bounds.rows_per_class)
    sample = (
        select_id_and_text(docs, text_column)
        .join(broadcast(negatives.union(positives)), "doc_id")
        .filter(text_bytes <= bounds.bytes_per_text)
        .select(sample_key.alias("draw"), "text", label, within_bounds.alias("fits"))
        .filter("fits")
        .toArrow()
        .sort_by([("draw", "ascending"), ("text", "ascending")])
    )
    positive_rate = valid_labels.agg(avg(label)).first()[0] or 0.0
    return LabelledSample(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), positive_rate
    )


def score_text(classifier: TextClassifier, text_column: str = "text") -> Column:
    """Score each row's full text from 0 to 1 with the classifier, without a shuffle."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches_by_size(
                [pa.record_batch({"text": texts})], SCORING_BATCH_BYTES
            )
            yield pa.array(
                np.concatenate([classifier.score(chunk["text"]) for chunk in chunks])
            )

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    return score.asNondeterministic()(valid_utf8_text(text_column))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
