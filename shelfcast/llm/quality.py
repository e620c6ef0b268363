"""A quality classifier that compares a text's compressed size under two Zstandard dictionaries."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfcast.llm.labelled import (
    ConstantClassifier,
    LabelledSample,
    SampleBounds,
    TextClassifier,
    draw_stratified_sample,
    sigmoid,
)

CalibrationCurve = tuple[tuple[float, float], ...]

# Compress in segments; otherwise a long text's own history would outweigh the trained dictionary.
SEGMENT_BYTES = 1024
COMPRESSION_LEVEL = 3

# Smoothing prior: score each text as if it had this many extra bytes of typical text, because a
# difference of a few bytes is mostly noise for a very short text.
_PRIOR_BYTES = 200
_CALIBRATION_STRIDE = 3


@dataclass(frozen=True)
class CompressionClassifier:
    """Score texts by their compression advantage, which ``curve`` maps to a probability.

    ``typical`` is the prior advantage, and therefore the advantage of an empty text.
    """

    bad_dictionary: bytes
    good_dictionary: bytes
    typical: float = 0.0
    curve: CalibrationCurve = ((-1.0, 0.0), (1.0, 1.0))

    def advantage(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved by the good dictionary over the bad one, per byte of text."""
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                level=COMPRESSION_LEVEL,
                dict_data=zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (self.bad_dictionary, self.good_dictionary)
        )
        encoded_texts = _as_bytes(texts)
        bytes_saved = [
            sum(
                len(compress_bad(segment)) - len(compress_good(segment))
                for segment in _split_segments([text])
            )
            for text in encoded_texts
        ]
        sizes = np.array([len(text) for text in encoded_texts])
        return (np.array(bytes_saved) + self.typical * _PRIOR_BYTES) / (
            sizes + _PRIOR_BYTES
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return calibrated scores. A small sigmoid term breaks ties where the curve is flat."""
        advantage = self.advantage(texts)
        return 0.99 * np.interp(advantage, *np.transpose(self.curve)) + 0.01 * sigmoid(
            advantage
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    bounds: SampleBounds = SampleBounds(),
    dictionary_bytes: int = 256 * 1024,
    text_column: str = "text",
) -> TextClassifier:
    """Train a quality classifier on a sample limited by ``bounds``. Label 1 marks good text.

    Apply the result with ``score_text``. If either class has fewer than two examples, the
    classifier returns the positive label rate for every text.
    """
    sample = draw_stratified_sample(docs, labels, label_column, bounds, text_column)
    return fit_quality_classifier(sample, dictionary_bytes)


def fit_quality_classifier(
    sample: LabelledSample, dictionary_bytes: int
) -> TextClassifier:
    """Train the dictionaries on two thirds of each class and calibrate on the held-out third."""
    if sample.smaller_class() < 2:
        return ConstantClassifier(sample.share)
    class_indices = [np.flatnonzero(sample.labels == label) for label in (0, 1)]
    holdout_indices = np.concatenate(
        [indices[::_CALIBRATION_STRIDE] for indices in class_indices]
    )
    train_texts = (
        sample.texts.take(np.setdiff1d(indices, holdout_indices))
        for indices in class_indices
    )
    model = CompressionClassifier(
        *(_train_dictionary(texts, dictionary_bytes) for texts in train_texts)
    )
    texts = sample.texts.take(holdout_indices)
    labels = sample.labels[holdout_indices]
    model = replace(model, typical=float(np.median(model.advantage(texts))))
    return replace(
        model, curve=_fit_isotonic(model.advantage(texts), labels, sample.share)
    )


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _split_segments(texts: Iterable[bytes]) -> list[bytes]:
    return [
        text[start : start + SEGMENT_BYTES]
        for text in texts
        for start in range(0, len(text), SEGMENT_BYTES)
    ]


def _train_dictionary(texts: pa.Array, max_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little data."""
    segments = _split_segments(_as_bytes(texts))
    try:
        return zstandard.train_dictionary(
            max_bytes, segments, k=256, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(segments)[-max_bytes:]


def _fit_isotonic(
    values: np.ndarray, labels: np.ndarray, positive_rate: float
) -> CalibrationCurve:
    """Fit an isotonic regression (pool adjacent violators), reweighted to ``positive_rate``."""
    weights = (
        np.where(labels, positive_rate, 1 - positive_rate) / np.bincount(labels)[labels]
    )
    unique_values, inverse = np.unique(values, return_inverse=True)
    weight_sums = np.bincount(inverse, weights * labels), np.bincount(inverse, weights)
    pools: list[tuple[float, float, float, float]] = []
    for high, positive, total in zip(unique_values, *weight_sums, strict=True):
        low = high
        while pools and pools[-1][2] * total >= positive * pools[-1][3]:
            low, _, prev_positive, prev_total = pools.pop()
            positive, total = positive + prev_positive, total + prev_total
        pools.append((low, high, positive, total))
    return tuple(
        (endpoint, positive / total)
        for *endpoints, positive, total in pools
        for endpoint in endpoints
    )
