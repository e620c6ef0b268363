"""A toxicity classifier: a bidirectional GRU with attention over character and word inputs.

Each word is represented by its embedding concatenated with the pooled embeddings of its character
n-grams. The network scores every overlapping window of a text and sums the window odds, so clean
text cannot dilute the score of a toxic passage. Only document-level labels are required.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm import gru
from shelfcast.llm.batches import (
    split_batches_by_size,
    lookup_indices,
    lengths_to_offsets,
)
from shelfcast.llm.labelled import (
    ConstantClassifier,
    LabelledSample,
    SampleBounds,
    TextClassifier,
    draw_stratified_sample,
    sigmoid,
)
from shelfcast.llm.word_windows import WordWindows

Batch = tuple[WordWindows, np.ndarray]

INPUTS = ("word", "character")

_WINDOWS_PER_CHUNK = 256
_BATCHES_PER_CHUNK = 8


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters.

    Each input's vocabulary holds the ``common`` most frequent features in the sample, plus up to
    ``telling`` discriminative features whose G statistic against the label is at least
    ``significance``. Out-of-vocabulary features are embedded as zeros.
    Training ends after ``steps`` batches or ``epochs`` passes, whichever comes first.
    """

    window: int = 32
    stride: int = 24
    embedding: int = 4
    hidden: int = 8
    common: int = 128
    telling: int = 4096
    significance: float = 10.83
    steps: int = 240
    epochs: int = 10
    batch_bytes: int = 64 * 1024
    learning_rate: float = 0.02
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "stride must be from 1 to the window length, or words are skipped"
            )


class ToxicityNetwork:
    """A GRU classifier's vocabularies and weights. Text without words is one all-padding window."""

    def __init__(
        self,
        settings: NetworkSettings,
        vocabularies: dict[str, np.ndarray],
        weights: gru.Weights,
    ) -> None:
        self.settings = settings
        self.vocabularies = vocabularies
        self.weights = weights

    def score(self, texts: pa.Array) -> np.ndarray:
        windows = WordWindows.of(texts, self.settings.window, self.settings.stride)
        embeddings, _ = self._embed(windows)
        offsets = [*range(0, windows.steps.shape[1], _WINDOWS_PER_CHUNK), None]
        logits = [
            self._read(embeddings, windows.steps[:, a:b])[0]
            for a, b in pairwise(offsets)
        ]
        text_logits, _ = _logsumexp_by_text(np.concatenate(logits), windows.counts)
        slope, intercept = self.weights["calibration"]
        return sigmoid(slope * text_logits.astype(np.float64) + intercept)

    def gradients(
        self, windows: WordWindows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> gru.Weights:
        """Compute the gradients of the weighted log loss for a batch of texts."""
        embeddings, embedding_backward = self._embed(windows)
        logits, backward = self._read(embeddings, windows.steps)
        text_logits, window_weights = _logsumexp_by_text(logits, windows.counts)
        slope, intercept = self.weights["calibration"]
        errors = (
            sample_weights * (sigmoid(slope * text_logits + intercept) - labels)
        ).astype(embeddings.dtype)
        gradients, d_inputs = backward(
            np.repeat(errors * slope, windows.counts) * window_weights
        )
        d_rows = d_inputs.mT.reshape(-1, embeddings.shape[1])
        d_embeddings = _scatter_add_rows(d_rows, windows.steps.ravel(), len(embeddings))
        gradients["calibration"] = np.array([errors @ text_logits, errors.sum()])
        return gradients | embedding_backward(d_embeddings)

    def _read(
        self, embeddings: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, gru.Backward]:
        inputs = np.ascontiguousarray(embeddings.take(word_ids, axis=0).mT)
        return gru.compute_window_logits(
            self.weights, inputs, word_ids < len(embeddings) - 1
        )

    def _embed(
        self, windows: WordWindows
    ) -> tuple[np.ndarray, Callable[..., gru.Weights]]:
        """Return embeddings (one row per distinct word, plus padding) and a backward function."""
        n_rows = len(windows.words) + 1
        dim = self.settings.embedding
        indices = {}
        for name, (features, word_ids) in windows.features().items():
            vocab_ids = lookup_indices(features, self.vocabularies[name])
            in_vocab = np.flatnonzero(vocab_ids < len(self.vocabularies[name]))
            indices[name] = vocab_ids[in_vocab], word_ids[in_vocab]
        pooled = [
            _scatter_add_rows(self.weights[name][src], dst, n_rows)
            for name, (src, dst) in indices.items()
        ]

        def backward(d_embeddings: np.ndarray) -> gru.Weights:
            return {
                name: _scatter_add_rows(
                    d_embeddings[dst, i * dim :][:, :dim], src, len(self.weights[name])
                )
                for i, (name, (src, dst)) in enumerate(indices.items())
            }

        return np.column_stack([*pooled, np.ones(n_rows, pooled[0].dtype)]), backward


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    bounds: SampleBounds = SampleBounds(),
    settings: NetworkSettings = NetworkSettings(),
    text_column: str = "text",
) -> TextClassifier:
    """Train on a sample limited by ``bounds``, where label 1 is toxic. Apply with ``score_text``.

    If the sample lacks either class, every text gets the same score: the toxic label rate, or 0.
    """
    network = fit_toxicity_classifier(
        draw_stratified_sample(docs, labels, label_column, bounds, text_column),
        settings,
    )
    # Arrow would otherwise hold on to the sample's memory for the rest of the job.
    pa.default_memory_pool().release_unused()
    return network


def fit_toxicity_classifier(
    sample: LabelledSample, settings: NetworkSettings
) -> TextClassifier:
    """Train with Adam and balanced class weights, then adjust the intercept for the class prior."""
    if not sample.smaller_class():
        return ConstantClassifier(sample.share)
    record_batch = pa.record_batch({"text": sample.texts, "label": sample.labels})
    batches = [
        (
            WordWindows.of(batch["text"], settings.window, settings.stride),
            batch["label"].to_numpy(),
        )
        for batch in split_batches_by_size([record_batch], settings.batch_bytes)
    ]
    rng = np.random.default_rng(settings.seed)
    network = _init_network(batches, settings, rng)
    class_weights = 0.5 * len(batches) / np.bincount(sample.labels)
    first_moments = {
        name: np.zeros_like(weight) for name, weight in network.weights.items()
    }
    second_moments = dict.fromkeys(network.weights, 0.0)
    n_steps = min(settings.steps, settings.epochs * len(batches))
    for step, batch_index in enumerate(
        rng.permutation(n_steps) % len(batches), start=1
    ):
        windows, labels = batches[batch_index]
        lr = settings.learning_rate * min(1, 2 - 2 * (step - 1) / n_steps)
        lr *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, grad in network.gradients(
            windows, labels, class_weights[labels]
        ).items():
            # Use one second moment per embedding table, or rare features would overfit.
            grad_sq = (
                np.square(grad).max(initial=0) if name in INPUTS else np.square(grad)
            )
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad_sq - second_moments[name])
            network.weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-6)
            )
    network.weights["calibration"][1] += sample.prior_logit()
    return network


def _init_network(
    batches: list[Batch], settings: NetworkSettings, rng: np.random.Generator
) -> ToxicityNetwork:
    """Initialize a random network with one path from feature log-count ratios to the output.

    Document-level labels do not identify which windows are toxic. This warm start directs
    attention to the likely ones from the first step.
    """
    dim, hidden = settings.embedding, settings.hidden
    weights = gru.init_weights(len(INPUTS) * dim + 1, hidden, rng)
    weights["calibration"] = np.float32([1, -4])
    vocabularies = {}
    for name in INPUTS:
        vocabularies[name], log_ratios = _build_vocabulary(batches, name, settings)
        weights[name] = np.zeros((len(log_ratios), dim), np.float32)
        weights[name][:, 0] = log_ratios / 4
    weights["input"][:, 2 * hidden, :-1:dim] = 1
    weights["attention"][::hidden] = weights["output"][::hidden] = 4
    return ToxicityNetwork(settings, vocabularies, weights)


def _build_vocabulary(
    batches: list[Batch], input_name: str, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Select an input's features and return them with their toxic-to-clean log-count ratios.

    Ratios are reduced by 1 and clipped at 0. Features that are not significant get 0.
    """
    features, observed = _count_document_frequencies(batches, input_name)
    toxic_rate = np.concatenate([labels for _, labels in batches]).mean()
    doc_freq = observed.sum(axis=0)
    expected = np.outer([1 - toxic_rate, toxic_rate], doc_freq)
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    log_ratios = np.diff(np.log((observed + 1) / (expected + 1)), axis=0)[0]
    significant = g_statistic >= settings.significance
    discriminative = np.argsort(-g_statistic, kind="stable")[
        : min(settings.telling, significant.sum())
    ]
    selected = np.union1d(
        discriminative, np.argsort(-doc_freq, kind="stable")[: settings.common]
    )
    return features[selected], (np.maximum(log_ratios - 1, 0) * significant)[selected]


def _count_document_frequencies(
    batches: list[Batch], input_name: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return features that occur in multiple texts, with their per-class document frequencies."""
    features = np.empty(0, np.uint64)
    counts = np.empty((0, 2), np.int64)
    for start in range(0, len(batches), _BATCHES_PER_CHUNK):
        chunk_features, chunk_labels = [], []
        for windows, labels in batches[start : start + _BATCHES_PER_CHUNK]:
            text_ids, batch_features = windows.per_text(*windows.features()[input_name])
            chunk_features.append(batch_features)
            chunk_labels.append(labels[text_ids])
        # Indices are assigned in order of first appearance, so existing features keep theirs.
        encoded = pa.array(
            np.concatenate([features, *chunk_features])
        ).dictionary_encode()
        flat_indices = 2 * encoded.indices.to_numpy()[len(features) :] + np.concatenate(
            chunk_labels
        )
        new_counts = np.bincount(
            flat_indices, minlength=2 * len(encoded.dictionary)
        ).reshape(-1, 2)
        new_counts[: len(counts)] += counts
        features = encoded.dictionary.to_numpy()
        counts = new_counts
    repeated = counts.sum(axis=1) > 1
    return features[repeated], counts[repeated].T


def _logsumexp_by_text(
    logits: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp of each text's window logits and each window's softmax weight."""
    text_logits = np.logaddexp.reduceat(logits, lengths_to_offsets(counts)[:-1])
    return text_logits, np.exp(logits - np.repeat(text_logits, counts))


def _scatter_add_rows(
    rows: np.ndarray, indices: np.ndarray, n_output_rows: int
) -> np.ndarray:
    sums = [np.bincount(indices, column, minlength=n_output_rows) for column in rows.T]
    return np.column_stack(sums).astype(rows.dtype)
