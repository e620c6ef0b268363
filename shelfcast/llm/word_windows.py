"""Tokenize texts into overlapping word windows and extract features for a recurrent network."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm import batches

# The lengths of the character n-grams, in UTF-8 bytes.
GRAM_BYTES = (4, 7)

_ASCII_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)
_OTHER_SEPARATORS = r"[^\pL\pM\pN\x00-\x7f]+"
_WORD_START = np.uint64(1 << 63)


@dataclass(frozen=True)
class WordWindows:
    """Sliding windows over the words in a batch of texts.

    ``steps`` holds indices into ``words``, one column per window, padded with ``len(words)``.
    Words are lowercased runs of letters and digits. The windows cover every word, and ``counts``
    holds the number of windows per text (at least one).
    """

    words: pa.Array
    steps: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int, stride: int) -> WordWindows:
        data, offsets = batches.unpack(
            pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")
        )
        normalized = batches.pack(_ASCII_SEPARATOR_TO_SPACE[data], offsets).view(
            pa.large_string()
        )
        words, n_words = batches.split_words(pc.ascii_lower(normalized))
        words = words.dictionary_encode()
        word_ids = np.append(words.indices.to_numpy(), np.int32(len(words.dictionary)))

        counts = 1 + np.maximum(-((length - n_words) // stride), 0)
        text_offsets = batches.lengths_to_offsets(n_words)
        starts = np.repeat(
            text_offsets[:-1], counts
        ) + stride * batches.get_run_positions(counts)
        positions = starts + np.arange(length)[:, None]
        steps = word_ids[
            np.where(positions < np.repeat(text_offsets[1:], counts), positions, -1)
        ]
        return cls(pc.utf8_lower(words.dictionary), steps, counts)

    def features(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return hashed features and their word indices for the ``word`` and ``character`` inputs.

        An n-gram starts at every byte. It is flagged at a word's start and truncated at its end.
        """
        data, offsets = batches.unpack(self.words)
        word_ids = batches.get_run_ids(np.diff(offsets))
        positions = np.arange(len(data))
        lookahead = batches.read_leading_bytes(
            data, positions, offsets[1:][word_ids] - positions
        )
        ngrams = np.stack(
            [lookahead & np.uint64((1 << 8 * size) - 1) for size in GRAM_BYTES], axis=1
        )
        ngrams[offsets[:-1]] |= _WORD_START
        return {
            "word": (batches.hash_strings(self.words), np.arange(len(self.words))),
            "character": (ngrams.ravel(), np.repeat(word_ids, len(GRAM_BYTES))),
        }

    def per_text(
        self, features: np.ndarray, feature_word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, feature) pairs as two parallel arrays."""
        n_texts = len(self.counts)
        text_ids = batches.get_run_ids(self.counts)
        word_ids, text_ids = np.divmod(
            _deduplicate(self.steps.astype(np.int64) * n_texts + text_ids), n_texts
        )
        n_features = np.bincount(feature_word_ids, minlength=len(self.words) + 1)
        positions = np.repeat(
            batches.lengths_to_offsets(n_features)[word_ids], n_features[word_ids]
        )
        positions += batches.get_run_positions(n_features[word_ids])
        unique_features, feature_ids = np.unique(features, return_inverse=True)
        pairs = _deduplicate(
            feature_ids[positions] * n_texts + np.repeat(text_ids, n_features[word_ids])
        )
        return pairs % n_texts, unique_features[pairs // n_texts]


def _deduplicate(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, axis=None)
    return values[batches.mark_run_starts(values)]
