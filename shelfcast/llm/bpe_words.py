"""Pre-tokenization: split texts into the words that BPE merges are applied to."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from shelfcast.llm.batches import lengths_to_offsets, pack, unpack

# Byte-level BPE alphabet: printable bytes map to themselves, the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_CHAR = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_CHAR)}

# The two common pre-tokenizer patterns. Neither joins a printable character to a following space,
# and both keep a run of letters in one word.
_KEEP_SPACES_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_DROP_SPACES_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WHITESPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Latin, Cyrillic, punctuation, kana, Han and Hangul characters that are unchanged by NFC and have
# the same category and lowercase mapping in all Unicode versions.
FAST_PATH_RANGES = [
    (0x09, 0x0A),
    (0x0D, 0x0D),
    (0x20, 0x7E),
    (0xA1, 0x12F),
    (0x131, 0x17F),
    (0x400, 0x45F),
    (0x2010, 0x2027),
    (0x3001, 0x3002),
    (0x3041, 0x3096),
    (0x30A1, 0x30FC),
    (0x4E00, 0x9FA5),
    (0xAC00, 0xD7A3),
]


def letter_bytes(letters: str) -> bytes:
    return letters.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries and return zero-copy chunks and per-text chunk offsets.

    Splits occur before a space that follows a visible ASCII character or one in U+00C0 to U+07FF.
    """
    data, offsets = unpack(texts)
    is_visible = data[1:-1] - np.uint8(0x21) < 0x7F - 0x21
    is_visible |= data[:-2] - np.uint8(0xC3) < 0xE0 - 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_visible & (data[2:] == 0x20)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries).view(pa.large_string()), np.searchsorted(
        boundaries, offsets
    )


class WordSplitter:
    """Applies the normaliser and pre-tokenizer from a tokenizer config.

    Chunks within ``FAST_PATH_RANGES`` are split directly with the configured pattern. The rest
    fall back to the ``tokenizers`` library, whose Unicode tables differ from Python's.
    """

    def __init__(self, config: dict) -> None:
        normalisers = _get_steps(config["normalizer"], "normalizers")
        self._lower_case = {"type": "Lowercase"} in normalisers
        pattern = _get_word_pattern(
            _get_steps(config["pre_tokenizer"], "pretokenizers")
        )
        self._words = regex.compile(pattern)
        self._drops_spaces = pattern == _DROP_SPACES_PATTERN
        supported_normalisers = [{"type": "NFC"}, {"type": "Lowercase"}]
        if self._drops_spaces:
            supported_normalisers.append(_WHITESPACE_NORMALISER)
        if any(step not in supported_normalisers for step in normalisers):
            raise ValueError(f"Unsupported normaliser: {config['normalizer']}")

        tokens = config["added_tokens"]
        added = sorted((token["content"] for token in tokens), key=len, reverse=True)
        flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if normalisers else []),
        )
        if any(
            " " in token["content"] or any(map(token.get, flags)) for token in tokens
        ):
            raise ValueError("Added tokens must be plain strings without spaces")
        self._added = regex.compile(f"({'|'.join(map(regex.escape, added)) or '(?!)'})")
        fast_path_chars = "".join(
            rf"\x{{{low:x}}}-\x{{{high:x}}}" for low, high in FAST_PATH_RANGES
        )
        self._unusual = "|".join(
            [f"[^{fast_path_chars}]", *(rf"\Q{token}\E" for token in added)]
        )

        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._rules = tokenizers.Tokenizer.from_str(json.dumps(config | empty_model))

    @staticmethod
    def marker(added_token: str) -> bytes:
        """Return an added token's sentinel. It is invalid UTF-8, so it cannot collide with text."""
        return b"\xff" + added_token.encode()

    def split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split chunks into words and return the words as bytes with per-chunk word offsets."""
        normalised = pc.utf8_lower(chunks) if self._lower_case else chunks
        needs_fallback = _match_regex(chunks, self._unusual)
        is_word = _match_regex(chunks, r"^ \pL+$") & ~needs_fallback
        needs_regex = ~(is_word | needs_fallback)

        single_words = pc.ascii_ltrim(
            normalised.filter(is_word), " " if self._drops_spaces else ""
        )
        splits = [
            *map(
                self._words.findall,
                normalised.filter(needs_regex).to_numpy(zero_copy_only=False),
            ),
            *map(self._split_unusual, chunks.filter(needs_fallback).to_pylist()),
        ]
        flattened = pa.array(list(chain.from_iterable(splits)), pa.large_binary())
        words = pa.concat_arrays([single_words.cast(pa.large_binary()), flattened])
        split_ids = np.append(
            np.flatnonzero(needs_regex), np.flatnonzero(needs_fallback)
        )
        chunk_ids = np.append(
            np.flatnonzero(is_word), np.repeat(split_ids, list(map(len, splits)))
        )
        counts = np.bincount(chunk_ids, minlength=len(chunks))
        return words.take(np.argsort(chunk_ids, kind="stable")), lengths_to_offsets(
            counts
        )

    def _split_unusual(self, chunk: str) -> list[bytes]:
        normaliser = self._rules.normalizer
        pre_tokenizer = self._rules.pre_tokenizer
        words = []
        for index, part in enumerate(self._added.split(chunk)):
            if index % 2:
                words.append(self.marker(part))
            else:
                part = part if normaliser is None else normaliser.normalize_str(part)
                words.extend(
                    letter_bytes(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(part)
                )
        return words


def _match_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _get_steps(step: dict | None, field: str) -> list[dict]:
    return step.get(field, [step]) if step else []


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _KEEP_SPACES_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _DROP_SPACES_PATTERN
        ):
            return pattern
    raise ValueError(f"Unsupported pre-tokenizer: {steps}")
