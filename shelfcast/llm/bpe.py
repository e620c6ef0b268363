"""Vectorised byte-pair encoding (BPE) of batches of words with numpy."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import (
    concatenate_runs,
    lengths_to_offsets,
    pack,
    mark_run_starts,
    unpack,
)
from shelfcast.llm.bpe_words import (
    BYTE_TO_CHAR,
    WordSplitter,
    split_before_spaces,
    letter_bytes,
)

# Token ids are packed as little-endian unsigned 32-bit integers, the format data loaders read.
ID_TYPE = "<u4"

_WORD_END = np.iinfo(np.int32).max
_NO_MERGE = _WORD_END - 1


class MergeTable:
    """Lookup table of BPE merge ranks, indexed by sorted pair keys."""

    def __init__(self, model: dict) -> None:
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        left, right, self._merged = merges.T.copy()
        token_ranks = np.full(max(ids.values()) + 1, -1)
        np.maximum.at(token_ranks, self._merged, np.arange(len(merges)))
        if (
            np.maximum(token_ranks[left], token_ranks[right]) >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "A merge must rank after every merge that makes one of its parts"
            )
        self._longest_token = max(map(len, ids))
        keys = _encode_pair_keys(left, right)
        self._ranks = np.append(np.argsort(keys), _NO_MERGE).astype(np.int32)
        self._keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        # Precompute ids for all 256 bytes (word-internal, then word-final) and their pair ranks.
        byte_tokens = [char + end for end in ("", suffix) for char in BYTE_TO_CHAR]
        self._byte_ids = np.array([ids[token] for token in byte_tokens], np.int32)
        self._byte_ranks = self._rank(self._byte_ids[:, None], self._byte_ids).ravel()

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word, given as bytes, into packed token ids.

        All symbols share one flat array; ``ranks[i]`` is the rank of the pair starting at ``i``.
        Each round merges every word's lowest-ranked pair and removes finished words from the array.
        """
        data, offsets = unpack(words)
        word_ends = offsets[1:] - 1
        byte_codes = data.astype(np.int32)
        byte_codes[word_ends] += 256
        symbols = self._byte_ids[byte_codes]
        ranks = self._byte_ranks[byte_codes * 512 + np.roll(byte_codes, -1)]
        ranks[word_ends] = _WORD_END
        positions = np.arange(len(data), dtype=np.int32)
        result = np.full(len(data), -1, np.int32)

        while len(symbols):
            min_ranks, is_active = self._lowest_nearby(ranks)
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = symbols[finished]

            merge_indices = _drop_overlapping_merges(
                np.flatnonzero(ranks == min_ranks), ranks
            )
            symbols[merge_indices] = ~self._merged[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices + 1]
            is_active[merge_indices + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]

            # Merged symbols were flagged by bitwise NOT so that only adjacent pairs are re-ranked.
            merged = np.flatnonzero(symbols < 0)
            symbols[merged] = ~symbols[merged]
            stale = np.concatenate([merged - 1, merged])
            stale = stale[ranks[stale] != _WORD_END]
            ranks[stale] = self._rank(symbols[stale], symbols[stale + 1])

        is_token = result >= 0
        return pack(
            result[is_token].astype(ID_TYPE), lengths_to_offsets(is_token)[offsets]
        )

    def _lowest_nearby(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's local minimum merge rank (or -1) and whether its word is unfinished.

        Pairs can only compete for a symbol within one maximum token length. Distant blocks of a
        very long word can therefore merge in parallel, so it needs only a few extra rounds.
        """
        is_word_start = np.append(True, ranks[:-1] == _WORD_END)
        is_block_start = is_word_start.copy()
        is_block_start[:: self._longest_token] = True
        starts = np.flatnonzero(is_block_start)
        block_minima = np.minimum.reduceat(ranks, starts)
        is_first = is_word_start[starts]
        minima = block_minima.copy()
        non_first = np.flatnonzero(~is_first)
        minima[non_first] = np.minimum(
            block_minima[non_first], block_minima[non_first - 1]
        )
        minima[non_first - 1] = np.minimum(
            minima[non_first - 1], block_minima[non_first]
        )
        minima[minima >= _NO_MERGE] = -1
        unfinished = (
            np.minimum.reduceat(block_minima, np.flatnonzero(is_first)) < _NO_MERGE
        )
        lengths = np.diff(starts, append=len(ranks))
        return np.repeat(minima, lengths), np.repeat(
            unfinished[np.cumsum(is_first) - 1], lengths
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _encode_pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], np.int32(_NO_MERGE)
        )


class BytePairCodec:
    """Byte-level BPE codec that matches the ``tokenizers`` library for a given ``.json`` file.

    Special tokens are never added or skipped; any that appear in a text are encoded as their ids.
    Truncation and padding are ignored. Any other unsupported setting raises ``ValueError``.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        is_plain_bpe = model["type"] == "BPE" and not any(map(model.get, unsupported))
        if not is_plain_bpe or decoder not in (None, "ByteLevel"):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._splitter = WordSplitter(config)
        self._merges = MergeTable(model)

        self._separator = b"" if decoder else b" "
        to_bytes = letter_bytes if decoder else str.encode
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in model["vocab"].items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts into packed token ids, processing each distinct chunk and word once."""
        chunks, chunk_offsets = split_before_spaces(texts)
        chunks = chunks.dictionary_encode()
        words, word_offsets = self._splitter.split(chunks.dictionary)
        words = words.dictionary_encode()
        word_token_ids = self._encode_words(words.dictionary)
        chunk_token_ids = concatenate_runs(
            word_token_ids.take(words.indices), word_offsets
        )
        return concatenate_runs(chunk_token_ids.take(chunks.indices), chunk_offsets)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids into texts, skipping out-of-vocabulary ids."""
        ids, offsets = unpack(packed_ids, ID_TYPE)
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        joined = pc.binary_join(
            token_lists, pa.scalar(self._separator, pa.large_binary())
        )
        try:
            return joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            valid_texts = [text.decode(errors="replace") for text in joined.to_pylist()]
            return pa.array(valid_texts, pa.large_string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        markers = pa.array(map(WordSplitter.marker, self._added), pa.large_binary())
        added_ids = np.array(list(self._added.values()), ID_TYPE)
        added = pack(added_ids, np.arange(len(added_ids) + 1)).take(
            pc.index_in(words, markers)
        )
        merged = self._merges.encode_words(words)
        return merged if added.null_count == len(words) else pc.coalesce(added, merged)


def _encode_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_merges(indices: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run like ``aaaa``, or none if its first pair is deferred."""
    run_starts = np.where(
        mark_run_starts(indices - np.arange(len(indices))), indices, 0
    )
    run_starts = np.maximum.accumulate(run_starts)
    return indices[
        ((indices - run_starts) % 2 == 0) & (ranks[run_starts - 1] != ranks[run_starts])
    ]
