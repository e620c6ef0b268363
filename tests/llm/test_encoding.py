from __future__ import annotations

import hashlib
import json
import random
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import encoding, queries
from shelfcast.llm.bpe import BytePairCodec
from shelfcast.llm.bpe_words import FAST_PATH_RANGES
from shelfcast.llm.corpus import read_corpus_table, resolve_tokenizer_path
from shelfcast.sources.small_tables import create_small_table
from tests.comparison import row_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, get_physical_plan, generate_text

WORDS = resolve_tokenizer_path("word_bpe_49k.json")
BYTES = resolve_tokenizer_path("byte_bpe_50k.json")
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x00",
        "'s",
        "'LL",
        "12",
    ),
    *(
        "a",
        "aaa",
        "The",
        "é",
        "e\u0301",
        "İ",
        "ΟΣ",
        "ß",
        "😀",
        "漢",
        "\u1100",
        "\u1161",
    ),
    *("!!", "</w>", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)

parametrize_tokenizers = pytest.mark.parametrize(
    "path", [WORDS, BYTES], ids=["words", "bytes"]
)


@cache
def codecs(path):
    return BytePairCodec(path), Tokenizer.from_file(path)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def assert_matches_reference_tokenizer(path, texts):
    codec, reference = codecs(path)
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(packed, expected_ids))
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, False) for ids in expected_ids
    ]


@parametrize_tokenizers
@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_arbitrary_texts_match_reference(path, texts):
    assert_matches_reference_tokenizer(path, texts)


@parametrize_tokenizers
def test_all_fast_path_characters_match_reference(path):
    chars = [
        chr(code) for low, high in FAST_PATH_RANGES for code in range(low, high + 1)
    ]
    assert_matches_reference_tokenizer(
        path, [f"xx {char} e{char}{char} 1{char}!" for char in chars]
    )


@parametrize_tokenizers
def test_very_long_words_match_reference(path):
    rng = random.Random(0)
    runs = [
        "".join(
            rng.choice(alphabet) * rng.choice([1, 1, 2, 3, 70, 301])
            for _ in range(2000)
        )
        for alphabet in ("aehost", "!-=.*_")
    ]
    assert_matches_reference_tokenizer(
        path, ["a" * 100_001, generate_text(1, 60_000).replace(" ", ""), *runs]
    )


@parametrize_tokenizers
def test_decoding_unknown_ids_and_partial_characters_matches_reference(path):
    codec, reference = codecs(path)
    sequences = [[], [70_000], [158, 64, 4_000_000_000, 65], [172, 253]]
    decoded = codec.decode(pa.array(map(packed, sequences))).to_pylist()
    assert decoded == [reference.decode(ids, False) for ids in sequences]


def test_rejects_unsupported_tokenizer_configs(tmp_path):
    config = json.loads(Path(WORDS).read_text(encoding="utf-8"))
    for override in (
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": {"type": "Whitespace"}},
    ):
        (tmp_path / "other.json").write_text(json.dumps(config | override))
        with pytest.raises(ValueError, match="Unsupported"):
            BytePairCodec(str(tmp_path / "other.json"))


def test_edge_case_rows_round_trip(odd_docs):
    decoded = encoding.decode(encoding.encode(odd_docs, BYTES), BYTES)
    assert row_multiset(decoded) == Counter(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )


def test_handles_null_token_ids_invalid_utf8_and_empty_table(spark, no_docs):
    null_tokens_df = create_small_table(
        spark, [(1, None)], "doc_id long, token_ids binary"
    )
    assert row_multiset(encoding.decode(null_tokens_df, WORDS)) == {(1, ""): 1}
    # The 0xff byte is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(x'61ff62' AS string) AS text")
    assert row_multiset(
        encoding.encode_and_decode(invalid_utf8_df, BYTES), "decoded"
    ) == {("a\ufffdb",): 1}
    assert encoding.encode_and_decode(no_docs, WORDS).count() == 0


def test_round_trip_report_matches_reference_without_shuffle(spark, corpus_dir):
    _, reference = codecs(WORDS)
    expected = Counter()
    for row in read_corpus_table(spark, corpus_dir).collect():
        ids = reference.encode(row.text, add_special_tokens=False).ids
        contents = packed(ids), reference.decode(ids, False).encode()
        expected[
            (row.doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        ] += 1
    report = queries.bpe_round_trip(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(report)
    assert row_multiset(report) == expected
