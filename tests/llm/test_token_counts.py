from __future__ import annotations

from collections import Counter

import pytest
import sentencepiece
import tokenizers

from shelfcast.llm import queries
from shelfcast.llm.corpus import read_corpus_table, resolve_tokenizer_path
from shelfcast.llm.token_counts import TokenCounter, count_tokens
from tests.comparison import row_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents

PIECE_TOKENIZER = resolve_tokenizer_path("piece_bpe_32k.model")
BYTE_TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode():
    return sentencepiece.SentencePieceProcessor(model_file=PIECE_TOKENIZER).encode


def entries(spark, cache_dir):
    return spark.read.parquet(str(cache_dir), recursiveFileLookup=True)


def test_edge_case_token_counts_match_sentencepiece(spark, odd_docs, encode, tmp_path):
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(text.encode()), len(encode(text)), False) for doc_id, text in texts
    )
    assert (
        row_multiset(count_tokens(odd_docs, PIECE_TOKENIZER, str(tmp_path))) == expected
    )
    assert entries(spark, tmp_path).count() == len({text for _, text in texts})


def test_reuses_cache_hits_and_appends_only_misses(spark, encode, tmp_path):
    first_cache = str(tmp_path / "first")
    second_cache = str(tmp_path / "second")
    count_tokens(
        make_documents(spark, [(1, "seen before")]), PIECE_TOKENIZER, first_cache
    )
    # Seed a sentinel count that no tokenizer would return, duplicated to simulate concurrent writers.
    sentinel_df = entries(spark, first_cache).selectExpr("digest", "999L AS n_tokens")
    sentinel_df.union(sentinel_df).write.parquet(
        f"{second_cache}/{TokenCounter(PIECE_TOKENIZER).version_digest}/earlier"
    )

    docs = make_documents(spark, [(5, "seen before"), (6, "new"), (7, "new")])
    actual = row_multiset(
        count_tokens(docs, PIECE_TOKENIZER, second_cache),
        "doc_id",
        "n_tokens",
        "cache_hit",
    )
    new_token_count = len(encode("new"))
    assert actual == Counter(
        [(5, 999, True), (6, new_token_count, False), (7, new_token_count, False)]
    )
    assert row_multiset(
        count_tokens(docs, PIECE_TOKENIZER, second_cache), "cache_hit"
    ) == {(True,): 3}
    assert entries(spark, second_cache).count() == 3


def test_cache_is_isolated_per_tokenizer(spark, tmp_path):
    text = "Counting <|endoftext|> tokens"
    docs = make_documents(spark, [(1, text)])
    count_tokens(docs, PIECE_TOKENIZER, str(tmp_path))
    expected = len(
        tokenizers.Tokenizer.from_file(BYTE_TOKENIZER).encode(
            text, add_special_tokens=False
        )
    )
    counts_df = count_tokens(docs, BYTE_TOKENIZER, str(tmp_path))
    assert row_multiset(counts_df, "n_tokens", "cache_hit") == {(expected, False): 1}


def test_handles_empty_input_and_rejects_unknown_tokenizer_extension(no_docs, tmp_path):
    assert count_tokens(no_docs, PIECE_TOKENIZER, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="does not end in"):
        count_tokens(no_docs, "ranks.txt", str(tmp_path))


def test_token_counts_report(spark, corpus_dir, encode):
    docs = read_corpus_table(spark, corpus_dir).collect()
    counts = {row.doc_id: len(encode(row.text)) for row in docs}
    report = row_multiset(
        queries.token_counts(spark, corpus_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert report == Counter(
        (doc_id, count, count > 4096) for doc_id, count in counts.items()
    )
