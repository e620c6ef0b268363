"""Tests for the corpus pipeline. All email addresses are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import desc, length
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.corpus import read_corpus_table, resolve_tokenizer_path
from shelfcast.sources.workspace import materialize
from tests.comparison import row_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    labels = read_corpus_table(spark, corpus_dir, "labels")
    labelled_docs = read_corpus_table(spark, corpus_dir).join(labels, "doc_id")
    toxic_text = (
        labelled_docs.filter("toxic = 1 AND lang = 'en'")
        .orderBy(desc("n_chars"))
        .first()
        .text
    )
    injected_rows = [
        (100, toxic_text),
        (101, generate_text(101, 90)),
        (102, generate_text(101, 90)),
        (103, generate_text(101, 91)),
        (104, "write to someone@example.com"),
    ]
    docs = make_documents(spark, [*EDGE_CASE_ROWS[:-1], *injected_rows]).withColumn(
        "n_chars", length("text")
    )
    schema, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == schema
        remaining = docs.filter("doc_id BETWEEN 100 AND 104").collect()
        ids_by_stage.append(sorted(row.doc_id for row in remaining))
    assert ids_by_stage == [
        [101, 102, 103, 104],
        [102, 103, 104],
        [102, 104],
        [102, 104],
    ]
    assert row_multiset(docs.filter("doc_id = 104"), "text", "n_chars") == {
        ("write to [EMAIL]", 16): 1
    }

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert row_multiset(pieces, "doc_id") == row_multiset(docs, "doc_id")
    token_ids = np.frombuffer(
        pieces.filter("doc_id = 104").first().token_ids, "<u4"
    ).tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    assert token_ids == [*tokenizer.encode("write to [EMAIL]").ids, 0]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_runs_end_to_end_without_labels(spark, tmp_path, rows):
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    empty_labels = spark.range(0).selectExpr("id AS doc_id", "0 AS toxic")
    empty_labels.write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    expected_ids = [-(2**63), 2, 3, 4, 6, 9, 2**63 - 1] if rows else []
    assert (
        sorted(row.doc_id for row in pieces.filter("piece = 0").collect())
        == expected_ids
    )
