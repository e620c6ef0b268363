from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lower

from shelfcast.llm import exact_dedup
from shelfcast.llm.exact_dedup import drop_copies, find_exact_duplicates, merge_runs
from tests.comparison import row_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, get_physical_plan

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_dedup(rows, choose) -> Counter:
    ids_by_text, expected = {}, Counter()
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for ids in ids_by_text.values():
        keep_id = choose((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (n, keep_id, len(ids), i == ids.index(keep_id)) for i, n in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_edge_case_rows_match_reference(odd_docs, keep, choose):
    assert row_multiset(
        find_exact_duplicates(odd_docs, keep), *COLUMNS
    ) == reference_dedup(EDGE_CASE_ROWS, choose)


def test_merges_hot_key_over_multiple_rounds(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else str(doc_id % 50))
        for doc_id in range(600)
    ]
    actual = find_exact_duplicates(make_documents(spark, rows, partitions=9), fan_in=2)
    assert row_multiset(actual, *COLUMNS) == reference_dedup(rows, min)


@pytest.mark.parametrize(
    ("n_runs", "fan_in", "rounds"), [(1, 2, 1), (8, 2, 3), (9, 2, 4), (9, 8, 2)]
)
def test_each_merge_round_uses_one_shuffle_and_sort_aggregation(
    spark, n_runs, fan_in, rounds
):
    runs = spark.range(n_runs).selectExpr(
        "id AS run",
        "id % 2 AS digest",
        "struct(id) AS keeper",
        "1 AS group_size",
        "0 AS witness",
    )
    plan = get_physical_plan(merge_runs(runs, fan_in))
    assert (plan.count("Exchange"), plan.count("SortAggregate")) == (rounds, 2 * rounds)


@pytest.mark.parametrize("second_hash_collides", [False, True])
def test_hash_collision_raises_instead_of_dropping_rows(
    spark, monkeypatch, second_hash_collides
):
    monkeypatch.setattr(
        exact_dedup, "content_digest", lambda text: length(text).cast("string")
    )
    if second_hash_collides:
        monkeypatch.setattr(F, "xxhash64", lambda value: length(value).cast("long"))
    with pytest.raises(Exception, match=exact_dedup.COLLISION_MESSAGE):
        find_exact_duplicates(make_documents(spark, [(1, "ab"), (2, "cd")]))


def test_dedup_keeps_one_full_row_per_normalised_text(odd_docs):
    deduplicated = drop_copies(odd_docs, normalise=lower)
    assert deduplicated.columns == odd_docs.columns
    assert row_multiset(deduplicated) <= row_multiset(odd_docs)
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        -(2**63),
        1,
        3,
        4,
        6,
        6,
        9,
    ]


def test_empty_table(no_docs):
    assert drop_copies(no_docs).count() == 0
