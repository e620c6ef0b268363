from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from shelfcast.llm import jaccard
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicates,
)
from shelfcast.llm.prefixes import Similarity
from shelfcast.llm.scratch import scratch_tables
from shelfcast.sources.small_tables import create_small_table
from tests.comparison import row_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, generate_text

COLUMNS = ("doc_id", "n_shingles", "component_id")


def all_pairs(rows, width, percent):
    """Return each row's shingle set and the row index pairs that meet the Jaccard threshold."""
    shingle_sets = []
    for _, text in rows:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            {" ".join(words[start : start + width]) for start in starts}
        )
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    return shingle_sets, edges


def reference_components(rows, width=5, percent=80) -> Counter:
    shingle_sets, edges = all_pairs(rows, width, percent)
    components = [{index} for index in range(len(rows))]
    for i, j in edges:
        merged = components[i] | components[j]
        for index in merged:
            components[index] = merged
    ids = [{rows[index][0] for index in members} - {None} for members in components]
    return Counter(
        (row[0], len(shingles), min(member_ids, default=None))
        for row, shingles, member_ids in zip(rows, shingle_sets, ids, strict=True)
    )


def generate_near_duplicates(seed):
    """Generate texts by randomly editing earlier ones, so many pairs lie near the threshold."""
    rng = random.Random(seed)
    texts = [
        (generate_text(0, 15) + " " + generate_text(n, rng.randint(1, 90))).split()
        for n in range(1, 9)
    ]
    while len(texts) < 400:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            index = rng.randrange(len(words) + 1)
            words[index : index + rng.randint(0, 2)] = rng.choices(
                "ABCabc", k=rng.randint(0, 2)
            )
        texts.append(words)
    return [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(999), 400), texts)
    ]


@pytest.mark.parametrize(("seed", "width", "percent"), [(1, 5, 80), (2, 2, 93)])
def test_components_match_brute_force_reference(
    spark, monkeypatch, seed, width, percent
):
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", 4)
    rows = generate_near_duplicates(seed)
    similarity = Similarity(width, percent)
    actual = find_near_duplicates(
        make_documents(spark, rows), similarity, block_bytes=20_000
    )
    assert row_multiset(actual, *COLUMNS) == reference_components(rows, width, percent)


def test_similarity_join_finds_all_matches_between_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ENTRIES", 3)
    rows = generate_near_duplicates(4)
    distinct_rows = sorted(
        (n, text) for text, n in {t: n for n, t in sorted(rows, reverse=True)}.items()
    )
    expected = Counter(
        (distinct_rows[i][0], distinct_rows[j][0])
        for i, j in all_pairs(distinct_rows, 5, 80)[1]
    )
    assert len(expected) == 168
    assert row_multiset(find_similar_pairs(make_documents(spark, rows))) == expected


def test_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(104)]
    boundary_rows = [
        (20, " ".join(words)),
        (21, "\v".join(words[:84])),
        (22, " ".join(words[21:])),
    ]
    mixed_case_rows = [(23, "É a"), (24, "é a"), (25, "a a a a a a"), (26, "A a a a a")]
    rows = [*EDGE_CASE_ROWS, *boundary_rows, *mixed_case_rows]
    actual = row_multiset(find_near_duplicates(make_documents(spark, rows)), *COLUMNS)
    assert actual == reference_components(rows)
    assert {(21, 80, 20), (22, 79, 22), (24, 1, 24), (26, 1, 25), (2, 0, 2)} <= set(
        actual
    )


def test_large_component_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(3)
    original = generate_text(3, 150).split()
    rows = [(0, " ".join(original))]
    for doc_id in range(1, 1500):
        edits = dict.fromkeys(
            rng.sample(range(150), rng.randint(1, 3)), f"edit{doc_id}"
        )
        rows.append(
            (doc_id, " ".join(edits.get(i, word) for i, word in enumerate(original)))
        )
    candidate_counts = []
    original_verify = jaccard._PrefixGroupJoin._verified

    def verify_spy(self, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(self, pairs)

    monkeypatch.setattr(jaccard._PrefixGroupJoin, "_verified", verify_spy)
    assert row_multiset(
        find_near_duplicates(make_documents(spark, rows)), "component_id"
    ) == {(0,): 1500}
    assert sum(candidate_counts) < 5 * len(rows)


def test_heavily_duplicated_rows_are_shingled_once(spark, monkeypatch):
    text = generate_text(5, 60)
    rows = [(7, text)] * 300 + [(None, None)] * 300 + [(9, text), (3, f"{text} more")]
    shingled_ids = []
    original_prefix_table = jaccard.prefix_table

    def prefix_table_spy(texts, *args):
        shingled_ids.append(row_multiset(texts, "doc_id"))
        return original_prefix_table(texts, *args)

    monkeypatch.setattr(jaccard, "prefix_table", prefix_table_spy)
    actual = row_multiset(
        find_near_duplicates(make_documents(spark, rows)), "doc_id", "component_id"
    )
    assert actual == {(7, 3): 300, (None, None): 300, (9, 3): 1, (3, 3): 1}
    assert shingled_ids == [{(7,): 1, (None,): 1, (3,): 1}]


def test_dedup_keeps_one_full_row_per_component(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert row_multiset(deduplicated) <= row_multiset(odd_docs)
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [-(2**63), 1, 2, 3, 4, 6, 6, 9, None]
    )


def test_empty_table_and_null_text(spark, no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
    assert row_multiset(
        find_near_duplicates(make_documents(spark, [(1, None)])), *COLUMNS
    ) == {(1, 0, 1): 1}


def test_connected_components_on_long_random_chain(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = create_small_table(
        spark, [*pairwise(chain), (70, 70), (81, 80), (80, 81)], "a long, b long"
    )
    with scratch_tables(spark) as save:
        actual = dict(connected_components(edges, save).collect())
    assert actual == {**dict.fromkeys(range(1, 60), 0), 81: 80}
