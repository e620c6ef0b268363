from __future__ import annotations

import pytest
from pyspark.sql.functions import raise_error, when

from shelfcast.llm import joins
from shelfcast.llm.corpus import content_digest
from shelfcast.llm.exact_dedup import drop_copies
from shelfcast.llm.jaccard import drop_near_duplicates
from shelfcast.sources.small_tables import create_small_table
from tests.comparison import row_multiset
from tests.llm.corpora import make_documents


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, how):
    keys = [0] * 5000 + [1, 1, 2, 3, None]
    skewed_df = create_small_table(
        spark, [*enumerate(keys), (None, 1), (None, 1)], "salt long, key long"
    )
    lookup_df = create_small_table(
        spark, [(0, "a"), (1, "b"), (2, None), (9, "c")], "key long, value string"
    )
    assert row_multiset(
        joins.salted_join(skewed_df, lookup_df, "key", "salt", how)
    ) == row_multiset(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("drop", "blank_ids"), [(drop_copies, [5]), (drop_near_duplicates, [5, 6])]
)
def test_heavily_duplicated_rows_are_kept_at_most_once(spark, drop, blank_ids):
    blank = " \t\n\v\f\r"
    duplicate_rows = [
        (1, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (5, blank),
        (6, blank),
    ] * 200
    docs = make_documents(spark, [*duplicate_rows, (3, "a"), (3, "c"), (4, "d")])
    deduplicated = drop(docs)
    expected = [
        (1, "a"),
        (None, "b"),
        (3, "c"),
        (4, "d"),
        *((n, blank) for n in blank_ids),
    ]
    assert deduplicated.dtypes == docs.dtypes
    assert row_multiset(deduplicated, "doc_id", "text") == dict.fromkeys(expected, 1)


def test_unique_texts_bypass_join(spark, monkeypatch):
    def digest_duplicates_only(text):
        return when(text == "copy", content_digest(text)).otherwise(
            raise_error("Looked up")
        )

    monkeypatch.setattr(joins, "content_digest", digest_duplicates_only)
    docs = make_documents(spark, [(n, "copy" if n < 5 else str(n)) for n in range(50)])
    assert row_multiset(drop_copies(docs, keep="largest")) == row_multiset(
        docs.filter("doc_id >= 4")
    )
