"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col

from shelfcast.llm import queries
from shelfcast.llm.corpus import read_corpus_table
from shelfcast.llm.identifiers import find_identifier_spans
from shelfcast.llm.sanitising import DisclosurePolicy, find_disclosing_terms, sanitise
from tests.comparison import row_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    get_physical_plan,
    generate_text,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 16 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def by_hand(text):
    return [
        (match.start(), match.end(), kind, match[0])
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    docs = make_documents(spark, list(enumerate(texts)))
    spans_df = docs.select("doc_id", find_identifier_spans(col("text")))
    return [list(map(tuple, spans)) for _, spans in sorted(spans_df.collect())]


def test_identifiers_match_reference_regexes_on_random_fragments(spark):
    fragments = [
        *(
            "a@b.co",
            "_x@y-z.org",
            "@",
            "10.0.0.255",
            "1.2.3.256",
            "0000000000000000000007",
        ),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+1 (555) 010-9999",
            "+49",
            "😀",
            "é",
        ),
        *(" ", " ", ".", "-", "\n", "\ufeff", "word", "12"),
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(1500)]
    expected = list(map(by_hand, texts))
    assert {kind for spans in expected for _, _, kind, _ in spans} == set(RULES)
    assert detect_spans(spark, texts) == expected


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000 + ".1",
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 30_000,
    ]
    spans = detect_spans(spark, texts)
    assert list(map(len, spans)) == [0, 0, 1, 30_000]
    assert spans[3][-1] == (7 * 30_000 - 5, 7 * 30_000, "email", "a@b.c")


@pytest.fixture(scope="module")
def letters(spark):
    rows = [
        (n, f"the Quillfeather of Oakby {n} writes from q@example.com")
        for n in range(6)
    ]
    rows += [(n, "the copied Notice has no@example.com") for n in range(10, 20)]
    rows += [(20, "😀 the mayor of Oakby"), (21, f"q@example.com {'of ' * 50}Distant")]
    rows += [
        (n, f"the {generate_text(n, 5)} of it writes from example com")
        for n in range(100, 181)
    ]
    return make_documents(spark, rows)


def test_disclosure_is_pmi_divided_by_information_content(letters):
    terms = find_disclosing_terms(letters)
    oakby_disclosure = pytest.approx(math.log(6 / 7 / 0.07) / -math.log(0.07))
    assert sorted(map(tuple, terms.collect())) == [
        ("oakby", oakby_disclosure, "generalised"),
        ("q", 1.0, "removed"),
        ("quillfeather", 1.0, "removed"),
    ]


def test_redacts_terms_even_when_identifier_is_absent(letters):
    sanitised = sanitise(letters)
    texts = dict(sanitised.select("doc_id", "text").collect())
    assert texts[0] == "the [REMOVED] of O* 0 writes from [EMAIL]"
    assert texts[10] == "the copied Notice has [EMAIL]"
    assert texts[20] == "😀 the mayor of O*"
    assert row_multiset(sanitised.where("doc_id >= 100")) == row_multiset(
        letters.where("doc_id >= 100")
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sanitised))


def test_default_policy_generalises_name_that_usually_cooccurs_with_email(spark):
    texts = [f"Mostley {n} {'from@example.com' * (n < 30)}" for n in range(40)]
    texts += [f"Seldon {n} {'com@example.com' * (n < 10)}" for n in range(40)]
    texts += [f"{generate_text(n, 3)} from example com" for n in range(10_000)]
    terms = find_disclosing_terms(make_documents(spark, list(enumerate(texts))))
    assert dict(terms.select("term", "action").collect()) == {"mostley": "generalised"}


def make_documents_with_filler(spark, texts):
    filler_texts = [f"{generate_text(0, 60)} from example com {n}x" for n in range(60)]
    return make_documents(spark, list(enumerate([*texts, *filler_texts])))


def test_redacts_name_regardless_of_distance_from_email(spark):
    body = generate_text(0, 60)
    texts = [f"Farwick {n} {body} Nearholm from@example.com" for n in range(3)]
    texts += [f"Farwick Nearholm {body} from@example.com"]
    sanitised = dict(
        sanitise(make_documents_with_filler(spark, texts))
        .select("doc_id", "text")
        .collect()
    )
    assert sanitised[0] == f"[REMOVED] 0 {body} [REMOVED] [EMAIL]"
    assert sanitised[3] == f"[REMOVED] [REMOVED] {body} [EMAIL]"


def test_support_counts_shared_footer_per_text_and_duplicates_once(spark):
    texts = [f"{n} {generate_text(0, 60)} Footwell from@example.com" for n in range(3)]
    texts += [f"Copyhurst {n % 2} example@example.com" for n in range(8)]
    terms = find_disclosing_terms(make_documents_with_filler(spark, texts))
    assert list(map(tuple, terms.collect())) == [("footwell", 1.0, "removed")]


def test_finds_all_terms_in_long_email_lists(spark):
    names = [f"member{n}" for n in range(5000)]
    emails = " ".join(f"{name}@example.com" for name in names)
    terms = find_disclosing_terms(
        make_documents_with_filler(spark, [f"{n} {emails}" for n in range(3)])
    )
    assert row_multiset(terms, "term", "action") == Counter(
        (name, "removed") for name in names
    )


def reference_disclosures(texts, policy):
    texts_by_entity = defaultdict(list)
    texts_by_term = defaultdict(list)
    for text in texts:
        for entity in {value for *_, value in by_hand(text)}:
            texts_by_entity[entity].append(text)
        for term in set(re.findall(r"\w+", text.lower())):
            texts_by_term[term].append(text)
    max_disclosure = {}
    for entity_texts, (term, term_texts) in product(
        texts_by_entity.values(), texts_by_term.items()
    ):
        support = len(set(entity_texts) & set(term_texts))
        if support >= policy.min_support:
            n_without_entity = sum(text not in entity_texts for text in term_texts)
            information = math.log2((len(texts) + 1) / len(entity_texts))
            pmi = information + math.log2(support / (support + n_without_entity))
            if pmi >= policy.min_bits and pmi / information >= policy.generalise_at:
                max_disclosure[term] = max(
                    max_disclosure.get(term, 0), pmi / information
                )
    return max_disclosure


@pytest.mark.parametrize(
    "policy", [DisclosurePolicy(), DisclosurePolicy(generalise_at=0.5, min_support=2)]
)
def test_pruning_matches_brute_force_scoring(spark, policy):
    rng = random.Random(0)
    texts = [generate_text(n, 30) for n in range(300)]
    for person in range(40):
        doc_ids = rng.sample(range(300), rng.choice([1, 2, 3, 4, 8, 20, 60, 200]))
        for doc_id in doc_ids:
            texts[doc_id] += f" p{person}@example.com" + f" 10.0.0.{person}" * (
                person % 2
            )
        for doc_id in doc_ids[rng.randint(0, 1) :] + rng.sample(
            range(300), rng.randint(0, 5)
        ):
            texts[doc_id] = f"Name{person} {texts[doc_id]}"
    texts += rng.choices(texts, k=60)
    expected = reference_disclosures(texts, policy)
    assert min(expected.values()) < max(expected.values()) == 1
    terms = find_disclosing_terms(make_documents(spark, list(enumerate(texts))), policy)
    assert dict(terms.select("term", "disclosure").collect()) == pytest.approx(expected)


def test_fully_redacts_overlapping_spans_and_preserves_edge_case_rows(spark):
    overlapping = "\ufeff10.0.0.1@example.com\ufeff, +1 555 10.20.30.40 77, 1.2.3.4111111111111111x"
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (50, overlapping), (None, "to a@b.co")]
    )
    sanitised = sanitise(docs)
    assert sanitised.columns == docs.columns
    expected = [
        (50, "\ufeff[EMAIL]\ufeff, [PHONE], 1.2.3.[CARD]x"),
        (None, "to [EMAIL]"),
    ]
    assert row_multiset(sanitised, "doc_id", "text") == Counter(
        [*EDGE_CASE_ROWS, *expected]
    )


def test_empty_table(no_docs):
    assert sanitise(no_docs).count() == 0


def test_personal_data_report_matches_reference(spark, corpus_dir):
    texts = dict(
        read_corpus_table(spark, corpus_dir).select("doc_id", "text").collect()
    )
    rows = queries.personal_data(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = by_hand(texts[row.doc_id])
        serialised = ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in spans)
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in RULES] == [
            serialised.count(kind) for kind in RULES
        ]
        assert row.spans.startswith(serialised) and bool(row.spans) == bool(serialised)
