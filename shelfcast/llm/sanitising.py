"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

The protected entities are the identifiers in the corpus. Masking an identifier is not enough if a
strongly correlated term, such as its owner's name, remains in the text. A term's *disclosure* is
the fraction of an entity's information content that it reveals::

    PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

It is 0 for an independent term and 1 for a term that occurs only with the entity. All counts are
computed over the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    col,
    collect_set,
    concat,
    conv,
    count,
    explode,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
    repeat,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from shelfcast.llm import spans
from shelfcast.llm.corpus import (
    content_digest,
    document_id,
    valid_utf8_text,
    make_temp_column_name,
)
from shelfcast.llm.identifiers import entity_of, find_identifier_spans
from shelfcast.llm.joins import salted_join, filter_by_bitmap
from shelfcast.llm.scratch import SaveFn, scratch_tables
from shelfcast.sources.workspace import materialize

GENERALISED, REMOVED = "generalised", "removed"

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for generalising or removing a term (a lowercased run of letters and digits).

    A term co-occurs with an entity if a document contains both, at any distance. They must co-occur
    in at least ``min_support`` distinct texts, so duplicates add no support, and have a PMI of at
    least ``min_bits``. The term is truncated to its initial if its disclosure reaches
    ``generalise_at``, and removed if it reaches ``remove_at``.

    In a corpus of 10,000 or more documents, the defaults generalise a name that co-occurs with its
    address in 20 of its 30 documents. Lower thresholds catch weaker associations, but also flag
    more rare words in harmless texts.
    """

    generalise_at: float = 0.93
    remove_at: float = 1.0
    min_support: int = 3
    min_bits: float = 1.0

    @property
    def lowest_threshold(self) -> float:
        return min(self.generalise_at, self.remove_at)


def find_disclosing_terms(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Return each ``term`` that meets a threshold, its maximum ``disclosure`` and its ``action``."""
    texts = docs.select(valid_utf8_text(text_column).alias("text"))
    texts = texts.withColumn("digest", content_digest(col("text")))
    with scratch_tables(docs.sparkSession) as save:
        mentions = texts.select("digest", _explode_entities(col("text")))
        mentions = save(
            mentions.groupBy("entity", "digest").agg(count("*").alias("copies"))
        )
        entities = _find_entities_at_risk(mentions, docs.count(), policy)
        mentions = save(salted_join(mentions, entities, "entity", spread_by="digest"))
        co_occurrences = _count_co_occurrences(
            texts, mentions, policy.min_support, save
        )

        n_without_entity = col("count") - col("together")
        information = col("information")
        pmi = information + log2(col("support") / (col("support") + n_without_entity))
        disclosure = col("disclosure")
        action = when(disclosure >= policy.remove_at, REMOVED).otherwise(GENERALISED)
        return materialize(
            co_occurrences.filter(pmi >= policy.min_bits)
            .groupBy("term")
            .agg(F.max(pmi / information).alias("disclosure"))
            .filter(disclosure >= policy.lowest_threshold)
            .withColumn("action", action)
        )


def find_personal_data(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including rows with null or duplicate ids.

    Identifier spans come first, ordered by kind and start. Disclosing terms outside those spans
    follow, with their action as the kind. Terms are flagged even in documents that lack the entity,
    because that is where they leak information about it.
    """
    texts = docs.select(document_id(), col(text_column).alias("text"))
    annotated, spans_column = _with_spans(texts, policy, "text")
    return annotated.select("doc_id", col(spans_column).alias("spans"))


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Redact the spans reported by ``find_personal_data``, preserving all rows and columns.

    Identifiers are replaced by their kind (e.g. ``[EMAIL]``), generalised terms by their initial
    plus ``*``, and removed terms by ``[REMOVED]``. Nulls and texts without spans are unchanged.
    """

    def build_replacement(span: Column, _: Column) -> Column:
        placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
        initial = concat(span["value"].substr(1, 1), lit("*"))
        return when(span["kind"] == GENERALISED, initial).otherwise(placeholder)

    annotated, spans_column = _with_spans(docs, policy, text_column)
    redacted = spans.replace(
        valid_utf8_text(text_column), col(spans_column), build_replacement
    )
    text = when(size(spans_column) > 0, redacted).otherwise(col(text_column))
    return annotated.withColumn(text_column, text).drop(spans_column)


def _explode_terms(text: Column) -> Column:
    words = regexp_extract_all(lower(text), lit(f"{_TERM_CHAR_PATTERN}+"), 0)
    return explode(array_distinct(words)).alias("term")


def _explode_entities(text: Column) -> Column:
    entities = transform(find_identifier_spans(text), entity_of)
    return explode(array_distinct(entities)).alias("entity")


def _find_entities_at_risk(
    mentions: DataFrame, n_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return each ``entity`` a term could disclose, with its ``information`` and ``ceiling``.

    A term whose document frequency exceeds ``ceiling`` cannot meet the thresholds, even if it
    appears in every text containing the entity. Entities found in exactly the same texts give every
    term the same score, so only one representative is kept. This avoids a join explosion between a
    recurring address list and its own terms.
    """
    hex_digest = F.hex("digest")
    digest_parts = [
        conv(hex_digest.substr(pos, 15), 16, 10).cast("long") for pos in (1, 16, 31, 46)
    ]
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("holders"),
        count("*").alias("texts"),
        array(*map(bit_xor, digest_parts)).alias("joint_digest"),
    )
    information = log2((n_docs + 1) / col("holders"))
    min_pmi = greatest(information * policy.lowest_threshold, lit(policy.min_bits))
    max_without_entity = col("texts") * (F.pow(2.0, information - min_pmi) - 1)
    # Add one so that rounding cannot exclude a term that is exactly at a threshold.
    max_doc_freq = col("holders") + max_without_entity + 1
    return (
        entity_stats.filter(
            (col("texts") >= policy.min_support) & (information >= policy.min_bits)
        )
        .groupBy("joint_digest", "holders", "texts")
        .agg(F.min("entity").alias("entity"))
        .select(
            "entity", information.alias("information"), max_doc_freq.alias("ceiling")
        )
    )


def _count_co_occurrences(
    texts: DataFrame, mentions: DataFrame, min_support: int, save: SaveFn
) -> DataFrame:
    """Return entity-term pairs that co-occur in at least ``min_support`` distinct texts.

    Terms above the entity's ``ceiling`` are excluded. ``count`` is the term's document frequency,
    ``together`` counts documents containing both, and ``support`` counts their distinct texts.
    """
    max_doc_freq = mentions.agg(F.max("ceiling")).first()[0] or 0
    term_counts = texts.select(_explode_terms(col("text"))).groupBy("term").count()
    term_counts = save(
        term_counts.filter(col("count").between(min_support, max_doc_freq))
    )

    ceilings = mentions.groupBy("digest").agg(F.max("ceiling").alias("ceiling"))
    candidates = filter_by_bitmap(texts, col("digest"), mentions.select("digest"))
    distinct_texts = candidates.dropDuplicates(["digest"]).join(ceilings, "digest")
    postings = distinct_texts.select("digest", "ceiling", _explode_terms(col("text")))
    postings = save(filter_by_bitmap(postings, col("term"), term_counts.select("term")))

    within_ceiling = col("count") <= col("ceiling")
    postings_with_counts = salted_join(
        postings, term_counts, "term", spread_by="digest"
    ).filter(within_ceiling)
    return (
        postings_with_counts.drop("ceiling")
        .join(mentions, "digest")
        .filter(within_ceiling)
        .groupBy("entity", "information", "term", "count")
        .agg(F.sum("copies").alias("together"), count("*").alias("support"))
        .filter(col("support") >= min_support)
    )


def _with_spans(
    docs: DataFrame, policy: DisclosurePolicy, text_column: str
) -> tuple[DataFrame, str]:
    """Add a column of all spans to redact, and return the DataFrame and the new column's name."""
    terms = find_disclosing_terms(docs, policy, text_column)
    text = valid_utf8_text(text_column)
    key_column, terms_column, spans_column = (
        make_temp_column_name(docs, base_name)
        for base_name in ("key", "terms", "spans")
    )
    # Hash collisions are harmless: colliding rows share a term list and just search for more terms.
    keyed_docs = docs.withColumn(key_column, xxhash64("doc_id", text_column))
    postings = filter_by_bitmap(
        keyed_docs.select(key_column, _explode_terms(text)),
        col("term"),
        terms.select("term"),
    )
    terms_by_action = [
        collect_set(when(col("action") == action, col("term"))).alias(action)
        for action in (GENERALISED, REMOVED)
    ]
    matched_terms = postings.join(terms, "term")
    terms_by_doc = materialize(
        matched_terms.groupBy(key_column).agg(
            struct(*terms_by_action).alias(terms_column)
        )
    )

    def find_term_spans(masked_text: Column, action: str) -> Column:
        alternation = array_join(col(terms_column)[action], "|")
        pattern = concat(
            lit(f"(?<!{_TERM_CHAR_PATTERN})(?iu:"),
            alternation,
            lit(f")(?!{_TERM_CHAR_PATTERN})"),
        )
        return when(
            alternation != "", spans.find_match_spans(masked_text, pattern, action)
        ).otherwise(spans.empty_spans())

    def append_term_spans(identifier_spans: Column) -> Column:
        masked_text = spans.replace(
            text, identifier_spans, lambda _, width: repeat(lit(" "), width)
        )
        term_spans = spans.let(
            masked_text,
            lambda masked: concat(
                find_term_spans(masked, GENERALISED), find_term_spans(masked, REMOVED)
            ),
        )
        return when(col(terms_column).isNull(), identifier_spans).otherwise(
            concat(identifier_spans, term_spans)
        )

    joined = keyed_docs.join(terms_by_doc, key_column, "left")
    annotated = joined.withColumn(
        spans_column, spans.let(find_identifier_spans(text), append_term_spans)
    )
    return annotated.drop(key_column, terms_column), spans_column
