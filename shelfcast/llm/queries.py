"""Predefined reports, each applying one operator to a full table in a corpus directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfcast.llm import encoding, packing, sharding
from shelfcast.llm.corpus import read_corpus_table, raw_text, resolve_tokenizer_path
from shelfcast.llm.exact_dedup import find_exact_duplicates
from shelfcast.llm.identifiers import DETECTORS
from shelfcast.llm.jaccard import find_near_duplicates
from shelfcast.llm.labelled import TextClassifier, score_text
from shelfcast.llm.neighbours import find_nearest_neighbours
from shelfcast.llm.quality import train_quality
from shelfcast.llm.sanitising import find_personal_data
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.toxicity import train_toxicity
from shelfcast.sources.workspace import resolve_output_folder

COUNTING_VOCABULARY = "piece_bpe_32k.model"
TRAINING_VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 4096
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
SHARDS = 40
SCORE_THRESHOLD = 0.3


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return byte and token counts per document. Without ``cache_dir``, the cache starts empty."""
    docs = read_corpus_table(spark, data_dir)
    cache_path = resolve_output_folder(spark, cache_dir)
    counts = count_tokens(docs, resolve_tokenizer_path(COUNTING_VOCABULARY), cache_path)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cache_hit")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document identifier counts by kind, their span digest and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETECTORS
        ),
        sha2(format_spans(filter_spans(*DETECTORS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    return encoding.encode_and_decode(
        docs, resolve_tokenizer_path(TRAINING_VOCABULARY)
    ).select(
        "doc_id",
        encoding.count_token_ids(col("token_ids")).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, n_shards: int = SHARDS
) -> DataFrame:
    """Return each document's stored size, checksum, shard, slot and shard after adding one more."""
    text = raw_text()
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 16).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = sharding.get_shard_for_key(col("doc_id"), n_shards + 1)
    return sharding.assign_shards(records, n_shards).withColumn(
        "grown_shard", shard_after_resize
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    return _scores(spark, data_dir, train_quality, _in_fold(0, of=5))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    duplicates = find_exact_duplicates(
        read_corpus_table(spark, data_dir), keep="largest"
    )
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 25% of the labels from training."""
    return _scores(spark, data_dir, train_toxicity, is_toxicity_holdout())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and position in a packed sequence."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir))
    return packing.pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct shingle count and near-duplicate connected component."""
    components = find_near_duplicates(read_corpus_table(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id")


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a training sequence and checksum their token ids."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_VOCABULARY)
    pieces = packing.split_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def is_toxicity_holdout() -> Column:
    """Return a predicate for documents whose toxicity labels are held out for evaluation."""
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _scores(
    spark: SparkSession,
    data_dir: str,
    train_fn: Callable[[DataFrame, DataFrame], TextClassifier],
    is_holdout: Column,
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir)
    classifier = train_fn(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    scored = docs.select(
        "doc_id", is_holdout.alias("held_out"), score_text(classifier).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= SCORE_THRESHOLD).cast("int"))
