"""Token counting, cached by content digest to avoid encoding the same text twice."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from shelfcast.llm.corpus import content_digest, select_id_and_text
from shelfcast.llm.joins import salted_join, filter_by_bitmap
from shelfcast.llm.scratch import scratch_tables
from shelfcast.sources.files import exists, join_path
from shelfcast.sources.small_tables import create_small_table
from shelfcast.sources.workspace import materialize

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

_CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenCounter:
    """Count tokens using a tokenizer file, without adding BOS, EOS or padding tokens."""

    def __init__(self, path: str) -> None:
        if Path(path).suffix not in LIBRARIES:
            raise ValueError(f"{path} does not end in one of {', '.join(LIBRARIES)}")
        self._library = LIBRARIES[Path(path).suffix]
        self._content = Path(path).read_bytes()
        library_version = f"{self._library} {version(self._library)}\n".encode()
        self.version_digest = hashlib.sha256(
            library_version + self._content
        ).hexdigest()

    def count_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        count_fn = self._load()
        for batch in batches:
            counts = pa.array(
                [count_fn(text.as_py()) for text in batch["text"]], pa.int64()
            )
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    def _load(self) -> Callable[[str], int]:
        if self._library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self._content)
            return lambda text: len(processor.encode(text))
        tokenizer = tokenizers.Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_dir: str, text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cache_hit`` for every row.

    The cache is keyed by the content digest and a digest of the tokenizer file and library version.
    Normalisation never changes a count: nulls become empty strings and invalid UTF-8 is repaired.
    Each distinct uncached text is encoded once and its count is appended to the cache. Entries are
    immutable, so jobs can share ``cache_dir`` and retries are safe.

    Rows with null or duplicate ids are counted like any other row.
    """
    spark = docs.sparkSession
    counter = TokenCounter(tokenizer_path)
    cache_path = join_path(cache_dir, counter.version_digest)
    texts = select_id_and_text(docs, text_column).withColumns(
        {"digest": content_digest(col("text")), "holder": xxhash64("doc_id")}
    )
    n_bytes = octet_length("text").cast("long")
    doc_keys = materialize(texts.withColumn("n_bytes", n_bytes).drop("text"))

    with scratch_tables(spark) as save:
        distinct_digests = doc_keys.groupBy("digest").agg(
            F.min("holder").alias("holder")
        )
        lookup_results = save(
            distinct_digests.join(
                _read_cached_counts(spark, cache_path), "digest", "left"
            )
        )
        cache_misses = lookup_results.filter(col("n_tokens").isNull())
        counts = lookup_results.dropna().select(
            "digest", "n_tokens", lit(True).alias("cache_hit")
        )
        if not cache_misses.isEmpty():
            new_counts = save(
                _fetch_uncached_texts(cache_misses, texts).mapInArrow(
                    counter.count_batches, _CACHE_SCHEMA
                )
            )
            # Write each append to its own subdirectory so that jobs never share a staging area.
            new_counts.write.parquet(join_path(cache_path, uuid.uuid4().hex))
            counts = counts.unionByName(new_counts.withColumn("cache_hit", lit(False)))
        counts = materialize(counts)

    doc_counts = salted_join(doc_keys, counts, "digest", spread_by="doc_id")
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "cache_hit")


def _read_cached_counts(spark: SparkSession, cache_path: str) -> DataFrame:
    if not exists(spark, cache_path):
        return create_small_table(spark, [], _CACHE_SCHEMA)
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(
        cache_path, recursiveFileLookup=True
    )
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _fetch_uncached_texts(cache_misses: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text per cache miss, read from a single document to avoid skew from duplicates."""
    candidates = filter_by_bitmap(texts, col("holder"), cache_misses.select("holder"))
    join_keys = ["digest", "holder"]
    return (
        candidates.join(cache_misses, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("digest", "text")
    )
