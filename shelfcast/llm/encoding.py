"""Encode a corpus into token ids and decode it again, without a shuffle.

``token_ids`` is a binary column of little-endian unsigned 32-bit integers. Each input row produces
one output row, even if its id is null or duplicated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, shiftright

from shelfcast.llm.batches import split_batches_by_size
from shelfcast.llm.bpe import BytePairCodec
from shelfcast.llm.corpus import document_id, select_id_and_text

# Larger batches gain more from word deduplication, but need about 25 times their size in memory.
BATCH_BYTES = 6 * 1024 * 1024


def encode(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Tokenize documents into ``doc_id`` and ``token_ids``. Null or empty text yields no tokens."""
    codec = BytePairCodec(tokenizer_path)
    return select_id_and_text(docs, text_column).mapInArrow(
        lambda batches: encode_batches(codec, batches), "doc_id long, token_ids binary"
    )


def decode(
    encoded: DataFrame, tokenizer_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids, returning ``doc_id`` and ``text``.

    Null token ids decode to an empty string, and invalid UTF-8 is replaced by U+FFFD.
    """
    codec = BytePairCodec(tokenizer_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, BATCH_BYTES, "ids"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids = coalesce(col(ids_column), lit(b"")).alias("ids")
    return encoded.select(document_id(), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` text that a model will see."""
    codec = BytePairCodec(tokenizer_path)

    def round_trip_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in encode_batches(codec, batches):
            yield batch.append_column("decoded", codec.decode(batch["token_ids"]))

    schema = "doc_id long, token_ids binary, decoded string"
    return select_id_and_text(docs, text_column).mapInArrow(round_trip_batches, schema)


def count_token_ids(token_ids: Column) -> Column:
    return shiftright(length(token_ids), 2).cast("long")


def encode_batches(
    codec: BytePairCodec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, BATCH_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": codec.encode(batch["text"])}
        )
