"""Corpus table readers and column expressions shared by all operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, sha2, unhex

from shelfcast.sources.files import join_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path on the submitting host, in ``directory`` or ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def raw_text(column: str = "text") -> Column:
    """Return the text with its bytes unchanged, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return ``raw_text`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(raw_text(column))


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def select_id_and_text(docs: DataFrame, text_column: str = "text") -> DataFrame:
    return docs.select(document_id(), valid_utf8_text(text_column).alias("text"))


def content_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the text as 32 bytes."""
    return unhex(sha2(text, 256))


def make_temp_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name
