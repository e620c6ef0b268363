"""Read the headerless transaction CSV files delivered by stores.

Files are read as text and split into fields with SQL expressions, so batch ingest, streaming ingest
and validation all parse lines the same way. This also tolerates malformed lines with any number of
fields, which would exceed the column limit of Spark's CSV reader and fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from shelfcast.functions.text import (
    MISSING_TEXT,
    csv_fields,
    decimal_number,
    is_blank,
    null_if_missing,
)
from shelfcast.sources.tables import TRANSACTION_FIELDS
from shelfcast.sources.workspace import materialize

FILE_PATTERN = "transactions_*.csv"


def with_fields(lines: DataFrame, text_column: str) -> DataFrame:
    """Split each line into a ``fields`` array column.

    The split is wrapped in ``explode`` because Spark never inlines generators. A plain column
    expression would be copied into every filter on a field and re-evaluated for each reference.
    """
    return lines.withColumn("fields", explode(array(csv_fields(col(text_column)))))


def field_text(fields: Column, name: str) -> Column:
    """Return the raw text of the named field, or null if the line has too few fields."""
    return get(fields, list(TRANSACTION_FIELDS).index(name))


def typed_fields(fields: Column, missing_text: str = MISSING_TEXT) -> list[Column]:
    """Parse fields by position into the six transaction columns, ignoring any extra fields."""
    columns = []
    for name, dtype in TRANSACTION_FIELDS.items():
        text = null_if_missing(field_text(fields, name), missing_text)
        columns.append(
            (decimal_number(text) if dtype == "double" else text).alias(name)
        )
    return columns


def file_name() -> Column:
    """Return each row's source file name, decoding Spark's percent-encoding."""
    name = col("_metadata.file_name")
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)


def file_filter_options(pattern: str, recursive: bool) -> dict[str, str | bool]:
    """Return reader options that filter files by name while listing the folder only once."""
    return {"pathGlobFilter": pattern, "recursiveFileLookup": recursive}


def parse_transaction_text(
    text_df: DataFrame, missing_text: str = MISSING_TEXT
) -> DataFrame:
    """Parse non-blank lines of a batch or streaming scan into typed rows with ``shard_name``."""
    lines = text_df.filter(~is_blank(col("value"))).withColumn(
        "shard_name", file_name()
    )
    typed_columns = typed_fields(col("fields"), missing_text)
    return with_fields(lines, "value").select("shard_name", *typed_columns)


def read_transaction_files(
    spark: SparkSession,
    folder: str,
    pattern: str = FILE_PATTERN,
    *,
    recursive: bool = False,
    missing_text: str = MISSING_TEXT,
) -> DataFrame:
    """Read all files in a folder that match ``pattern``. Identical lines count as separate sales.

    Pass ``missing_text=""`` to keep the string ``nan`` as a value. That makes "sold without a
    promotion" a separate category, which causes target leakage in a model.
    """
    text_df = spark.read.options(**file_filter_options(pattern, recursive)).text(
        str(folder)
    )
    return parse_transaction_text(text_df, missing_text)


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder as (shard_name, line_no, line_text) rows for validation.

    Large files are split into blocks across tasks, so lines are numbered within each block and
    then offset by the line counts of the preceding blocks.
    """
    block_keys = ["shard_name", "block_start"]
    lines = materialize(
        spark.read.text(str(folder)).select(
            file_name().alias("shard_name"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line_text"),
        )
    )
    blocks = lines.groupBy(*block_keys).agg(
        count("*").alias("length"), F.max("place").alias("last")
    )
    last_line_no = F.sum("length").over(
        Window.partitionBy("shard_name").orderBy("block_start")
    )
    offsets = blocks.select(*block_keys, (last_line_no - col("last")).alias("shift"))
    return lines.join(offsets, block_keys).select(
        "shard_name", (col("place") + col("shift")).alias("line_no"), "line_text"
    )
