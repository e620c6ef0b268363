"""Validation and profiling of delivered files."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from shelfcast.functions.text import (
    decimal_number,
    is_blank,
    matches_wildcard,
    null_if_missing,
)
from shelfcast.sources.files import join_path
from shelfcast.sources.master_files import (
    INFERRED_KIND,
    quoted_column,
    read_master_file,
)
from shelfcast.sources.stages import save_table
from shelfcast.sources.tables import TRANSACTION_FIELDS
from shelfcast.sources.transaction_files import (
    FILE_PATTERN,
    field_text,
    typed_fields,
    with_fields,
)

VALID = "valid"


@dataclass(frozen=True)
class ValidatedDelivery:
    """A delivery's saved validation output: typed valid records and raw quarantined lines."""

    valid: DataFrame
    quarantine: DataFrame

    def summary(self) -> DataFrame:
        """Return the line count and first line number per file and validation result."""
        results = self.quarantine.select("shard_name", "line_no", "verdict").union(
            self.valid.select("shard_name", "line_no", lit(VALID))
        )
        return results.groupBy("shard_name", "verdict").agg(
            count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
        )


def validate_lines(lines: DataFrame, pattern: str = FILE_PATTERN) -> DataFrame:
    """Add ``fields`` and ``verdict`` (first failed check, if any) to (shard_name, line_text) rows."""
    fields = col("fields")
    values = {
        name: null_if_missing(field_text(fields, name)) for name in TRANSACTION_FIELDS
    }
    has_null_key = (
        values["week_index"].isNull()
        | values["sku"].isNull()
        | values["store_id"].isNull()
    )
    status = (
        when(~matches_wildcard(col("shard_name"), pattern), "wrong_name")
        .when(is_blank(col("line_text")), "blank")
        .when(values["customer_id"] == "customer_id", "header")
        .when(size(fields) != len(TRANSACTION_FIELDS), "field_count")
        .when(has_null_key, "missing_key")
        .when(
            values["discount"].isNull()
            | decimal_number(values["discount"]).between(0, 1),
            VALID,
        )
        .otherwise("bad_discount")
    )
    return with_fields(lines, "line_text").withColumn("verdict", status)


def validate_delivery(
    lines: DataFrame, folder: str, pattern: str = FILE_PATTERN
) -> ValidatedDelivery:
    """Validate (shard_name, line_no, line_text) rows and write to ``valid`` or ``quarantine``."""
    validated = validate_lines(lines, pattern)
    is_valid = col("verdict") == VALID
    valid_df = validated.filter(is_valid).select(
        "shard_name", "line_no", *typed_fields(col("fields"))
    )
    invalid_df = validated.filter(~is_valid).select(
        "shard_name", "line_no", "line_text", "verdict"
    )
    return ValidatedDelivery(
        save_table(valid_df, join_path(folder, "valid")),
        save_table(invalid_df, join_path(folder, "quarantine")),
    )


def profile_master_files(
    spark: SparkSession, paths: Mapping[str, str], splittable: Collection[str] = ()
) -> DataFrame:
    """Read each named CSV file with schema inference and profile its columns.

    List files with no multiline values in ``splittable`` to split each across multiple read tasks.
    """
    profiles = (
        _profile_columns(
            read_master_file(spark, path, multiline=name not in splittable), name
        )
        for name, path in paths.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    profiles = (
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(field.metadata[INFERRED_KIND]).alias("inferred_kind"),
            count("*").alias("row_count"),
            count_if(quoted_column(field.name).isNull()).alias("null_count"),
            count_distinct(quoted_column(field.name)).alias("distinct_count"),
        )
        for field in df.schema
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
