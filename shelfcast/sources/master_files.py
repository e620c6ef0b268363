"""Read master data (stores, products, customers, calendar) from CSV files with a header row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, regexp_replace, when

from shelfcast.functions.text import (
    DECIMAL_NUMBER,
    WHOLE_NUMBER,
    matches,
    null_if_empty,
)

# Column metadata key for the inferred kind: "integer", "float" or "text".
INFERRED_KIND = "inferred_kind"

# (kind, Spark type) pairs, ordered from narrowest to widest. Integers that overflow every exact
# numeric type stay strings, so card numbers never lose precision.
_WIDENING_TYPES = (
    ("integer", "bigint"),
    ("integer", "decimal(38,0)"),
    ("integer", "string"),
    ("float", "double"),
    ("text", "string"),
)


def read_master_file(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file, or a folder of them, taking column names from the header.

    Exports are often concatenated, so repeated header rows are dropped before type inference.
    They would cause Spark's built-in inference to treat every column as a string.

    If ``types`` is given, the listed columns are cast (invalid values become null) and the rest
    stay strings. Otherwise, all types are inferred in one extra pass. ``multiline`` allows line
    breaks in quoted values; disable it to let Spark split a very large file across tasks.
    """
    raw_df = spark.read.csv(str(path), header=True, escape='"', multiLine=multiline)
    first_column = raw_df.columns[0]
    df = raw_df.filter(~quoted_column(first_column).eqNullSafe(first_column)).select(
        *(null_if_empty(quoted_column(name)).alias(name) for name in raw_df.columns)
    )
    if types is None:
        return infer_types(df)
    return df.select(
        *(
            quoted_column(name).try_cast(types.get(name, "string")).alias(name)
            for name in df.columns
        )
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values."""
    type_indices = df.agg(
        *(F.max(_narrowest_type(quoted_column(name))) for name in df.columns)
    ).first()
    columns = []
    for name, type_index in zip(df.columns, type_indices):
        kind, spark_type = _WIDENING_TYPES[-1 if type_index is None else type_index]
        if (kind, spark_type) == ("integer", "string"):
            value = _normalise_integer_text(quoted_column(name))
        else:
            value = quoted_column(name).try_cast(spark_type)
        columns.append(value.alias(name, metadata={INFERRED_KIND: kind}))
    return df.select(*columns)


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters with backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _narrowest_type(text: Column) -> Column:
    """Return the index of the first ``_WIDENING_TYPES`` entry that fits, or null for null input."""
    is_integer = matches(text, WHOLE_NUMBER)
    return (
        when(is_integer & text.try_cast("bigint").isNotNull(), 0)
        .when(is_integer & text.try_cast("decimal(38,0)").isNotNull(), 1)
        .when(is_integer, 2)
        .when(matches(text, DECIMAL_NUMBER), 3)
        .when(text.isNotNull(), 4)
    )


def _normalise_integer_text(text: Column) -> Column:
    """Strip the plus sign and leading zeros so that equal integers compare equal as strings."""
    digits = regexp_replace(text, r"\A[+-]?0*(?=[0-9])", "")
    is_negative = text.startswith("-") & (digits != "0")
    return when(is_negative, concat(lit("-"), digits)).otherwise(digits)
