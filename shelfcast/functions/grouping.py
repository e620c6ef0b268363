"""Expressions for grouping and joining on nullable keys."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when


def explode_levels(
    levels: Mapping[str, str | None], level_column: str, member_column: str
) -> Column:
    """Explode each input row into one (level, member) row per entry in ``levels``.

    ``levels`` maps each level name to the column that holds its members, or to ``None`` for a
    grand total. Grouping by the two output columns aggregates every level in a single pass.
    """
    level_structs = (
        struct(
            lit(level).alias(level_column),
            (col(source) if source else lit(None)).cast("string").alias(member_column),
        )
        for level, source in levels.items()
    )
    return inline(array(*level_structs))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the join key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = (
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*right_keys.values())
