"""Small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.sources.small_tables import create_small_table

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "digest key salt row run size count rank level spans terms score label tie first draw block "
    "sieve_row prefix length piece record position"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tas",
        "vu",
        "é",
        "sch",
        "or",
        "ñu",
        "bel",
        "din",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "One"),
    (5, "one"),
    (6, generate_text(6, 40)),
    (6, generate_text(6, 40)),
    (6, generate_text(7, 40)),
    (None, generate_text(6, 40)),
    (None, None),
    (-(2**63), "Zoë paid 5€ 😀 for 漢字 and\x00more"),
    (2**63 - 1, generate_text(6, 40)),
    (9, generate_text(9, 60_000)),
]


def make_documents(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding a null column and columns to test name collisions."""
    df = create_small_table(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    extra_columns = {name: lit(name) for name in COLLIDING_COLUMNS}
    return df.withColumns({"lang": lit(None).cast("string"), **extra_columns})


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
