"""Pipeline that turns raw documents into packed training sequences using ``shelfcast.llm``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages
except the last preserve the input columns, whatever their names, and pass through nulls in any
column. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shelfcast.llm import queries
from shelfcast.llm.corpus import read_corpus_table, make_temp_column_name
from shelfcast.llm.exact_dedup import drop_copies
from shelfcast.llm.jaccard import drop_near_duplicates
from shelfcast.llm.labelled import score_text
from shelfcast.llm.packing import pack_pieces
from shelfcast.llm.sanitising import sanitise
from shelfcast.llm.scratch import scratch_tables
from shelfcast.llm.toxicity import train_toxicity
from shelfcast.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a toxicity classifier trained on the labelled corpus in ``sf_dir``."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~queries.is_toxicity_holdout()
    )
    classifier = train_toxicity(read_corpus_table(spark, sf_dir), labels)
    return docs.filter(score_text(classifier) < queries.SCORE_THRESHOLD)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Fully identical rows are also deduplicated."""
    return drop_copies(docs, keep="largest")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words never match."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars`` where the text length changed. No rows are dropped."""
    length_col = make_temp_column_name(docs, "length_before")
    masked_df = sanitise(docs.withColumn(length_col, length("text")))
    if "n_chars" in docs.columns:
        new_length = when(length("text") != col(length_col), length("text"))
        masked_df = masked_df.withColumn(
            "n_chars", new_length.otherwise(col("n_chars"))
        )
    return masked_df.drop(length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into training sequences and return their positions and token ids."""
    packed_df = pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as save:
        for _, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
