"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Results are checkpointed as Parquet in the
cluster's shared directory, so losing an executor requires recomputing at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from motecast.llm import exact_dedup, mixing, near_dedup, queries
from motecast.scratch import materialize_columns


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, fitted on the labels in ``sf_dir``."""
    return queries.fit_toxicity_filter(spark, sf_dir).keep_clean(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on case-insensitive text, keeping the largest id; null text is treated as empty.

    Ids are unique after this stage: rows with a null id are dropped, and only one row per id is kept.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Documents with no words are always kept."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the target mixture of sources, languages and topics; a null source or language is its own group."""
    return mixing.sample_mixture(docs, queries.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence; null or empty text becomes a single end token."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Extra columns pass through; empty input yields no rows."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir))
    return docs
