"""Queries that apply the operators, with production settings, to the corpus tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, struct, when

from motecast.llm import (
    embedding_dedup,
    exact_dedup,
    html_extraction,
    mixing,
    near_dedup,
    packing,
    url_filter,
    warc,
)
from motecast.llm.batches import set_default_arrow_batch_size
from motecast.llm.mixing import Mixture, TemperatureTarget
from motecast.llm.tokenization import tokenize_documents
from motecast.llm.toxicity import DEFAULT_THRESHOLD, ToxicityFilter
from motecast.llm.url_filter import ALLOW, BLOCK
from motecast.scratch import materialize_columns, scratch_location, create_local_table
from motecast.sources.tables import table_path

URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
# Upweight underrepresented groups: most strongly by source, then by language, then by topic.
MIXTURE = Mixture(
    {
        "source": TemperatureTarget(0.5),
        "lang": TemperatureTarget(0.7),
        "topic": TemperatureTarget(0.9),
    },
    token_share=0.5,
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096

URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table after configuring the session's Arrow batch size for long texts."""
    set_default_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the third of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def fit_toxicity_filter(spark: SparkSession, data_dir: str) -> ToxicityFilter:
    """Fit and calibrate the filter on the labels that are not held out."""
    return ToxicityFilter.fit(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "labels").where(~is_held_out()),
    )


def pack_documents(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences, replacing token ids with a CRC32 checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_documents(
        docs_df, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return packing.pack_sequences(
        pieces_df.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it with both the default and per-language thresholds."""
    return (
        fit_toxicity_filter(spark, data_dir)
        .judge(read(spark, data_dir, "documents"))
        .select(
            "doc_id",
            is_held_out().alias("held_out"),
            "score",
            (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
            col("threshold").alias("lang_threshold"),
            "rejected",
        )
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = html_extraction.extract_main_text(read(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching URL rule."""
    rules_df = create_local_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return url_filter.classify_urls(read(spark, data_dir, "pages"), rules_df)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with five-word shingle Jaccard similarity >= 0.75 and pick one to keep per cluster."""
    return near_dedup.find_near_duplicates(read(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability for the target mixture and whether it is selected."""
    return mixing.add_mixture_selection(
        mixing.profile_documents(read(spark, data_dir, "documents")), MIXTURE
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.9 and pick one to keep per cluster."""
    return embedding_dedup.find_embedding_duplicates(
        read(spark, data_dir, "embeddings")
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are case-insensitive exact duplicates and pick one to keep per group."""
    groups_df = exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))
    return groups_df.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and return their payload sizes, digests and revisit references."""
    location = scratch_location(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), location)
    captures_df = warc.assemble_captures(
        warc.read_records(spark, location, keep_payloads=False)
    )
    payload_cols = ["response.payload_bytes", "response.payload_digest"]
    response = struct("response.record_type", "response.refers_to", *payload_cols)
    page_id = warc.metadata_field("page-id").cast("long")
    pages_df = materialize_columns(
        captures_df.select(
            "capture_id", response.alias("response"), page_id.alias("page_id")
        )
    )
    return warc.resolve_revisits(pages_df, struct("page_id", *payload_cols)).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "response.record_type",
        when(col("response.record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(read(spark, data_dir, "documents"))
