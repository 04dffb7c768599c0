"""Exact deduplication using skew-safe, multi-stage aggregation.

A first pass hashes every text. Texts with a repeated digest are then deduplicated in three stages: within
each input partition, within salted digest groups, and across salts. Each stage compares full texts, so digest
collisions cannot cause false matches, and only canonical rows pass their text to the next stage. However
many duplicates a text has, a task sees at most one per partition in stage two and one per salt in stage three.
"""

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, xxhash64

from motecast.llm.batches import split_batches
from motecast.llm.keys import (
    select_id_and_content,
    deduplicate_by_id,
    filter_repeated_keys,
    anti_join_ids,
)
from motecast.operators.joins import Lookup
from motecast.scratch import materialize_columns

SALTS = 128

DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def sha256(text: bytes) -> bytes:
    """Return the SHA-256 digest of a text."""
    return hashlib.sha256(text).digest()


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = SALTS,
    digest: Callable[[bytes], bytes] = sha256,
) -> DataFrame:
    """Return each document's id, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` of its text.

    Texts are compared after ASCII lowercasing, with null treated as empty. The largest id in each duplicate
    group is kept. Rows with a null id are dropped, and duplicate ids resolve to the row with the greatest
    text. Other columns are ignored, and empty input returns no rows.
    """

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [digest(text.as_py().lower()) for text in batch["text"]]
            yield pa.record_batch(
                {"id": batch["id"], "digest": pa.array(digests, pa.binary())}
            )

    texts = select_id_and_content(docs, id_col, text_col).select(
        "id", coalesce("content", lit("")).cast("binary").alias("text")
    )
    digests = materialize_columns(
        texts.mapInArrow(hash_texts, "id long, digest binary")
    )
    candidates = Lookup(
        filter_repeated_keys(
            digests.select("id", xxhash64("digest").alias("key")), "key"
        ).select("id", "key")
    )

    local_stage = _find_partition_duplicates(
        texts.join(candidates.hinted, "id").withColumn("copies", lit(1).cast("long"))
    )
    salted_stage = _find_partition_duplicates(
        _filter_canonical_rows(local_stage).repartition(
            "key", pmod(xxhash64("id"), lit(salts))
        )
    )
    final_stage = _find_partition_duplicates(
        _filter_canonical_rows(salted_stage).repartition("key")
    )

    # Propagate results back one stage at a time, so no join key has more rows than a single task merged.
    assignments = _filter_canonical_rows(final_stage).select(
        "id", col("id").alias("keep_id"), col("copies").alias("group_size")
    )
    for stage in (final_stage, salted_stage, local_stage):
        assignments = (
            stage.select("id", "winner")
            .join(assignments.withColumnRenamed("id", "winner"), "winner")
            .drop("winner")
        )
    keep_id = coalesce("keep_id", "id")
    return digests.join(assignments, "id", "left").select(
        col("id").alias(id_col),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all their columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    dropped_ids = (
        find_exact_duplicates(docs, id_col, text_col)
        .where("NOT kept")
        .select(col(id_col).alias("id"))
    )
    return anti_join_ids(docs, id_col, Lookup(dropped_ids))


def _find_partition_duplicates(candidates: DataFrame) -> DataFrame:
    """Set each row's ``winner`` to the canonical id for its text within its partition."""
    sorted_candidates = candidates.select(
        "key", "id", "copies", "text"
    ).sortWithinPartitions("key", desc("id"))
    return materialize_columns(
        sorted_candidates.mapInArrow(
            _combine_sorted_duplicates,
            "key long, id long, copies long, text binary, winner long",
        )
    )


def _filter_canonical_rows(df: DataFrame) -> DataFrame:
    return df.where("id = winner")


def _combine_sorted_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates in a stream sorted by key, buffering only the distinct texts of the current key."""
    int64 = pa.int64()
    schema = pa.schema(
        {
            "key": int64,
            "id": int64,
            "copies": int64,
            "text": pa.binary(),
            "winner": int64,
        }
    )
    current_key, canonical_by_text = None, {}
    for batch in split_batches(batches, "text"):
        output_rows = []
        for row in batch.to_pylist():
            if row["key"] != current_key:
                output_rows += canonical_by_text.values()
                current_key, canonical_by_text = row["key"], {}
            text = row["text"].lower()
            if canonical := canonical_by_text.get(text):
                canonical["copies"] += row["copies"]
                output_rows.append({"id": row["id"], "winner": canonical["id"]})
            else:
                canonical_by_text[text] = {**row, "winner": row["id"]}
        yield pa.RecordBatch.from_pylist(output_rows, schema)
    yield pa.RecordBatch.from_pylist(list(canonical_by_text.values()), schema)
