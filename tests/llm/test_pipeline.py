"""End-to-end pipeline tests on a synthetic corpus with known toxic and duplicate documents."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from motecast.llm import queries
from motecast.scratch import materialize_columns
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_words
from tests.llm.test_packing import assert_contiguous_offsets

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        **dict.fromkeys(
            ["text", "lang", "source", *CONFLICTING_COLUMN_NAMES], pa.string()
        ),
    }
)


def write_corpus(data_dir, rows, labels):
    documents = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    pq.write_table(documents, data_dir / "documents.parquet")
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = generate_words("plain", 300)
    texts = {doc_id: " ".join(rng.choices(vocabulary, k=60)) for doc_id in range(600)}
    toxic_ids = set(range(0, 600, 5))
    # "grobnik" is a made-up insult.
    texts |= {doc_id: f"grobnik {texts[doc_id]} grobnik" for doc_id in toxic_ids}
    texts |= {
        701: texts[1].upper(),
        702: texts[2] + " more",
        703: None,
        704: "",
        705: " ".join(vocabulary * 300),
    }
    rows = [
        (
            doc_id,
            text,
            rng.choice(["en", "fr", None]),
            rng.choice(["a", "a", "b", None]),
        )
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(
        tmp_path,
        [*rows, rows[3], (None, "no id")],
        {doc_id: int(doc_id in toxic_ids) for doc_id in range(500)},
    )

    docs = queries.read(spark, data_dir, "documents")
    remaining_ids = {*texts, None}
    removed_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == DOCUMENTS_SCHEMA.names
        docs = materialize_columns(stage(spark, docs, data_dir))
        output_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        removed_by_stage.append(remaining_ids - output_ids)
        remaining_ids = output_ids
    assert removed_by_stage[:3] == [toxic_ids, {1, 703, None}, {702}]
    assert (
        0.2
        < len(remaining_ids) / (len(remaining_ids) + len(removed_by_stage[3]))
        < 0.95
        and not removed_by_stage[4]
    )
    assert_contiguous_offsets(docs.collect(), queries.SEQUENCE_TOKENS)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}))
    assert packed.collect() == [] and "sequence_id" in packed.columns
