"""Tests for exact deduplication against a pure-Python reference implementation."""

import hashlib

import pytest

from motecast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import collect_by_id, create_documents_df, with_clashing_columns

LONG_TEXT = "Lorem ipsum " * 200_000
TEXTS = [
    "Same",
    "same",
    "SAME",
    "same ",
    "É",
    "é",
    "İ",
    "i̇",
    None,
    "",
    " ",
    LONG_TEXT + "a",
    LONG_TEXT + "A",
    LONG_TEXT + "b",
]
ROWS = [*enumerate(TEXTS, -2), *((doc_id, "hot copy") for doc_id in range(100, 400))]


def expected_groups(rows):
    normalised = {doc_id: (text or "").encode().lower() for doc_id, text in rows}
    ids_by_text = {
        text: [doc_id for doc_id in normalised if normalised[doc_id] == text]
        for text in normalised.values()
    }
    return {
        doc_id: (
            max(ids_by_text[text]),
            len(ids_by_text[text]),
            doc_id == max(ids_by_text[text]),
            hashlib.sha256(text).digest(),
        )
        for doc_id, text in normalised.items()
    }


@pytest.mark.parametrize("salts", [1, 5])
def test_keeps_largest_id_per_duplicate_group(spark, salts):
    assert collect_by_id(
        find_exact_duplicates(create_documents_df(spark, ROWS), salts=salts)
    ) == expected_groups(ROWS)


def test_hash_collisions_do_not_merge_distinct_texts(spark, no_broadcast):
    result = find_exact_duplicates(
        create_documents_df(spark, ROWS), digest=lambda text: bytes([len(text) % 2])
    ).drop("digest")
    assert collect_by_id(result) == {
        doc_id: row[:3] for doc_id, row in expected_groups(ROWS).items()
    }


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "z"), (3, "Z"), (None, "a")]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    assert collect_by_id(find_exact_duplicates(docs)) == expected_groups(
        [(1, "a"), (2, "z"), (3, "Z")]
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_by_id(deduplicated.select("doc_id", "text", "kept")) == {
        1: ("a", "extra"),
        3: ("Z", "extra"),
    }


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).collect() == []
