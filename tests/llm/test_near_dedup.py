"""Tests for sketch invariants and for near-duplicate detection against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from motecast.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from motecast.llm.sketching import (
    EMPTY_BIN,
    SimilaritySettings,
    band_keys,
    shingle_sets,
    compute_sketches,
)
from motecast.llm.words import Ragged
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    label_connected_components,
    with_clashing_columns,
    generate_words,
)


def extract_shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def expected_components(rows):
    shingles = {doc_id: extract_shingles(text) for doc_id, text in rows}
    edges = [
        (left, right)
        for left, right in itertools.combinations(shingles, 2)
        if (num_shared := len(shingles[left] & shingles[right]))
        and 100 * num_shared >= 75 * len(shingles[left] | shingles[right])
    ]
    components = label_connected_components(shingles, edges)
    return {
        doc_id: (
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    }


def make_overlapping_sets(num_pairs, num_shared, num_extra):
    """Return pairs of sets with ``num_shared`` common members; the first of each pair has ``num_extra`` more."""
    members = np.random.default_rng(0).integers(
        2**64, size=(num_pairs, num_shared + num_extra), dtype=np.uint64
    )
    return [
        Ragged.of_sizes(members[:, :size].ravel(), [size] * num_pairs)
        for size in (num_shared + num_extra, num_shared)
    ]


def apply_random_edits(words, num_edits, rng):
    edited = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), num_edits),
        generate_words(rng.random(), num_edits),
    ):
        edited[index] = word
    return edited


def test_shingle_set_sizes_match_reference():
    texts = [
        None,
        "",
        " \t",
        "one",
        "a b c d",
        "a b c d e",
        "a a a a a a a",
        "A b c d e a B c d e",
        "é É\xa0x y z w",
    ]
    for batch in (texts, texts[:1], texts[:3]):
        sizes = shingle_sets([text and text.encode() for text in batch], 5).sizes
        assert sizes.tolist() == [len(extract_shingles(text)) for text in batch]


def test_sketch_has_no_empty_bins_and_union_is_elementwise_minimum():
    members = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    singleton, rest, union = compute_sketches(
        Ragged.of_sizes(np.tile(members, 2), [1, 899, 900]), 128
    )
    assert (singleton != EMPTY_BIN).all()
    assert (np.minimum(singleton, rest) == union).all()


@pytest.mark.parametrize("own", [1, 10, 150])
def test_sketches_estimate_jaccard_and_lsh_bands_match_pairs_at_threshold(own):
    supersets, subsets = make_overlapping_sets(1500, 3 * own, own)
    estimates = (
        compute_sketches(supersets, 128) == compute_sketches(subsets, 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.std() <= 1.05 * (0.75 * 0.25 / 128) ** 0.5
    assert (
        (
            band_keys(supersets, SimilaritySettings())
            == band_keys(subsets, SimilaritySettings())
        )
        .any(axis=1)
        .all()
    )


def test_handles_edge_case_texts_threshold_ties_and_transitive_matches(spark):
    base_words = generate_words("base", 200)
    long_doc = generate_words("long", 100_000)
    texts = [None, "", " \n", "Hi there", "hi\tTHERE", "hi there you", "É", "é"]
    # These have 40, 30 and 22 shingles: the first pair is exactly at the threshold, the second just below.
    texts += [" ".join(base_words[:count]) for count in (44, 34, 26)]
    texts += [" ".join(base_words[start : start + 100]) for start in range(50, 100, 10)]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[5000:]),
        " ".join(long_doc[:60_000] + generate_words("tail", 40_000)),
    ]
    rows = list(zip(range(15, -15, -1), texts))
    assert collect_by_id(
        find_near_duplicates(create_documents_df(spark, rows))
    ) == expected_components(rows)


@pytest.mark.parametrize("tile_bytes", [40_000, 2 << 20])
def test_large_clusters_and_shared_passages_match_brute_force(
    spark, no_broadcast, tile_bytes
):
    rng = random.Random(0)
    base_words = generate_words("family", 150)
    passage = generate_words("passage", 90)
    texts = [apply_random_edits(base_words, rng.randrange(7), rng) for _ in range(200)]
    texts += [passage + generate_words(i // 2, 25) + [str(i)] for i in range(120)]
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    expected = expected_components(rows)
    assert 60 < sum(is_kept for _, _, is_kept in expected.values()) < 150
    assert (
        collect_by_id(
            find_near_duplicates(
                create_documents_df(spark, rows), tile_bytes=tile_bytes
            )
        )
        == expected
    )


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    text = " ".join(generate_words(0, 50))
    docs = with_clashing_columns(
        create_documents_df(
            spark, [(1, text), (1, text), (2, text + " more"), (None, text), (3, None)]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_by_id(deduplicated.select("doc_id", "group")) == {
        1: ("extra",),
        3: ("extra",),
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
