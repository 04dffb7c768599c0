"""Tests for tokenization against the reference tokenizer and for sequence packing constraints and bounds."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from motecast.llm.bin_evolution import UNPLACED, GeneticBinPacker
from motecast.llm.packing import EvolutionSettings, assemble_sequences, pack_sequences
from motecast.llm.queries import TOKENIZER_FILE
from motecast.llm.tokenization import Encoder, tokenize_documents
from motecast.scratch import create_local_table
from tests.llm.corpus import create_documents_df, with_clashing_columns, generate_words

PIECES_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_path(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def generate_exact_fit_triplets(num_bins, capacity=1000):
    """Return item sizes that exactly fill ``num_bins`` bins with three items each, a hard case for best fit."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (capacity - first) // 2)
    return np.concatenate([first, second, capacity - first - second])


def assert_contiguous_offsets(rows, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = tokenizer_path(request.param).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, max_cached_words=20), Tokenizer.from_str(
        tokenizer_json
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*" \n\x0b\x7f\x1c\xa0́Σİ's1.", "<|endoftext|>"])
            | st.text(max_size=3)
        )
    )
)
def test_word_cache_does_not_change_token_ids(encoders, fragments):
    encoder, tokenizer = encoders
    texts = ["".join(parts) for parts in fragments]
    encoded = [
        row.tolist() for row in encoder.encode(pa.array(texts, pa.string())).rows()
    ]
    assert encoded == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_crossover_and_mutation_produce_valid_packings(sizes, seed):
    packer = GeneticBinPacker(np.array(sizes), 20, np.random.default_rng(seed))
    parents = [
        packer.best_fit(np.full(len(sizes), UNPLACED), noise=1.0) for _ in range(2)
    ]
    for child in (packer.crossover(*parents), packer.mutate(parents[0])):
        loads = np.bincount(child, sizes)
        assert (
            0 < loads.min() and loads.max() <= 20 and len(loads) >= packer.fewest_bins
        )


def test_island_model_beats_best_fit_decreasing_and_is_deterministic(spark):
    sizes = generate_exact_fit_triplets(40)
    greedy_bin_count = (
        GeneticBinPacker(sizes, 1000, np.random.default_rng(0))
        .best_fit(np.full(len(sizes), UNPLACED))
        .max()
        + 1
    )
    pieces = create_local_table(
        spark, [(doc_id, 0, size) for doc_id, size in enumerate(sizes)], PIECES_SCHEMA
    )
    rows = pack_sequences(pieces, 1000).collect()
    assert (
        len(rows) == len(sizes)
        and 40 <= assert_contiguous_offsets(rows, 1000) <= 43 < greedy_bin_count
    )
    assert sorted(pack_sequences(pieces.repartition(5), 1000).collect()) == sorted(rows)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        "a " * 127,
        " ".join(generate_words("long", 3000)),
    ]
    texts += [" ".join(generate_words(i, i % 7)) for i in range(200)]
    docs = with_clashing_columns(
        create_documents_df(spark, [*enumerate(texts), (2, texts[2]), (None, "no id")])
    )
    packed = pack_sequences(
        tokenize_documents(docs, str(tokenizer_path()), 1, 64),
        64,
        evolution=EvolutionSettings(shard_pieces=200, epochs=2),
    )
    tokens_by_piece = {}
    for sequence in assemble_sequences(packed).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert len(ids) == sum(span.length for span in sequence.pieces) <= 64
        tokens_by_piece |= {
            (span.doc_id, span.piece): ids[span.offset :][: span.length]
            for span in sequence.pieces
        }

    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    encoded_docs = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert tokens_by_piece == {
        (doc_id, start // 64): ids[start : start + 64]
        for doc_id, ids in enumerate(encoded_docs)
        for start in range(0, len(ids), 64)
    }


def test_handles_duplicate_pieces_invalid_lengths_and_empty_input(spark):
    rows = [(1, 0, 5), (1, 0, 5), (None, None, 10), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces = with_clashing_columns(create_local_table(spark, rows, PIECES_SCHEMA))
    packed = pack_sequences(pieces.withColumnRenamed("kept", "offset"), 10).collect()
    assert sorted(row.doc_id for row in packed if row.sequence_id is None) == [2, 3, 4]
    assert (
        len(packed) == 6
        and assert_contiguous_offsets(
            [row for row in packed if row.sequence_id is not None], 10
        )
        == 2
    )
    assert (
        pack_sequences(
            tokenize_documents(
                create_documents_df(spark, []), str(tokenizer_path()), 1, 64
            ),
            64,
        ).collect()
        == []
    )
