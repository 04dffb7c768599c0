"""Tokenize documents and split their token ids into pieces of bounded length."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from motecast.llm.batches import split_batches
from motecast.llm.keys import select_id_and_content
from motecast.llm.words import Ragged, concat_ranges

MAX_CACHED_WORDS = 600_000

_PORTION_BYTES = 4 << 20
_TEXTS_PER_CALL = 64
_WORDS_PER_CALL = 512
_DIVIDER = "\x7f"
# A tokenizer is treated as whitespace-insensitive if encoding this text whole and word by word gives the same ids.
_PROBE_TEXT = " It's  a\ttest,\n\n(of 12 words) é \u0301x\r\n's\x0b\x0cEND. "


class Encoder:
    """Tokenizer wrapper that encodes word by word and caches frequent words if the tokenizer ignores whitespace."""

    def __init__(
        self, definition: str, max_cached_words: int = MAX_CACHED_WORDS
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_cached_words = max_cached_words
        self._words, self._word_ids = pa.array([], pa.string()), self._encode_each([])
        self._uses = np.zeros(0, np.uint32)
        self._divider_ids = self._encode_each([_DIVIDER]).values.to_numpy()
        full_text_ids, per_word_ids = (
            self._encode_each(texts).values
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._ignores_white_space = full_text_ids.equals(per_word_ids)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        if not self._ignores_white_space:
            token_ids = pa.concat_arrays(
                [
                    self._encode_each([]),
                    *map(self._encode_each, _iter_text_batches(texts, _TEXTS_PER_CALL)),
                ]
            )
            return Ragged(token_ids.values.to_numpy(), token_ids.offsets.to_numpy())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return Ragged(
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct words, encoding and caching any that are not yet cached."""
        if len(self._words) > self._max_cached_words:
            retained_indices = np.sort(
                np.argsort(self._uses, kind="stable")[
                    -self._max_cached_words * 3 // 4 :
                ]
            )
            self._words, self._word_ids = self._words.take(
                retained_indices
            ), self._word_ids.take(retained_indices)
            self._uses = self._uses[retained_indices]
        # Build the hash table from the input words rather than the cache to keep it small.
        matches = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays(
            [
                self._word_ids,
                *map(
                    self._encode_words, _iter_text_batches(new_words, _WORDS_PER_CALL)
                ),
            ]
        )
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_indices] += 1
        # The Arrow memory pool would otherwise retain the memory from previous copies of the cache.
        pa.default_memory_pool().release_unused()
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        """Encode words as one delimited string for a 2x speedup, or individually if the delimiter ids are ambiguous."""
        token_ids = self._encode_each(
            [f" {_DIVIDER} ".join([*words, ""])]
        ).values.to_numpy()
        is_delimiter = np.isin(token_ids, self._divider_ids)
        if len(self._divider_ids) != 1 or is_delimiter.sum() != len(words):
            return self._encode_each(words)
        end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(
            np.append(0, end_offsets), token_ids[~is_delimiter]
        )

    def _encode_each(self, texts: list[str]) -> pa.LargeListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )


def _iter_text_batches(texts: pa.Array, batch_size: int) -> Iterator[list[str]]:
    return (
        texts[start : start + batch_size].to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(texts), batch_size)
    )


def tokenize_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_tokens: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document piece with the id, ``piece``, ``start``, ``length`` and ``token_ids``.

    Each text is tokenized in full and ``eos_token_id`` is appended; a null or empty text yields only that
    token. Documents longer than ``max_tokens`` are split into full-length pieces plus any remainder.
    ``token_ids`` holds unsigned 32-bit little-endian integers. Rows with a null id are dropped, rows that
    share an id are deduplicated by keeping the maximum text value, and other columns are ignored.
    ``tokenizer_file`` uses the JSON format of the ``tokenizers`` library and is read on the driver.
    """
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers keep their copy of a broadcast, so the encoder's word cache is reused across tasks.
        if "encoder" not in tokenizer_broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in split_batches(batches, "content", _PORTION_BYTES):
            encoded = tokenizer_broadcast.value["encoder"].encode(
                batch["content"].fill_null("")
            )
            token_ids, doc_lengths = (
                np.insert(encoded.values, encoded.bounds[1:], eos_token_id),
                encoded.sizes + 1,
            )
            piece_counts = (doc_lengths + max_tokens - 1) // max_tokens
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    id_col: batch["id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": piece_lengths,
                    "token_ids": [
                        row.tobytes()
                        for row in Ragged.of_sizes(token_ids, piece_lengths).rows()
                    ],
                }
            )

    schema = f"`{id_col}` long, piece int, start long, length long, token_ids binary"
    return select_id_and_content(docs_df, id_col, text_col).mapInArrow(
        tokenize_partition, schema
    )
