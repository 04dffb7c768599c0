"""A convolutional text classifier in NumPy (Kim, 2014) over hashed word embeddings.

A word's embedding is the sum of one row from each of three hashed tables, so words that collide in one
table are still distinguished by the other two. Filters of several widths are convolved over the whole
text, followed by global max pooling and a logistic output layer.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from motecast.llm.words import Ragged, hash_words

_TABLES = 3
_BITS_PER_TABLE = 64 // _TABLES
_WORDS_PER_STEP = 8192
# Assumed rate at which a class 1 marker word occurs in class 0, relative to other words.
_MARKER_LEAK = 0.1
_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pN\pM]"


@dataclass(frozen=True)
class TrainingSettings:
    """Network architecture and training hyperparameters."""

    buckets: int = 1 << 18
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 300
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.1
    word_dropout: float = 0.3
    expected_markers: int = 20
    seed: int = 0


class Network(NamedTuple):
    """Fitted weights. Narrower filters are zero-padded to the maximum filter width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def width(self) -> int:
        """The maximum filter width, in words."""
        return self.filters.shape[1] // self.embeddings.shape[1]


def tokenize_and_hash(texts: pa.Array) -> Ragged:
    """Split each text into lowercase alphanumeric words and hash them; a null text yields no words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _OTHER_SEPARATORS, " "
    )
    return hash_words(normalized.cast(pa.large_binary()).to_pylist(), _ASCII_SEPARATORS)


def predict(network: Network, words: Ragged) -> np.ndarray:
    """Return each text's score between 0 and 1. Long texts are convolved in chunks, without truncation."""
    rows = _padded_embedding_rows(words, len(network.embeddings), network.width)
    text_indices = words.owners
    positions = _padded_positions(words, network.width)
    pooled = np.zeros((len(network.filters), len(words.sizes)), np.float32)
    for start in range(0, len(positions), _WORDS_PER_STEP):
        chunk = slice(start, start + _WORDS_PER_STEP)
        feature_maps = (
            network.filters @ _window_embeddings(network, rows, positions[chunk]).T
        )
        text_starts = np.flatnonzero(np.diff(text_indices[chunk], prepend=-1))
        chunk_text_indices = text_indices[chunk][text_starts]
        chunk_max = (
            np.maximum.reduceat(feature_maps, text_starts, axis=1)
            + network.filter_bias[:, None]
        )
        pooled[:, chunk_text_indices] = np.maximum(
            pooled[:, chunk_text_indices], chunk_max
        )
    return _sigmoid(network.output.astype(np.float64) @ pooled + network.output_bias)


def fit(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    training: TrainingSettings = TrainingSettings(),
) -> Network:
    """Fit a network to hashed texts by backpropagation.

    Batches are class-balanced, with sample weights that restore the original class proportions.
    Texts without words are ignored. If that leaves a class without examples, every text scores near 0.
    """
    rng = np.random.default_rng(training.seed)
    texts_by_class = [
        [
            text
            for text, label in zip(texts, labels)
            if label == class_label and len(text)
        ]
        for class_label in (0, 1)
    ]
    network, filter_mask = _initial_network(training, rng)
    if not all(texts_by_class):
        return network
    vocabulary, marker_probs = _find_marker_words(
        texts_by_class, training.expected_markers
    )
    for rows in embedding_rows(vocabulary, len(network.embeddings)):
        np.maximum.at(network.embeddings[:, 0], rows, marker_probs / _TABLES)

    dense_weights = network[1:]
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights)) for weights in dense_weights
    ]
    half_batch = training.batch_texts // 2
    class_counts = np.array([len(class_texts) for class_texts in texts_by_class])
    targets = np.repeat([0.0, 1.0], half_batch)
    sample_weights = np.repeat(
        class_counts / class_counts.sum() / half_batch, half_batch
    )
    num_steps = max(
        training.min_steps, training.epochs * len(texts) // training.batch_texts
    )
    for step in range(1, num_steps + 1):
        samples = [
            class_texts[index]
            for class_texts in texts_by_class
            for index in rng.integers(len(class_texts), size=half_batch)
        ]
        batch = Ragged.of_sizes(
            np.concatenate(samples), [len(text) for text in samples]
        )
        is_dropped = rng.random(len(batch.values)) < training.word_dropout
        gradients, rows, row_gradients = _compute_gradients(
            network, batch, is_dropped, targets, sample_weights
        )
        lr_scale = 1 - (step - 1) / num_steps
        for weights, gradient, (first_moment, second_moment) in zip(
            dense_weights, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            adam_step = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
            weights -= training.learning_rate * lr_scale * adam_step
        network.filters[~filter_mask] = 0
        np.subtract.at(
            network.embeddings, rows, training.embedding_rate * lr_scale * row_gradients
        )
        network.embeddings[-1] = 0
    return network


def _initial_network(
    training: TrainingSettings, rng: np.random.Generator
) -> tuple[Network, np.ndarray]:
    """Return the initial network and a mask of the weights within each filter's width."""
    widths = np.repeat(training.widths, training.filters_per_width)
    filter_mask = (
        np.arange(widths.max() * training.dimensions)
        < widths[:, None] * training.dimensions
    )
    filters = rng.normal(0, 0.3, filter_mask.shape) * filter_mask
    filters[:, 0] = np.abs(filters[:, 0])
    network = Network(
        embeddings=np.zeros(
            (_TABLES * training.buckets + 1, training.dimensions), np.float32
        ),
        filters=filters.astype(np.float32),
        filter_bias=np.full(len(widths), 0.01, np.float32),
        output=np.full(len(widths), 0.5, np.float32),
        output_bias=np.full(1, -4, np.float32),
    )
    return network, filter_mask


def _find_marker_words(
    texts_by_class: Sequence[Sequence[np.ndarray]], expected_markers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class 1 vocabulary and each word's posterior probability of being a marker of that class.

    The prior assumes ``expected_markers`` such words. Max pooling propagates gradients to only a few windows
    per text, so a randomly initialized network overfits to arbitrary rare words. Initializing the embeddings
    with these probabilities biases it toward discriminative words.
    """
    negative_words, positive_words = (
        np.concatenate([np.unique(text) for text in class_texts])
        for class_texts in texts_by_class
    )
    vocabulary, positive_counts = np.unique(positive_words, return_counts=True)
    negative_words.sort()
    negative_counts = np.searchsorted(
        negative_words, vocabulary, "right"
    ) - np.searchsorted(negative_words, vocabulary)
    base_rate = len(positive_words) / (len(positive_words) + len(negative_words))
    log_likelihood_ratio = positive_counts * np.log(
        (1 - _MARKER_LEAK * (1 - base_rate)) / base_rate
    ) + negative_counts * np.log(_MARKER_LEAK)
    return vocabulary, _sigmoid(
        log_likelihood_ratio + np.log(expected_markers / len(vocabulary))
    ).astype(np.float32)


def _compute_gradients(
    network: Network,
    batch: Ragged,
    is_dropped: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the log loss gradients of the dense weights, the embedding rows to update, and their gradients."""
    rows = _padded_embedding_rows(batch, len(network.embeddings), network.width)
    positions = _padded_positions(batch, network.width)
    rows[:, positions[is_dropped]] = len(network.embeddings) - 1
    windows = _window_embeddings(network, rows, positions)
    feature_maps = network.filters @ windows.T
    max_indices = np.array(
        [
            start + feature_maps[:, start:end].argmax(axis=1)
            for start, end in pairwise(batch.bounds)
        ]
    )
    pooled = np.maximum(
        feature_maps[np.arange(len(feature_maps)), max_indices] + network.filter_bias, 0
    )

    logit_grads = (
        _sigmoid(pooled @ network.output + network.output_bias) - targets
    ) * sample_weights
    pooled_grads = logit_grads[:, None] * network.output * (pooled > 0)
    dense_grads = [
        np.einsum("tf,tfw->fw", pooled_grads, windows[max_indices]),
        pooled_grads.sum(axis=0),
        logit_grads @ pooled,
        logit_grads.sum(),
    ]
    word_grads = (pooled_grads[:, :, None] * network.filters).reshape(
        -1, network.embeddings.shape[1]
    )
    active_positions = (
        positions[max_indices][:, :, None] + np.arange(network.width)
    ).ravel()
    return (
        dense_grads,
        rows[:, active_positions].ravel(),
        np.tile(word_grads, (_TABLES, 1)).astype(np.float32),
    )


def embedding_rows(hashes: np.ndarray, num_rows: int) -> np.ndarray:
    """Return one embedding row index per table and word, using different hash bits for each table."""
    table_size = num_rows // _TABLES
    table_indices = np.arange(_TABLES)[:, None]
    bits = (hashes.view(np.int64) >> (table_indices * _BITS_PER_TABLE)) & (
        (1 << _BITS_PER_TABLE) - 1
    )
    return (bits * table_size >> _BITS_PER_TABLE) + table_indices * table_size


def _padded_positions(words: Ragged, width: int) -> np.ndarray:
    """Return each word's position in the concatenated texts, padded so that no window spans two texts."""
    return np.arange(len(words.values)) + words.owners * (width - 1)


def _padded_embedding_rows(words: Ragged, num_rows: int, width: int) -> np.ndarray:
    """Return embedding row indices for the padded, concatenated texts; padding uses the last, all-zero row."""
    return np.insert(
        embedding_rows(words.values, num_rows),
        np.repeat(words.bounds[1:], width - 1),
        num_rows - 1,
        axis=1,
    )


def _window_embeddings(
    network: Network, rows: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the concatenated word embeddings of the window starting at each position."""
    vectors = network.embeddings.take(
        rows[:, positions[0] : positions[-1] + network.width], axis=0
    ).sum(axis=0)
    return sliding_window_view(vectors.ravel(), network.filters.shape[1])[
        :: vectors.shape[1]
    ][positions - positions[0]]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
