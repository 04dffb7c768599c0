"""Sample a corpus to match target token shares using iterative proportional fitting (raking).

Tokens are counted for each combination of source, language and topic. Raking scales these cells until
all marginals match their targets, and each document is then sampled with its cell's probability.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from motecast.llm.batches import split_batches
from motecast.llm.keys import semi_join_ids, deduplicate_by_id
from motecast.operators.joins import Lookup
from motecast.scratch import materialize_columns, create_local_table

MAX_CELLS = 1 << 20

# Topic patterns, matched against lowercased text. The first listed pattern that matches takes precedence.
TOPICS = {
    "legal": r"licen[cs]e|copyright|all rights reserved|terms of (use|service)|privacy policy",
    "computing": r"https?://|api[ _-]?key|password|source code|function\(",
    "correspondence": r"[a-z0-9]@[a-z0-9-]+\.[a-z]|best regards|yours sincerely",
}
GENERAL_TOPIC = "general"


@dataclass(frozen=True)
class TemperatureTarget:
    """Targets proportional to token counts raised to ``exponent``: 1 keeps the distribution, 0 makes it uniform.

    The top ``max_values`` values by token count each get a target. All other values and null share one more.
    """

    exponent: float
    max_values: int = 100


# Explicit targets map values to weights; the key ``None`` covers null and all unlisted values.
Target = TemperatureTarget | Mapping[str | None, float]


@dataclass(frozen=True)
class Mixture:
    """Per-column targets, highest priority first, and the fraction of all tokens to sample."""

    targets: Mapping[str, Target]
    token_share: float
    seed: int = 0

    def __post_init__(self) -> None:
        explicit_targets = [
            target
            for target in self.targets.values()
            if not isinstance(target, TemperatureTarget)
        ]
        if not 0 < self.token_share <= 1 or any(
            weight < 0 for target in explicit_targets for weight in target.values()
        ):
            raise ValueError(
                "The token share must be above 0 and at most 1, and no weight may be negative."
            )
        value_limits = [
            target.max_values
            for target in self.targets.values()
            if isinstance(target, TemperatureTarget)
        ]
        if (
            math.prod(
                count + 1 for count in [*value_limits, *map(len, explicit_targets)]
            )
            > MAX_CELLS
        ):
            raise ValueError(
                f"The targets tell more than {MAX_CELLS} combinations apart."
            )


def profile_documents(
    docs: DataFrame,
    columns: Sequence[str] = ("source", "lang"),
    id_col: str = "doc_id",
    text_col: str = "text",
    topics: Mapping[str, str] = TOPICS,
) -> DataFrame:
    """Return each document's id, ``columns``, ``topic`` and ``n_tokens`` (its word count).

    Null or empty texts get zero tokens and the general topic. Rows with a null id are dropped, and
    duplicate ids resolve to the row with the greatest text.
    """
    unique_docs = deduplicate_by_id(docs, id_col, text_col).select(
        id_col, *columns, text_col
    )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, text_col):
            texts = pc.ascii_trim_whitespace(
                pc.ascii_lower(batch[text_col].fill_null(""))
            )
            word_counts = pc.min_element_wise(
                pc.list_value_length(pc.ascii_split_whitespace(texts)),
                pc.binary_length(texts),
            )
            topic = pa.repeat(GENERAL_TOPIC, len(texts))
            for name, pattern in reversed(topics.items()):
                topic = pc.if_else(
                    pc.match_substring_regex(texts, pattern), name, topic
                )
            profiles = batch.drop_columns(text_col).append_column("topic", topic)
            yield profiles.append_column("n_tokens", word_counts.cast(pa.int64()))

    return unique_docs.mapInArrow(
        profile_batches,
        f"{unique_docs.drop(text_col).schema.toDDL()}, topic string, n_tokens long",
    )


def add_mixture_selection(
    df: DataFrame,
    mixture: Mixture,
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Add each row's sampling ``probability`` and ``selected`` flag, replacing existing columns of those names.

    Sampling is without replacement: a value with fewer tokens than its target is kept in full, and the
    shortfall is redistributed to the other values. If targets conflict, the first column takes priority.
    Selection hashes the id and seed, so it is deterministic across reruns, task retries and duplicate rows.
    Null and negative token counts are treated as zero, and empty input returns no rows.
    """
    df = materialize_columns(df.drop("probability", "selected"))
    tokens = greatest(col(tokens_col), lit(0))
    values_by_column = {
        column: _get_targeted_values(df, column, tokens, target)
        for column, target in mixture.targets.items()
    }
    cell_id = lit(0).cast("long")
    for column, values in values_by_column.items():
        level = zeroifnull(
            array_position(
                lit(values).cast("array<string>"), col(column).cast("string")
            )
        )
        cell_id = cell_id * (len(values) + 1) + level

    cell_totals = (
        df.groupBy(cell_id.alias("cell"))
        .agg(F.sum(tokens).cast("double").alias("tokens"))
        .toArrow()
        .sort_by("cell")
    )
    cell_ids = cell_totals["cell"].to_numpy()
    token_counts = cell_totals["tokens"].to_numpy()
    levels = np.unravel_index(
        cell_ids, [len(values) + 1 for values in values_by_column.values()]
    )
    weights = [
        _target_weights(
            target, values, np.bincount(level, token_counts, len(values) + 1)
        )
        for target, values, level in zip(
            mixture.targets.values(), values_by_column.values(), levels
        )
    ]
    probabilities = rake(
        token_counts, levels, weights, mixture.token_share * token_counts.sum()
    )
    probability_lookup = create_local_table(
        df.sparkSession, zip(cell_ids, probabilities), "cell long, probability double"
    )

    uniform_draw = shiftrightunsigned(xxhash64(lit(mixture.seed), id_col), 11) / 2.0**53
    with_draws = df.select(
        struct("*").alias("row"), cell_id.alias("cell"), uniform_draw.alias("draw")
    )
    is_selected = (col("draw") < col("probability")).alias("selected")
    return with_draws.join(broadcast(probability_lookup), "cell").select(
        "row.*", "probability", is_selected
    )


def sample_mixture(
    docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Profile the documents and return those selected by ``add_mixture_selection``, with all their columns.

    A ``topic`` target always refers to the topic derived from the text, even if the input has such a column.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    profiles = profile_documents(
        docs,
        [column for column in mixture.targets if column != "topic"],
        id_col,
        text_col,
    )
    selected_ids = (
        add_mixture_selection(profiles, mixture, id_col)
        .where("selected")
        .select(col(id_col).alias("id"))
    )
    return semi_join_ids(docs, id_col, Lookup(selected_ids))


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    budget: float,
    max_iterations: int = 1000,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Return per-cell sampling probabilities whose expected token counts match every dimension's weights.

    ``levels[d]`` gives each cell's level in dimension ``d``, and ``weights[d]`` the weight of each level.
    Each probability is the product of one factor per dimension, capped at 1.
    """
    eligible = np.all(
        [weight[level] > 0 for level, weight in zip(levels, weights)], axis=0
    )
    tokens = tokens * eligible
    factors = eligible * min(1.0, budget / tokens.sum() if tokens.any() else 1.0)
    targets = [
        _allocate_budget(weight, np.bincount(level, tokens, len(weight)), budget)
        for level, weight in zip(levels, weights)
    ]
    for _ in range(max_iterations):
        previous_probabilities = np.minimum(factors, 1)
        for level, target in reversed(list(zip(levels, targets))):
            expected = np.bincount(level, tokens * np.minimum(factors, 1), len(target))
            correction = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            # Clip the factors, as conflicting targets would drive them to 0 or infinity.
            factors = eligible * np.clip(factors * correction[level], 1e-12, 1e12)
        if (
            np.abs(np.minimum(factors, 1) - previous_probabilities).max(initial=0)
            < tolerance
        ):
            break
    return np.minimum(factors, 1)


def _allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, capping each level at its available tokens."""
    exhausted = available == 0
    while not exhausted.all():
        allocations = (
            (budget - available[exhausted].sum()) * weights / weights[~exhausted].sum()
        )
        if not (over_capacity := ~exhausted & (allocations > available)).any():
            return np.where(exhausted, available, allocations)
        exhausted |= over_capacity
    return available


def _get_targeted_values(
    df: DataFrame, column: str, tokens: Column, target: Target
) -> list[str]:
    """Return the values that have their own target (levels 1 and up). All other values map to level 0."""
    if not isinstance(target, TemperatureTarget):
        return [value for value in target if value is not None]
    totals = df.groupBy(col(column).cast("string").alias("value")).agg(
        F.sum(tokens).alias("tokens")
    )
    top_values = (
        totals.dropna(subset="value")
        .orderBy(desc("tokens"), "value")
        .limit(target.max_values)
    )
    return [row.value for row in top_values.collect()]


def _target_weights(
    target: Target, values: Sequence[str], token_counts: np.ndarray
) -> np.ndarray:
    if isinstance(target, TemperatureTarget):
        return np.maximum(token_counts, 1.0) ** target.exponent
    return np.array([target.get(value, 0) for value in [None, *values]], float)
