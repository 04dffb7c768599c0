"""Tests for word hashing, ID deduplication, group joins, tiling and connected components."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from motecast.llm.batches import groups, split_batches
from motecast.llm.components import connected_components
from motecast.llm.keys import deduplicate_by_id, filter_repeated_keys
from motecast.llm.tiles import assign_tiles
from motecast.llm.words import hash_words
from motecast.scratch import create_local_table
from tests.builders import settings
from tests.llm.corpus import (
    collect_by_id,
    label_connected_components,
    with_clashing_columns,
)
from tests.plans import executed


@given(st.lists(st.text("ab\0é \n\x0b\x1c", max_size=40).map(str.encode), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    rows = hash_words(texts).rows()
    assert [len(row) for row in rows] == [len(text.split()) for text in texts]
    pairs = {
        pair
        for text, row in zip(texts, rows)
        for pair in zip(text.split(), row.tolist())
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_swapping_halves_of_long_word_changes_hash():
    assert len(set(hash_words([b"aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa"]).values)) == 2


def test_batch_splitting_and_grouping_preserve_all_rows():
    table = pa.table(
        {"key": [1, 1, 1, 2, 3, 3], "text": ["aaaa", None, "b" * 50, "", "cc", "dd"]}
    )
    batches = list(split_batches(table.to_batches(), "text", size=10))
    assert [batch.num_rows for batch in batches] == [3, 3]
    assert [
        group["key"].to_pylist() for group in groups(table.to_batches(2), ["key"])
    ] == [[1, 1, 1], [2], [3, 3]]


def test_deduplicate_by_id_keeps_max_content_and_all_columns(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d"), (3, None)]
    df = with_clashing_columns(
        create_local_table(spark, rows, "doc_id long, text string")
    )
    result = deduplicate_by_id(df, "doc_id", "text")
    assert result.columns == df.columns
    assert collect_by_id(result.select("doc_id", "text")) == {
        1: ("b",),
        2: ("c",),
        3: (None,),
    }


def test_skewed_key_is_distributed_across_tasks(spark, no_broadcast):
    df = spark.range(8000).withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("id"))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = (
            filter_repeated_keys(df, "key")
            .select("first", "size", spark_partition_id().alias("task"))
            .collect()
        )
    assert {(row.first, row.size) for row in joined} == {(0, 4000)} and len(
        joined
    ) == 4000
    assert max(Counter(row.task for row in joined).values()) < 2200


def test_tiles_are_bounded_and_pair_each_anchor_with_each_group_row_once(spark):
    rows = [
        (row_id, min(row_id, 60) // 30, 1, row_id % 3 == 0 and row_id < 60)
        for row_id in range(70)
    ]
    tiled_rows = assign_tiles(
        create_local_table(
            spark, rows, "id long, group long, weight long, anchor boolean"
        ),
        capacity=4,
    ).collect()
    pair_counts = Counter(
        (left.id, right.id)
        for left in tiled_rows
        for right in tiled_rows
        if left.left
        and right.right
        and (left.group, left.tile) == (right.group, right.tile)
    )
    assert pair_counts == Counter(
        (left[0], right[0])
        for left in rows
        for right in rows
        if left[3] and left[1] == right[1]
    )
    assert max(Counter((row.group, row.tile) for row in tiled_rows).values()) <= 14


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_on_shuffled_chain_star_and_random_edges(
    spark, links_per_task
):
    rng = random.Random(1)
    chain = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((node_id, 199) for node_id in range(100, 199)),
        (300, 300),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    expected = label_connected_components(range(-30, 301), edges)
    result = connected_components(
        create_local_table(spark, edges, "id long, other long"), links_per_task
    )
    assert collect_by_id(result) == {
        node_id: (min_id,) for node_id, min_id in expected.items() if min_id != node_id
    }


def test_converged_edges_are_excluded_from_later_iterations(spark):
    chain = [(node_id, node_id + 1) for node_id in range(4000)]
    pairs = [(-2 * n, 1 - 2 * n) for n in range(1, 40_000)]
    with executed(spark) as event_log:
        result = collect_by_id(
            connected_components(
                create_local_table(spark, chain + pairs, "id long, other long"),
                links_per_task=3000,
            )
        )
    assert result == {dst: (0,) for _, dst in chain} | {
        larger: (smaller,) for smaller, larger in pairs
    }
    shuffle_metrics = (
        task["Task Metrics"]["Shuffle Write Metrics"]
        for task in event_log.of_kind("TaskEnd")
    )
    assert sum(
        metrics["Shuffle Records Written"] for metrics in shuffle_metrics
    ) < 6 * len(pairs)
