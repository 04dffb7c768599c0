"""Near-duplicate detection using fast similarity sketching, LSH banding and exact verification.

1. Sketch every text once, and collapse documents with identical shingle sets to the smallest id.
2. Group documents that share a band key as candidates, connecting them with star edges instead of all pairs.
3. Co-locate each group's texts in one tile and verify the candidates on their full shingle sets.

A group too large for one tile is either connected by shared boilerplate or a true near-duplicate cluster.
Prefix filtering splits the former without losing any links. The latter is verified in tiles that share
a few pivots; only documents left outside the largest component are then compared with the whole group.
"""

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from motecast.llm.batches import split_batches
from motecast.llm.components import LINK_SCHEMA, connected_components, with_component
from motecast.llm.keys import (
    select_id_and_content,
    build_star_edges,
    deduplicate_by_id,
    filter_repeated_keys,
    anti_join_ids,
)
from motecast.llm.sketching import SimilaritySettings, band_keys, shingle_sets
from motecast.llm.tiles import map_tiles, assign_tiles
from motecast.llm.words import Ragged, concat_ranges
from motecast.operators.joins import Lookup, lookup_join
from motecast.scratch import materialize, materialize_columns

TILE_BYTES = 2 << 20
# Fixed overhead added to each text's byte size, which also limits the number of short texts per tile.
_BYTES_PER_DOCUMENT = 1024
_PIVOTS = 16


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Shingles are
    compared as 64-bit hashes. Null texts and texts without words never match; long texts are not truncated.
    Rows with a null id are dropped, and duplicate ids resolve to the row with the greatest text. Other
    columns are ignored, and empty input returns no rows. ``tile_bytes`` does not affect the result.
    """
    texts = select_id_and_content(docs, id_col, text_col).select(
        "id", col("content").cast("binary").alias("text")
    )
    schema = "id long, n_shingles long, digest binary, bands array<long>"
    sketches = materialize_columns(
        texts.mapInArrow(functools.partial(_sketch_batches, similarity), schema)
    )
    non_empty_sketches = sketches.where("n_shingles > 0")
    exact_matches = Lookup(build_star_edges(non_empty_sketches, "digest"))
    buckets = anti_join_ids(non_empty_sketches, "id", exact_matches).select(
        "id", explode("bands").alias("key")
    )
    links = _verified_links(
        _group_candidate_texts(texts, buckets), similarity, tile_bytes
    )
    return with_component(
        sketches.select("id", "n_shingles"),
        connected_components(links.union(exact_matches.table)),
    ).select(
        col("id").alias(id_col),
        "n_shingles",
        col("component").alias("component_id"),
        (col("id") == col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates`` (one per component), with all their columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    dropped_ids = (
        find_near_duplicates(docs, id_col, text_col, similarity)
        .where("NOT kept")
        .select(col(id_col).alias("id"))
    )
    return anti_join_ids(docs, id_col, Lookup(dropped_ids))


def _sketch_batches(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingles = shingle_sets(batch["text"].to_pylist(), similarity.shingle_words)
        keys = pa.FixedSizeListArray.from_arrays(
            band_keys(shingles, similarity).ravel(), similarity.bands
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": shingles.sizes,
                "digest": [
                    hashlib.blake2b(row, digest_size=16).digest()
                    for row in shingles.rows()
                ],
                "bands": keys.cast(pa.list_(pa.int64())),
            }
        )


def _group_candidate_texts(texts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Keep texts that share a bucket ``key``, adding their connected component as ``group`` and their ``weight``."""
    labels = connected_components(build_star_edges(buckets, "key").distinct()).toDF(
        "id", "group"
    )
    members = Lookup(
        labels.union(
            labels.select("group").distinct().select(col("group").alias("id"), "group")
        )
    )
    weight = octet_length("text").cast("long") + _BYTES_PER_DOCUMENT
    return materialize_columns(
        texts.join(members.hinted, "id").withColumn("weight", weight)
    )


def _split_by_size(
    candidates: DataFrame, tile_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the groups that fit in one tile, and any oversized groups with their ``size`` and number of ``tiles``."""
    group_sizes = candidates.groupBy("group").agg(
        count("*").alias("size"), F.sum("weight").alias("total")
    )
    num_tiles = least(ceil(col("total") / tile_bytes), ceil(col("size") / 2)).alias(
        "tiles"
    )
    large_groups = Lookup(
        group_sizes.select("group", "size", num_tiles).where("tiles > 1")
    )
    if not large_groups.count:
        return candidates, None
    return large_groups.join_to(
        candidates, ["group"], "left_anti"
    ), large_groups.join_to(candidates, ["group"])


def _verified_links(
    candidates: DataFrame, similarity: SimilaritySettings, tile_bytes: int
) -> DataFrame:
    """Return enough verified links to give the same connected components as verifying every candidate pair."""

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        projected = tiles.select("group", "tile", "id", "text", "component", "left")
        return map_tiles(
            projected, functools.partial(_link_tile, similarity), LINK_SCHEMA
        )

    initial_columns = {"component": col("id"), "left": lit(True)}
    small_groups, large_groups = _split_by_size(candidates, tile_bytes)
    if large_groups is not None:
        texts = large_groups.select("id", "text")
        small_subgroups, large_groups = _split_by_size(
            _group_candidate_texts(texts, _prefix_buckets(texts, similarity)),
            tile_bytes,
        )
        small_groups = small_groups.unionByName(small_subgroups)
    tiles = small_groups.withColumn("tile", lit(0))
    if large_groups is None:
        return verify_tiles(tiles.withColumns(initial_columns))

    links = materialize(
        verify_tiles(
            tiles.unionByName(_tiles_with_pivots(large_groups)).withColumns(
                initial_columns
            )
        )
    )
    labelled = with_component(
        large_groups.drop("size", "tiles"), connected_components(links)
    )
    component_sizes = labelled.groupBy("group", "component").count()
    largest_components = component_sizes.groupBy("group").agg(
        max_by("component", struct("count", "component")).alias("main")
    )
    with_anchors = lookup_join(labelled, largest_components, ["group"]).withColumn(
        "anchor", col("component") != col("main")
    )
    return links.union(verify_tiles(assign_tiles(with_anchors, tile_bytes)))


def _tiles_with_pivots(large_groups: DataFrame) -> DataFrame:
    """Hash-partition each group into tiles, replicating a few pivot texts (up to about one tile's worth) to all."""
    num_pivots = least(lit(_PIVOTS), col("size") / col("tiles"))
    is_pivot = pmod(xxhash64("id", "group"), col("size")) < num_pivots
    assigned_tile = array(pmod(xxhash64("id"), col("tiles")))
    tile = explode(
        when(is_pivot, sequence(lit(0), col("tiles") - 1)).otherwise(assigned_tile)
    )
    return large_groups.withColumn("tile", tile).drop("size", "tiles")


def _prefix_buckets(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each text's rarer shingles as ``key`` for prefix filtering; matching texts share at least one.

    A match requires at least ``needed`` shared shingles. With shingles ranked by descending frequency,
    the last shared one therefore has a rank of at least ``needed`` in both texts.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingles = shingle_sets(batch["text"].to_pylist(), similarity.shingle_words)
            min_overlap = (shingles.sizes * similarity.min_percent + 99) // 100
            doc_indices = shingles.owners
            keys = shingles.values.view(np.int64)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_indices),
                    "needed": min_overlap[doc_indices],
                    "key": keys,
                }
            )

    shingle_rows = texts.mapInArrow(explode_shingles, "id long, needed long, key long")
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("size"), "key"))
    ranked = filter_repeated_keys(shingle_rows, "key").withColumn("rank", rank)
    return materialize(ranked.where("rank >= needed").select("id", "key"))


def _link_tile(
    similarity: SimilaritySettings, tile: pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Compare each ``left`` text with the texts that share a band with it and are not yet in its component."""
    shingles = shingle_sets(tile["text"].to_pylist(), similarity.shingle_words)
    bands = band_keys(shingles, similarity)
    sizes = shingles.sizes
    _, shingle_ids, doc_frequencies = np.unique(
        shingles.values, return_inverse=True, return_counts=True
    )
    shared = Ragged(shingle_ids, shingles.bounds).where(
        doc_frequencies[shingle_ids] > 1
    )
    shared_sizes = shared.sizes

    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    pending = similarity.reached(shared_sizes, sizes, shared_sizes)
    in_doc = np.zeros(len(doc_frequencies), np.int32)
    for doc_idx in np.flatnonzero(
        pending & tile["left"].to_numpy(zero_copy_only=False)
    ):
        pending[doc_idx] = False
        can_match = similarity.reached(
            np.minimum(shared_sizes, shared_sizes[doc_idx]), sizes, sizes[doc_idx]
        )
        candidates = np.flatnonzero(pending & can_match & (labels != labels[doc_idx]))
        candidates = candidates[(bands[candidates] == bands[doc_idx]).any(axis=1)]
        if len(candidates):
            doc_shingles = shared.values[
                shared.bounds[doc_idx] : shared.bounds[doc_idx + 1]
            ]
            counts = shared_sizes[candidates]
            in_doc[doc_shingles] = 1
            hits = in_doc[
                shared.values[concat_ranges(shared.bounds[candidates], counts)]
            ]
            in_doc[doc_shingles] = 0
            overlaps = np.add.reduceat(hits, np.cumsum(counts) - counts, dtype=np.int64)
            labels_to_merge = labels[
                np.append(
                    candidates[
                        similarity.reached(overlaps, sizes[candidates], sizes[doc_idx])
                    ],
                    doc_idx,
                )
            ]
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    merged_labels, first_indices = np.unique(
        initial_labels[initial_labels != labels], return_index=True
    )
    return {
        "id": merged_labels,
        "other": labels[initial_labels != labels][first_indices],
    }
