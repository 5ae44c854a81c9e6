"""Near-duplicate detection with MinHash LSH, odd sketch filtering and exact Jaccard verification.

Documents that share an LSH bucket are compared in *tiles* of bounded size. Each tile returns only
the edges that merge two components, never all pairs. The first pass assigns each document to a few
tiles, which connects most of even a very large cluster at linear cost. The second pass compares
documents still in different components, so every candidate pair is either connected or checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm import arrays
from farelake.llm.arrays import TextBuffer
from farelake.llm.clusters import connected_components
from farelake.llm.frames import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    map_groups,
    salted_join,
    with_text_columns,
)
from farelake.llm.odd_sketches import SKETCH_COLUMNS, Sketcher
from farelake.llm.scratch import scratch_space, materialize

SLICE_DOCUMENTS = 512
# A document with more shingles than this counts as multiple documents when sizing slices.
TYPICAL_SHINGLES = 1024
FIRST_PASS_BUCKETS = 3

# A tile compares two slices of a bucket, or one slice with itself.
_TILE = ["bucket", "low", "high"]


@scratch_space()
def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    slice_documents: int = SLICE_DOCUMENTS,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept``.

    Text is split on ASCII whitespace, with A to Z lowercased. Its shingle set holds the distinct
    n-grams of ``shingle_words`` words; a shorter text is a single shingle. Documents are linked if
    the Jaccard similarity of their sets is at least ``threshold``. There are no false positives.
    The false negative rate is at most ``miss_rate`` at the threshold, and far lower above it.

    Null, empty and blank texts have empty sets and are never linked. Rows with the same id count
    as one document. A row with a null id is never linked, has no component and is kept. Other
    columns are preserved unless an output column replaces them. Empty input gives empty output.
    """
    sketcher = Sketcher.tuned(shingle_words, threshold, miss_rate)
    texts = select_keyed_texts(documents)
    sketches = materialize(
        with_text_columns(texts, sketcher.sketch, SKETCH_COLUMNS).drop("text")
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sketches, duplicate_edges = _deduplicate_shingle_sets(valid_sketches)

    members = _get_bucket_members(unique_sketches)
    candidates = unique_sketches.drop("digest", "copies").join(
        members, "doc_id", "left_semi"
    )
    candidates = materialize(texts.join(candidates.hint("shuffle_hash"), ROW_KEY))
    compare_tiles = partial(_confirmed_links, sketcher, candidates)
    edges = compare_tiles(_build_initial_tiles(members, slice_documents))
    initial_components = materialize(
        connected_components(edges).toDF("doc_id", "group")
    )
    edges = edges.union(
        compare_tiles(
            _build_remaining_tiles(members, initial_components, slice_documents)
        )
    )

    components = connected_components(edges.union(duplicate_edges)).toDF(
        "doc_id", "component_id"
    )
    results = (
        sketches.select(*ROW_KEY, "n_shingles")
        .distinct()
        .join(components, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )
    return join_results(documents, materialize(results, keep=True))


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first document's sketch per shingle set, and edges from its duplicates to it."""
    first = F.min(F.struct(*ROW_KEY, "n_shingles", "buckets", "parity")).alias("first")
    grouped = sketches.groupBy("digest").agg(first, F.count("*").alias("copies"))
    unique_sketches = materialize(grouped.select("digest", "copies", "first.*"))
    canonical_docs = unique_sketches.filter("copies > 1").select(
        "digest", "copies", F.col("doc_id").alias("right")
    )
    doc_digests = sketches.select("digest", F.col("doc_id").alias("left"))
    return unique_sketches, salted_join(
        doc_digests, canonical_docs, ["digest"], "copies"
    ).select("left", "right")


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per document and non-singleton bucket, with the bucket's size and load."""
    weight = F.ceil(F.col("n_shingles") / TYPICAL_SHINGLES).alias("weight")
    members = sketches.select(
        "doc_id", weight, F.posexplode("buckets").alias("band", "bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum("weight").alias("load")
    )
    return materialize(
        salted_join(
            members, materialize(bucket_stats.filter("size > 1")), ["bucket"], "size"
        )
    )


def _slice_id(num_slices: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "bucket"), num_slices)


def _build_initial_tiles(members: DataFrame, slice_documents: int) -> DataFrame:
    """Hash each document to one slice in each of its largest buckets, independently per bucket."""
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("size"), "bucket")
    )
    slice_id = _slice_id(F.ceil(F.col("load") / slice_documents))
    return (
        members.withColumn("rank", rank)
        .filter((F.col("rank") <= FIRST_PASS_BUCKETS) & (F.col("rank") < F.col("size")))
        .withColumns({"slice": slice_id, "low": slice_id, "high": slice_id})
        .select(
            *_TILE,
            "slice",
            "doc_id",
            F.col("doc_id").alias("group"),
            F.lit(0).alias("band"),
        )
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, slice_documents: int
) -> DataFrame:
    """Build tiles covering every pair that shares a bucket but not a component.

    A bucket's largest component gets its own slices, numbered last. These are never compared with
    each other.
    """
    members = members.join(components, "doc_id", "left")
    members = materialize(members.withColumn("group", F.coalesce("group", "doc_id")))
    component_loads = members.groupBy("bucket", "load", "group").agg(
        F.sum("weight").alias("part")
    )
    largest = F.max(F.struct("part", "group"))
    multi_component_buckets = (
        component_loads.groupBy("bucket", "load")
        .agg(
            F.count("*").alias("groups"),
            largest["group"].alias("largest"),
            F.ceil(largest["part"] / slice_documents).alias("settled"),
            F.ceil((F.col("load") - largest["part"]) / slice_documents).alias("loose"),
        )
        .filter("groups > 1")
    )
    num_other_slices = F.col("loose")
    num_largest_slices = F.col("settled")
    in_largest = F.col("group") == F.col("largest")
    slice_id = F.when(
        in_largest, num_other_slices + _slice_id(num_largest_slices)
    ).otherwise(_slice_id(num_other_slices))
    paired_slices = F.when(
        in_largest, F.sequence(F.lit(0), num_other_slices - 1)
    ).otherwise(
        F.sequence(
            F.when(F.col("groups") > 2, 0).otherwise(num_other_slices),
            num_other_slices + num_largest_slices - 1,
        )
    )
    return (
        salted_join(
            members.drop("load"),
            materialize(multi_component_buckets),
            ["bucket"],
            "load",
        )
        .select("*", slice_id.alias("slice"), F.explode(paired_slices).alias("partner"))
        .withColumns(
            {"low": F.least("slice", "partner"), "high": F.greatest("slice", "partner")}
        )
        .select(*_TILE, "slice", "doc_id", "group", "band")
    )


def _confirmed_links(
    sketcher: Sketcher, candidates: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Return verified edges, joining in text only for documents that pass the sketch filter."""
    tile_schema = "bucket long, low long, high long, slice long, doc_id long, group long, band int"

    def filter_by_sketch(tile: pa.Table) -> Sequence:
        has_candidate = _find_candidate_pairs(sketcher, tile).any(axis=1)
        return (
            tile.select([*_TILE, "slice", "doc_id", "group", "band"])
            .filter(has_candidate)
            .columns
        )

    filtered_tiles = map_groups(
        tiles.join(candidates.drop("text"), "doc_id"),
        _TILE,
        filter_by_sketch,
        tile_schema,
    )
    with_texts = candidates.join(filtered_tiles.hint("shuffle_hash"), "doc_id")
    find_edges = partial(_find_spanning_edges, sketcher)
    return materialize(
        map_groups(with_texts, _TILE, find_edges, "left long, right long")
    )


def _find_candidate_pairs(sketcher: Sketcher, tile: pa.Table) -> np.ndarray:
    """Return a mask of the row pairs that are assigned to this tile and pass the sketch filter."""
    components, slices, sizes = (
        tile[name].to_numpy() for name in ("group", "slice", "n_shingles")
    )
    pair_mask = components[:, None] != components
    if tile["low"][0] != tile["high"][0]:
        pair_mask &= slices[:, None] != slices
    # Skip pairs that share a bucket in an earlier band, since they are checked there.
    for buckets in arrays.lists_to_matrix(tile["buckets"]).T[: tile["band"][0].as_py()]:
        pair_mask &= buckets[:, None] != buckets
    if pair_mask.any():
        pair_mask &= sketcher.may_be_similar(
            arrays.lists_to_matrix(tile["parity"]), sizes
        )
    return pair_mask


def _find_spanning_edges(sketcher: Sketcher, tile: pa.Table) -> Sequence:
    """Verify candidate pairs on their full shingle sets, skipping pairs already connected."""
    pair_mask = np.triu(_find_candidate_pairs(sketcher, tile))
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["group"].to_numpy().copy()
    shingles, offsets = sketcher.shingle_sets(TextBuffer.of(tile["text"]))
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    in_set = np.zeros(len(codes), bool)
    left, right = [], []
    for row, is_candidate in enumerate(pair_mask):
        candidates = np.flatnonzero(is_candidate & (components != components[row]))
        if not len(candidates):
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        in_set[row_codes] = True
        hits = in_set.take(
            codes.take(arrays.concat_ranges(offsets[candidates], sizes[candidates]))
        )
        in_set[row_codes] = False
        overlaps = np.add.reduceat(
            hits, arrays.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            sketcher.is_similar(overlaps, sizes[row] + sizes[candidates] - overlaps)
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[row]
        left += [doc_ids[row]] * len(first_indices)
        right += doc_ids[matches[first_indices]].tolist()
    return left, right
