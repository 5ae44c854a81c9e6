"""Exact near-duplicate detection for embeddings, using tiled int8 matrix multiplication.

Distinct vectors are clustered by direction into cells, and cells are split into tiles of bounded
size. A tile pair is pruned if the bounding cones of its cells are too far apart. Dot products use
int8-quantised vectors, with an error bound derived from each vector's quantisation error, so only
candidate pairs that may reach the threshold are fetched and verified in double precision.

Pruning is ineffective for vectors spread uniformly over many dimensions. The number of dot products
is then quadratic in the number of distinct vectors, although the number of task output rows is not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm import arrays
from farelake.llm.clusters import connected_components, union_components
from farelake.llm.frames import map_groups, salted_join
from farelake.llm.scratch import scratch_space, materialize

TILE_ROWS = 4096
# Cell centroids are fitted on a sample, which has fewer rows for high-dimensional vectors.
MAX_CELLS = 512
SAMPLE_ROWS = 8192
SAMPLE_COMPONENTS = 2**22

# Well above the combined rounding error of the single-precision sums and scales.
_TOLERANCE = 1e-5
_STRIP_ROWS = 128
_TILE_PAIR_KEYS = ["low", "high"]
_PACKED_TILE_SCHEMA = "tile long, nodes array<long>, codes binary, scales array<double>, errors array<double>"


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``scales`` times int8 ``codes``; ``errors`` are residual norms."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Normalise and quantise finite, non-zero vectors."""
        unit_vectors = _normalize_vectors(vectors)
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def possible_pairs(
        self, other: QuantisedVectors, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of all pairs whose cosine similarity may reach the threshold.

        Pairs within a single tile are yielded once.

        For unit vectors u = a + e and v = b + f, the dot product u.v is at most
        a.b + |e| + (1 + |e|) |f|. Sums of int8 products are exact in float32 as long as they stay
        below 2**24, so they can be computed with BLAS routines.
        """
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        other_codes = other.codes.astype(dtype)
        other_scales = other.scales.astype(dtype)
        for start in range(0, len(self.codes), _STRIP_ROWS):
            strip = slice(start, start + _STRIP_ROWS)
            offset = start if other is self else 0
            products = self.codes[strip].astype(dtype) @ other_codes[offset:].T
            products *= other_scales[offset:]
            if other is self:
                products[np.tril_indices(len(products))] = -np.inf
            scales = self.scales[strip, None]
            errors = self.errors[strip, None]
            cutoffs = threshold - _TOLERANCE - errors
            row_bounds = (
                products.max(axis=1, keepdims=True) * scales
                + (1 + errors) * other.errors.max()
            )
            rows = np.flatnonzero(row_bounds >= cutoffs)
            pair_bounds = (
                products[rows] * scales[rows]
                + (1 + errors[rows]) * other.errors[offset:]
            )
            left, right = np.nonzero(pair_bounds >= cutoffs[rows])
            if len(left):
                yield start + rows[left], offset + right


@scratch_space()
def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``vec_id`` and ``embedding``.

    Two vectors are linked if and only if their double-precision cosine similarity is at least
    ``threshold``; identical vectors are always linked. ``n_links`` is a vector's degree,
    ``component_id`` is the smallest id in its connected component, and the vector with that id is
    kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows that share an id are represented by their
    minimum valid vector. A row with a null id has no links or component and is kept. Other columns
    are preserved unless an output column has the same name. Empty input produces empty output.
    ``tile_rows`` does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = materialize(
        vectors.selectExpr(
            "CAST(vec_id AS long) id", "CAST(embedding AS array<double>) vector"
        )
        .filter(
            F.col("id").isNotNull()
            & is_finite
            & F.exists("vector", lambda value: value != 0)
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    min_id = F.min("id").alias("node")
    copy_count = F.count("*").alias("copies")
    distinct_df = materialize(valid_df.groupBy("vector").agg(min_id, copy_count))

    neighbours = _find_neighbours(distinct_df, threshold, tile_rows)
    degrees = neighbours.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = connected_components(
        neighbours.selectExpr("node AS left", "root AS right")
    )
    per_vector = distinct_df.join(degrees, "node", "left").join(
        components, "node", "left"
    )
    per_vector = per_vector.selectExpr(
        "vector",
        "copies",
        "coalesce(partners, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    per_id = salted_join(valid_df, materialize(per_vector), ["vector"], "copies")
    results = materialize(per_id.drop("vector", "copies"), keep=True).alias("found")

    vec_id = F.col("given.vec_id").cast("long")
    component = F.coalesce("found.component", vec_id)
    input_df = vectors.drop("n_links", "component_id", "kept").alias("given")
    return input_df.join(results, vec_id == F.col("found.id"), "left").select(
        "given.*",
        F.coalesce("found.n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(vec_id).alias("kept"),
    )


def _find_neighbours(
    distinct_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return the neighbour count (``partners``) and ``root`` per linked ``node`` and tile pair."""
    tiled_df, tile_pairs = _assign_tiles(distinct_df, threshold, tile_rows)
    packed_tiles = map_groups(tiled_df, ["tile"], _pack_tile, _PACKED_TILE_SCHEMA)
    pair_members = tile_pairs.select(
        "*", F.explode(F.array_distinct(F.array(*_TILE_PAIR_KEYS))).alias("tile")
    )
    operands = pair_members.join(packed_tiles.hint("shuffle_hash"), "tile")
    find_candidates = partial(_find_candidates, threshold)
    candidates = map_groups(
        operands, _TILE_PAIR_KEYS, find_candidates, "low long, high long, node long"
    )
    verify = partial(_verify_candidates, threshold)
    output_schema = "node long, partners long, root long"
    return materialize(
        map_groups(
            candidates.join(tiled_df, "node"), _TILE_PAIR_KEYS, verify, output_schema
        )
    )


def _assign_tiles(
    distinct_df: DataFrame, threshold: float, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vectors with their ``tile``, and the tile pairs (``low``, ``high``) to compare."""
    spark = distinct_df.sparkSession
    centroids = _fit_centroids(distinct_df, tile_rows)

    def assign_cells(vectors: pa.Array) -> pa.Array:
        # Vectors whose dimension differs from the centroids' get one negative cell id per dimension.
        dims = vectors.value_lengths().to_numpy()
        cells, angles = -dims, np.zeros(len(dims))
        if (dim_matches := dims == centroids.shape[1]).any():
            cosines = (
                _normalize_vectors(arrays.lists_to_matrix(vectors.filter(dim_matches)))
                @ centroids.T
            )
            cells[dim_matches], angles[dim_matches] = cosines.argmax(axis=1), _angle(
                cosines.max(axis=1)
            )
        return pa.StructArray.from_arrays(
            [pa.array(cells), pa.array(angles)], ["cell", "angle"]
        )

    assignment = F.arrow_udf(assign_cells, "struct<cell: int, angle: double>")("vector")
    assigned_df = materialize(distinct_df.select("*", F.inline(F.array(assignment))))
    cell_stats = (
        assigned_df.groupBy("cell")
        .agg(F.count("*"), F.max("angle"))
        .toArrow()
        .sort_by("cell")
    )
    cells, sizes, radii = (column.to_numpy() for column in cell_stats.columns)
    tile_offsets = arrays.lengths_to_offsets(-(-sizes // tile_rows))
    first_tile = tile_offsets[:-1]
    last_tile = tile_offsets[1:] - 1

    is_near = np.eye(len(cells), dtype=bool)
    centroid_cells = np.flatnonzero(cells >= 0)
    cone_axes = centroids[cells[centroid_cells]]
    cone_radii = radii[centroid_cells]
    gaps = _angle(cone_axes @ cone_axes.T) - cone_radii - cone_radii[:, None]
    is_near[np.ix_(centroid_cells, centroid_cells)] |= (
        gaps <= math.acos(threshold) + _TOLERANCE
    )
    left, right = np.nonzero(np.triu(is_near))
    tile_ranges = pa.table(
        {
            "a": first_tile[left],
            "b": last_tile[left],
            "c": first_tile[right],
            "d": last_tile[right],
        }
    )
    tile_pairs = (
        spark.createDataFrame(tile_ranges)
        .selectExpr("explode(sequence(a, b)) AS low", "c", "d")
        .repartition("low")
        .selectExpr("low", "explode(sequence(greatest(c, low), d)) AS high")
    )

    cell_tiles = spark.createDataFrame(
        pa.table({"cell": cells, "first": first_tile, "last": last_tile})
    )
    tile = F.expr("first + pmod(xxhash64(node), last - first + 1)").alias("tile")
    tiled_df = assigned_df.join(F.broadcast(cell_tiles), "cell").select(
        "node", "copies", "vector", tile
    )
    return tiled_df, tile_pairs


def _fit_centroids(distinct_df: DataFrame, tile_rows: int) -> np.ndarray:
    """Fit spherical k-means on a bounded sample of the vectors with the most common dimension."""
    dim_counts = distinct_df.groupBy(F.size("vector").alias("length")).count()
    most_common = dim_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return np.empty((0, 0))
    dim, count = most_common
    same_dim_df = distinct_df.filter(F.size("vector") == dim).orderBy(
        F.xxhash64("node")
    )
    sample = same_dim_df.limit(
        min(SAMPLE_ROWS, math.ceil(SAMPLE_COMPONENTS / dim))
    ).select("vector")
    unit_vectors = _normalize_vectors(
        arrays.lists_to_matrix(sample.toArrow()["vector"])
    )
    centroids = unit_vectors[
        : min(MAX_CELLS, math.ceil(count / (2 * tile_rows)))
    ].copy()
    for _ in range(8):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = _normalize_vectors(sums[is_nonzero])
    return centroids


def _pack_tile(tile: pa.Table) -> Sequence:
    codes, scales, errors = QuantisedVectors.of(arrays.lists_to_matrix(tile["vector"]))
    return (
        tile["tile"][:1],
        [tile["node"].to_numpy()],
        [codes.tobytes()],
        [scales],
        [errors],
    )


def _find_candidates(threshold: float, tiles: pa.Table) -> Sequence:
    """Return the nodes that may have a near-duplicate within one packed tile or across two."""
    nodes, scales, errors = (
        [row.values.to_numpy() for row in tiles[name]]
        for name in ("nodes", "scales", "errors")
    )
    operands = [
        QuantisedVectors(
            np.frombuffer(codes, np.int8).reshape(len(scale), -1), scale, error
        )
        for codes, scale, error in zip(
            tiles["codes"].to_pylist(), scales, errors, strict=True
        )
    ]
    is_candidate = [np.zeros(len(tile_nodes), bool) for tile_nodes in nodes]
    for left, right in operands[0].possible_pairs(operands[-1], threshold):
        is_candidate[0][left] = is_candidate[-1][right] = True
    candidates = np.concatenate(nodes)[np.concatenate(is_candidate)]
    return (
        *(pa.repeat(tiles[name][0], len(candidates)) for name in _TILE_PAIR_KEYS),
        candidates,
    )


def _verify_candidates(threshold: float, candidates: pa.Table) -> Sequence:
    """Verify candidate pairs in double precision; reduce the links to degrees and spanning trees."""
    candidates = candidates.sort_by("tile")
    tiles, nodes, copies = (
        candidates[name].to_numpy() for name in ("tile", "node", "copies")
    )
    vectors = _rescale_vectors(arrays.lists_to_matrix(candidates["vector"]))
    norms = np.linalg.norm(vectors, axis=1)
    split = int(np.searchsorted(tiles, tiles[-1]))
    high_tile = QuantisedVectors.of(vectors[split:])
    low_tile = QuantisedVectors.of(vectors[:split]) if split else high_tile

    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in low_tile.possible_pairs(high_tile, threshold):
        right = right + split
        run_starts = np.flatnonzero(arrays.is_run_start(left))
        by_row = zip(left[run_starts], np.split(right, run_starts[1:]), strict=True)
        products = np.concatenate(
            [vectors[other_rows] @ vectors[row] for row, other_rows in by_row]
        )
        is_linked = products / (norms[left] * norms[right]) >= threshold
        left, right = left[is_linked], right[is_linked]
        np.add.at(degrees, left, copies[right])
        np.add.at(degrees, right, copies[left])
        roots = union_components(roots, left, right)
    linked_rows = np.flatnonzero(degrees)
    return nodes[linked_rows], degrees[linked_rows], nodes[roots[linked_rows]]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two, so its norm cannot overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
