"""Near-duplicate vector detection with int8 candidate filtering and double-precision verification.

Identical vectors are deduplicated into one point, and nearby points are partitioned into blocks.
Each block's int8 codes are stored once, with a spherical cap that bounds all its vectors. A pair of
blocks (a tile) is pruned if their caps are too far apart. Within a tile, an upper bound on cosine
similarity rules out nearly every pair, and full vectors are joined only for the candidates. Neither
bound has false negatives, so the result matches an all-pairs comparison. A tile returns one row per
linked point rather than one per pair.

Tiles are processed in waves, each of which shuffles a block a bounded number of times. Unless the
vectors are clustered, the number of waves is linear in the number of distinct vectors, and the
total work is quadratic.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalframe.functions import named_exprs, named
from vitalframe.llm.components import (
    connected_components,
    merge_labels,
    assign_components,
)
from vitalframe.llm.frames import (
    bounded_sample,
    group_without_coalescing,
    get_shuffle_partitions,
    materialize,
)
from vitalframe.llm.words import is_run_start
from vitalframe.operators.joins import salted_join
from vitalframe.sources.batch_tables import AppendTable
from vitalframe.sources.folders import create_work_folder

_IS_VALID_VECTOR = """coalesce(
    vec_id IS NOT NULL
    AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0),
    false)"""
# 128-bit join key that matches a row to its point without shuffling the vector.
_FINGERPRINT_EXPRS = {
    "hash": "xxhash64(vector)",
    "rehash": "xxhash64(size(vector), vector)",
}
_TILE_KEY = ("dims", "low", "high")
_BLOCK_KEY = ("dims", "block", "blocks")
_CHUNK_SCHEMA = "dims int, block long, blocks long, records binary"
_QUANTISED_BLOCK_SCHEMA = (
    f"{_CHUNK_SCHEMA}, cap struct<centre: array<double>, radius: double>"
)
_CANDIDATE_SCHEMA = "dims int, low long, high long, point long"
_TILE_LINK_SCHEMA = "point long, n_links long, node long, parent long"

# Parquet is read in batches of thousands of rows, so each block is split into small rows.
_STORED_ROW_BYTES = 8 << 10
# Blocks are not split below this size just to increase parallelism.
_MIN_EFFICIENT_BLOCK_ROWS = 4096
_STRIP_ROWS, _STRIP_COLUMNS = 256, 4096
# At or above this candidate density, one dense matrix product is faster than selecting the pairs.
_DENSITY_THRESHOLD = 0.25
# Allows for the few single-precision rounding errors in the bound, each below 2 ** -22.
_ROUNDING_TOLERANCE = 1e-5
# Allows for rounding errors in four angles, each the arc cosine of a double-precision sum.
_ANGLE_TOLERANCE = 1e-4


class Quantised(NamedTuple):
    """Unit vectors approximated as ``scales * codes``, with residual L2 norms in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, records: np.ndarray) -> "Quantised":
        """Build an instance from a structured array with matching field names."""
        return cls(*(records[name].copy() for name in cls._fields))

    def units(self) -> np.ndarray:
        """Dequantise the codes into approximate unit vectors."""
        return self.codes * self.scales[:, None]

    def cap(self) -> tuple[np.ndarray, float]:
        """Return the unit centre and angular radius of a cap bounding the unquantised vectors."""
        units = self.units()
        total = units.sum(axis=0)
        centre = total if np.linalg.norm(total) > _ROUNDING_TOLERANCE else units[0]
        centre = centre / np.linalg.norm(centre)
        return centre, math.acos(np.clip((units @ centre - self.errors).min(), -1, 1))

    def part(self, start: int, size: int) -> "Quantised":
        """Return a slice of up to ``size`` vectors, beginning at row ``start``."""
        return Quantised(*(field[start : start + size] for field in self))


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_bytes: int = 4 << 20,
    wave_steps: int = 4,
    n_pivots: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Only ``vec_id`` and ``embedding`` are read. Two rows are linked if their vectors have the same
    dimension and a cosine similarity of at least ``threshold``. ``n_links`` counts a row's direct
    links, ``component_id`` is the smallest id in its connected component, and ``kept`` marks the
    row with that id. A row has no links if its id is null, or if its vector is null, empty, zero or
    contains a null or non-finite value. Duplicate rows link to each other, and rows with the same
    id belong to the same component.

    Empty input produces empty output. A task holds two blocks, each at most about ``block_bytes``
    when quantised, and a wave shuffles a block at most ``2 * wave_steps`` times. A sample of
    ``n_pivots`` rows determines how points are assigned to blocks, but does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(
            f"a cosine threshold lies between -1 and 1, unlike {threshold}"
        )
    # Shuffle single-precision vectors as they are; the tasks upcast them losslessly.
    element_type = (
        "FLOAT"
        if dict(embeddings.dtypes).get("embedding") == "array<float>"
        else "DOUBLE"
    )
    rows = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id",
        f"CAST(embedding AS ARRAY<{element_type}>) AS vector",
    )
    valid_rows = rows.filter(_IS_VALID_VECTOR).withColumns(
        named_exprs(**_FINGERPRINT_EXPRS)
    )
    points = _deduplicate_vectors(valid_rows, n_pivots)
    blocked_points = _assign_blocks(points, block_bytes)
    candidates = _find_candidates(
        _build_quantised_blocks(blocked_points), threshold, wave_steps
    )
    tile_links = materialize(
        _verify_candidates(candidates, blocked_points, threshold), "tile-links"
    )

    degrees = points.join(
        tile_links.groupBy("point").agg(*named(near="sum(n_links)")), "point", "left"
    )
    degrees = degrees.selectExpr(
        *_FINGERPRINT_EXPRS,
        "vec_id AS first_copy",
        "coalesce(near, 0) + count - 1 AS n_links",
    )
    row_degrees = salted_join(
        valid_rows.drop("vector"), degrees, list(_FINGERPRINT_EXPRS), counts=points
    )
    row_degrees = materialize(row_degrees.drop(*_FINGERPRINT_EXPRS), "links")
    links = tile_links.select("node", "parent").union(
        row_degrees.select("vec_id", "first_copy")
    )
    invalid_rows = rows.filter(f"NOT {_IS_VALID_VECTOR}").selectExpr(
        "vec_id", "0L AS n_links"
    )
    all_rows = row_degrees.select("vec_id", "n_links").union(invalid_rows)
    return assign_components(all_rows, "vec_id", connected_components(links))


def quantise(vectors: np.ndarray) -> Quantised:
    """Normalise each vector and quantise it to int8, recording the exact quantisation error."""
    units = _rescale_vectors(vectors)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    scales = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scales[:, None]).astype(np.int8)
    return Quantised(
        codes, scales, np.linalg.norm(units - codes * scales[:, None], axis=1)
    )


def iter_candidate_pairs(
    left: Quantised, right: Quantised, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the pairs whose cosine similarity may reach ``threshold``, one matrix strip at a time,
    as left row indices, right row indices and a mask of the candidate pairs between them.

    If two unit vectors have errors of norm a and b, their dot product has an error of at most
    a + b + ab. Integer products are computed in a float type wide enough to represent them exactly,
    which is much faster in NumPy. Comparing a block with itself yields each pair once.
    """
    dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    for right_start in range(0, len(right.codes), _STRIP_COLUMNS):
        right_strip = right.part(right_start, _STRIP_COLUMNS)
        columns = right_strip.codes.astype(dtype).T
        column_scales = right_strip.scales.astype(dtype)
        right_rows = right_start + np.arange(len(right_strip.codes))
        max_error = right_strip.errors.max()
        for left_start in range(
            0, right_rows[-1] if left is right else len(left.codes), _STRIP_ROWS
        ):
            codes, scales, errors = left.part(left_start, _STRIP_ROWS)
            products = codes.astype(dtype) @ columns
            products *= column_scales
            cutoffs = threshold - _ROUNDING_TOLERANCE - errors
            hits = np.flatnonzero(
                products.max(axis=1) * scales + (1 + errors) * max_error >= cutoffs
            )
            bounds = products[hits] * scales[hits, None] + np.outer(
                1 + errors[hits], right_strip.errors
            )
            left_rows = left_start + hits
            pair_mask = bounds >= cutoffs[hits, None]
            if left is right:
                pair_mask &= left_rows[:, None] < right_rows
            left_mask = pair_mask.any(axis=1)
            right_mask = pair_mask.any(axis=0)
            if left_mask.any():
                yield left_rows[left_mask], right_rows[right_mask], pair_mask[
                    left_mask
                ].compress(right_mask, axis=1)


def _meets_cosine_threshold(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the candidate pairs whose full-precision cosine reaches ``threshold``."""
    if pair_mask.mean() >= _DENSITY_THRESHOLD:
        products = left @ right.T
    else:
        products = np.zeros(pair_mask.shape)
        for row, vector, row_mask in zip(products, left, pair_mask, strict=True):
            row[row_mask] = right[row_mask] @ vector
    products /= np.sqrt(np.outer(np.vecdot(left, left), np.vecdot(right, right)))
    return pair_mask & (products >= threshold)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which preserves cosines and keeps squares finite."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64, copy=False).reshape(len(table), -1)


def _record(dims: int) -> np.dtype:
    """Return the structured dtype used to serialise a quantised point."""
    return np.dtype(
        [("point", "i8"), ("codes", "i1", (dims,)), ("scales", "f8"), ("errors", "f8")]
    )


def _group_by_dimension(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each distinct ``vector`` dimension with its row indices and vectors."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    for dims in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == dims)
        yield dims, indices, _to_matrix(rows.take(indices))


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order the pivots greedily so that each is followed by its nearest unvisited neighbour."""
    cosines, order = pivots @ pivots.T, [0]
    for _ in pivots[1:]:
        cosines[:, order[-1]] = -np.inf
        order.append(cosines[order[-1]].argmax())
    return pivots[order]


def _cell(usable: DataFrame, n_pivots: int) -> Column:
    """Return each vector's nearest index in the ordered pivots, or 0 if none has its dimension."""
    sample = bounded_sample(
        usable.select("vec_id", "vector"), n_pivots, "vec_id"
    ).toArrow()
    pivots = {
        dims: _order_by_nearest_neighbour(quantise(vectors).units().astype(np.float32))
        for dims, _, vectors in _group_by_dimension(sample)
    }

    @F.arrow_udf("int")
    def find_nearest_pivot(vector: pa.Array) -> pa.Array:
        cells = np.zeros(len(vector), np.int32)
        for dims, indices, vectors in _group_by_dimension(pa.table({"vector": vector})):
            if dims in pivots:
                cells[indices] = (
                    _rescale_vectors(vectors).astype(np.float32) @ pivots[dims].T
                ).argmax(1)
        return pa.array(cells)

    return find_nearest_pivot("vector")


def _deduplicate_vectors(usable: DataFrame, n_pivots: int) -> DataFrame:
    """Return each distinct vector with its ``point``, ``dims``, ``cell``, ``count`` and min id."""
    aggregates = named(vec_id="min(vec_id)", count="count(1)")
    points = usable.groupBy(*_FINGERPRINT_EXPRS, "vector").agg(*aggregates)
    point_columns = named_exprs(
        point="monotonically_increasing_id()", dims="size(vector)"
    )
    return materialize(
        points.withColumns(point_columns | {"cell": _cell(usable, n_pivots)}), "points"
    )


def _assign_blocks(points: DataFrame, block_bytes: int) -> DataFrame:
    """Add each point's ``block`` and the total number of ``blocks`` for its dimension.

    Cells are concatenated in order and split into equal blocks, so a large cell spans several.
    """
    blocks_for_memory = f"ceil(total * (dims + {_record(0).itemsize}) / {block_bytes})"
    blocks_for_two_tiles_per_task = math.isqrt(4 * get_shuffle_partitions(points))
    blocks_for_parallelism = f"least(ceil(total / {_MIN_EFFICIENT_BLOCK_ROWS}), {blocks_for_two_tiles_per_task})"
    offset_columns = named_exprs(
        total="sum(crowd) OVER (PARTITION BY dims)",
        before="sum(crowd) OVER (PARTITION BY dims ORDER BY cell) - crowd",
    )
    # Small enough to broadcast: at most one cell per pivot, plus one per distinct dimension.
    cells = (
        points.groupBy("dims", "cell")
        .agg(*named(crowd="count(1)"))
        .withColumns(offset_columns)
    )
    cells = cells.withColumns(
        named_exprs(blocks=f"greatest({blocks_for_memory}, {blocks_for_parallelism})")
    )
    return points.join(F.broadcast(cells), ["dims", "cell"]).withColumns(
        named_exprs(block="(before + pmod(xxhash64(point), crowd)) * blocks DIV total")
    )


def _quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Quantise points before the shuffle, yielding one ``records`` row per batch and block."""

    def pack_records(chunk: pa.Table) -> bytes:
        vectors = _to_matrix(chunk)
        fields = [chunk["point"].to_numpy(), *quantise(vectors)]
        return np.rec.fromarrays(fields, _record(vectors.shape[1])).tobytes()

    for batch in batches:
        rows = pa.table(batch).sort_by([("dims", "ascending"), ("block", "ascending")])
        starts = np.flatnonzero(
            is_run_start(rows["dims"].to_numpy(), rows["block"].to_numpy())
        )
        records = [
            pack_records(rows[start:end])
            for start, end in pairwise([*starts, len(rows)])
        ]
        block_keys = rows.select(_BLOCK_KEY).take(starts)
        yield from block_keys.append_column(
            "records", pa.array(records, pa.binary())
        ).to_batches()


def _unpack_records(chunks: pa.Table) -> np.ndarray:
    dims = chunks["dims"][0].as_py()
    return np.frombuffer(b"".join(chunks["records"].to_pylist()), _record(dims))


def _build_quantised_blocks(points: DataFrame) -> DataFrame:
    """Materialize each block's ``records`` as small rows, with its ``cap`` on the first row."""

    def build_block(chunks: pa.Table) -> pa.Table:
        records = _unpack_records(chunks)
        centre, radius = Quantised.of(records).cap()
        records_per_row = max(_STORED_ROW_BYTES // records.itemsize, 1)
        rows = [
            records[i : i + records_per_row].tobytes()
            for i in range(0, len(records), records_per_row)
        ]
        caps = [{"centre": centre.tolist(), "radius": radius}] + [None] * (
            len(rows) - 1
        )
        block_keys = chunks.select(_BLOCK_KEY).take(np.zeros(len(rows), int))
        return block_keys.append_column("records", [rows]).append_column("cap", [caps])

    chunks = points.select(*_BLOCK_KEY, "point", "vector").mapInArrow(
        _quantise_batches, _CHUNK_SCHEMA
    )
    return materialize(
        group_without_coalescing(chunks, "dims", "block").applyInArrow(
            build_block, _QUANTISED_BLOCK_SCHEMA
        ),
        "codes",
    )


def _tiles(coded: DataFrame, steps: range, threshold: float) -> DataFrame:
    """Pair each block with those at the ring offsets in ``steps``, pruning pairs by cap distance.

    Offsets up to half the ring cover every pair of blocks once. The angle between vectors in two
    caps is at least the angle between the centres minus both radii.
    """
    caps = coded.filter("cap IS NOT NULL").select(*_BLOCK_KEY, "cap")
    block_pairs = (
        caps.withColumns(
            named_exprs(step=f"explode(sequence({steps[0]}, {steps[-1]}))")
        )
        .filter("2 * step < blocks OR 2 * step = blocks AND block < step")
        .withColumns(named_exprs(other="(block + step) % blocks"))
    )
    products = "zip_with(cap.centre, far.centre, (a, b) -> a * b)"
    centre_angle = (
        f"acos(least(greatest(aggregate({products}, 0D, (a, b) -> a + b), -1), 1))"
    )
    max_angle = math.acos(threshold) + _ANGLE_TOLERANCE
    return (
        block_pairs.join(
            caps.selectExpr("dims", "block AS other", "cap AS far"), ["dims", "other"]
        )
        .filter(f"{centre_angle} - cap.radius - far.radius <= {max_angle}D")
        .selectExpr(
            "dims", "least(block, other) AS low", "greatest(block, other) AS high"
        )
    )


def _find_candidates(coded: DataFrame, threshold: float, wave_steps: int) -> DataFrame:
    """Return the points that may have a link in each tile, writing out the results of each wave."""

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        block_ids = tile["block"].to_numpy()
        blocks = [
            _unpack_records(tile.filter(block_ids == block))
            for block in np.unique(block_ids)
        ]
        quantised = [Quantised.of(block) for block in blocks]
        masks = [np.zeros(len(block), bool) for block in blocks]
        for left_rows, right_rows, _ in iter_candidate_pairs(
            quantised[0], quantised[-1], threshold
        ):
            masks[0][left_rows] = masks[-1][right_rows] = True
        candidates = np.concatenate([block["point"] for block in blocks])[
            np.concatenate(masks)
        ]
        tile_keys = tile.select(_TILE_KEY).take(np.zeros(len(candidates), int))
        return tile_keys.append_column("point", pa.array(candidates))

    spark = coded.sparkSession
    candidate_table = AppendTable(
        spark,
        create_work_folder(spark, "suspects"),
        StructType.fromDDL(_CANDIDATE_SCHEMA),
    )
    steps = range(coded.selectExpr("coalesce(max(blocks), 0) DIV 2 + 1").first()[0])
    for wave_start in steps[::wave_steps]:
        tiles = _tiles(coded, steps[wave_start : wave_start + wave_steps], threshold)
        tile_blocks = tiles.withColumns(
            named_exprs(block="explode(array_distinct(array(low, high)))")
        )
        tile_records = coded.select("dims", "block", "records").join(
            tile_blocks, ["dims", "block"]
        )
        candidate_table.append(
            wave_start,
            group_without_coalescing(tile_records, *_TILE_KEY).applyInArrow(
                find_tile_candidates, _CANDIDATE_SCHEMA
            ),
        )
    return candidate_table.read()


def _verify_candidates(
    suspects: DataFrame, points: DataFrame, threshold: float
) -> DataFrame:
    """Return each linked point's link count and an edge to its local component root, per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        vectors = _rescale_vectors(_to_matrix(tile))
        block_ids, counts, ids = (
            tile[name].to_numpy() for name in ("block", "count", "vec_id")
        )
        block_rows = [
            np.flatnonzero(block_ids == block) for block in np.unique(block_ids)
        ]
        quantised = [quantise(vectors[indices]) for indices in block_rows]
        n_links = np.zeros(len(tile), np.int64)
        labels = np.arange(len(tile))
        for left_rows, right_rows, pair_mask in iter_candidate_pairs(
            quantised[0], quantised[-1], threshold
        ):
            a = block_rows[0][left_rows]
            b = block_rows[-1][right_rows]
            is_linked = _meets_cosine_threshold(
                vectors[a], vectors[b], pair_mask, threshold
            )
            n_links[a] += np.einsum("ij,j->i", is_linked, counts[b])
            n_links[b] += np.einsum("ij,i->j", is_linked, counts[a])
            a_indices, b_indices = np.nonzero(
                is_linked & (labels[a, None] != labels[b])
            )
            labels = merge_labels(labels, a[a_indices], b[b_indices])
        min_ids = ids.copy()
        np.minimum.at(min_ids, labels, ids)
        columns = {
            "point": tile["point"],
            "n_links": n_links,
            "node": ids,
            "parent": min_ids[labels],
        }
        return pa.table(columns).filter(n_links > 0)

    candidate_vectors = suspects.join(
        points.select("point", "block", "count", "vec_id", "vector"), "point"
    )
    return group_without_coalescing(candidate_vectors, *_TILE_KEY).applyInArrow(
        verify_tile, _TILE_LINK_SCHEMA
    )
