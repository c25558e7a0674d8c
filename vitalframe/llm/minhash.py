"""Near-duplicate detection with one-permutation MinHash, LSH banding and star candidate graphs.

1. A single pass sketches every document. Documents with identical shingle sets are linked
   immediately, and only one representative goes on to the next step.
2. Every member of an LSH bucket is paired with the bucket's smallest id, its hub, forming a star.
   A document therefore has at most one candidate edge per band, regardless of bucket size.
3. Each task receives the full shingle sets of one star. It verifies members against the hub and
   compares those that fail with the other members, so a dissimilar hub causes no missed links.
4. A star too large for one task is verified in partitions. If it then spans several components,
   the members that could still link to another one are compared across partitions, in tiles.

Tasks return one edge per merged document rather than all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, named
from vitalframe.llm.components import (
    connected_components,
    merge_labels,
    assign_components,
)
from vitalframe.llm.frames import (
    group_without_coalescing,
    select_ids_and_texts,
    look_up,
    nest,
    materialize,
    unnest,
)
from vitalframe.llm.words import (
    RollingHasher,
    sizes_to_offsets,
    ragged_range,
    is_run_start,
    mix64,
    split_words,
    text_slices,
)

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold, LSH and partitioning settings for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive
    words is at least ``threshold``. Each band has ``band_rows`` values, and the number of bands is
    chosen so that a pair exactly at the threshold shares no bucket with probability at most
    ``miss_rate``. Each partition of a star holds about ``part_documents`` documents or
    ``part_shingles`` shingles, whichever limit is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-5
    part_documents: int = 1024
    part_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold and miss_rate must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-self.threshold**self.band_rows)
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and denominator, so that boundary comparisons are exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Only ``doc_id`` and ``text`` are read. ASCII letters are lowercased. A text shorter than a
    shingle counts as one shingle; a text that is null or has no words has none and is never linked.
    ``component_id`` is the smallest id in the connected component, and that document is the one
    ``kept``. Rows that share an id are treated as one document with the union of their links. A row
    with a null id is unlinked and kept. Texts are never truncated, and an empty input gives an
    empty result.
    """
    texts = select_ids_and_texts(documents)
    sketches = _compute_sketches(texts, settings)
    components = _find_components(texts, sketches, settings)
    return assign_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all columns and one row per non-null id.

    Duplicate ids are detected in the ``near_duplicates`` output, so only their texts are shuffled
    to choose a row.
    """
    assignments = near_duplicates(documents, settings).filter("doc_id IS NOT NULL")
    id_counts = assignments.groupBy("doc_id", "kept").count()
    flagged_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").drop("count"), "surplus-ids"
    )
    n_flagged, n_repeated = flagged_ids.selectExpr("count(1)", "count_if(kept)").first()
    rows = nest(documents, doc_id=F.col("doc_id"))
    rows_with_id = rows.filter("doc_id IS NOT NULL")
    kept_rows = look_up(
        rows_with_id, flagged_ids, ["doc_id"], "anti", at_most=n_flagged
    )
    if n_repeated:
        repeated_rows = look_up(
            rows_with_id,
            flagged_ids.filter("kept"),
            ["doc_id"],
            "semi",
            at_most=n_repeated,
        )
        deduplicated = repeated_rows.groupBy("doc_id").agg(
            *named(row="min_by(row, xxhash64(row.text))")
        )
        kept_rows = kept_rows.unionByName(deduplicated)
    return unnest(kept_rows.unionByName(rows.filter("doc_id IS NULL")))


def hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(texts, lower_ascii=True)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    text_indices, positions = ragged_range(shingle_counts)
    hashes = RollingHasher(words.hashes())(
        words.first[text_indices] + positions, widths[text_indices]
    )
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(shingle_counts))[:-1])
    return [text_hashes[is_run_start(text_hashes)] for text_hashes in sorted_hashes]


class OnePermutationHasher:
    """One-permutation hashing with optimal densification (Shrivastava, 2017).

    The hash range is split into bins, and each bin keeps its minimum hash. An empty bin probes the
    others in its own random order, which is the same for all documents, and copies the first
    non-empty one. The probability that two sets agree in a given bin is their Jaccard similarity.
    """

    def __init__(self, bins: int) -> None:
        self._floors = np.array([(i << 64) // bins for i in range(bins)], np.uint64)
        random_keys = mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
            bins, bins
        )
        np.fill_diagonal(random_keys, 0)
        # Entry [d, b] is the rank of source bin d in the probe order of bin b, encoded as
        # rank * bins + d so that d can be recovered modulo bins.
        probe_ranks = random_keys.argsort(axis=0).argsort(axis=0)
        self._probes = (probe_ranks * bins + np.arange(bins)[:, None]).astype(np.int32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, one value per bin, of a sorted, non-empty set of hashes."""
        bin_starts = np.searchsorted(shingles, self._floors)
        is_non_empty = bin_starts < np.append(bin_starts[1:], len(shingles))
        return shingles[
            bin_starts[self._probes[is_non_empty].min(axis=0) % len(bin_starts)]
        ]


def cluster_by_jaccard(
    shingle_sets: list[np.ndarray], threshold_ratio: tuple[int, int]
) -> np.ndarray:
    """Label each set with the index of the first set in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``threshold_ratio``. The first set
    is compared with all others, and each later one only with those still in a different cluster.
    Sets are stored as bitsets over the shingles that occur in more than one set.
    """
    numerator, denominator = threshold_ratio
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    bit_indices = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]
    bitsets = np.zeros(
        (len(shingle_sets), bit_indices.max(initial=0) // 64 + 1), np.uint64
    )
    np.add.at(
        bitsets.ravel(),
        set_indices * bitsets.shape[1] + bit_indices // 64,
        1 << bit_indices.view("u8") % 64,
    )

    labels = np.arange(len(shingle_sets))
    n_shared = np.bincount(set_indices, minlength=len(shingle_sets))
    pending = np.flatnonzero(denominator * n_shared >= numerator * sizes)
    while len(pending):
        pivot, pending = pending[0], pending[1:]
        candidates = pending[labels[pending] != labels[pivot]]
        if not len(candidates):
            break
        nonzero_cols = np.flatnonzero(bitsets[pivot])
        intersections = np.bitwise_count(
            bitsets[np.ix_(candidates, nonzero_cols)] & bitsets[pivot, nonzero_cols]
        ).sum(1, np.int64)
        unions = sizes[candidates] + sizes[pivot] - intersections
        matches = candidates[denominator * intersections >= numerator * unions]
        labels = merge_labels(labels, matches, np.full(len(matches), pivot))
    return labels


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each document's shingle count, 128-bit set fingerprint and LSH bucket per band."""
    bands = settings.bands
    band_rows = settings.band_rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = OnePermutationHasher(bands * band_rows)
        multipliers = mix64(np.arange(1, bands * band_rows + 1, dtype=np.uint64)) | 1
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                shingle_sets = hash_shingles(
                    batch["text"][chunk], settings.shingle_words
                )
                signatures = np.zeros((len(shingle_sets), bands * band_rows), np.uint64)
                for signature, shingles in zip(signatures, shingle_sets, strict=True):
                    if len(shingles):
                        signature[:] = hasher.signature(shingles)
                buckets = (
                    (signatures * multipliers)
                    .reshape(-1, bands, band_rows)
                    .sum(2)
                    .view(np.int64)
                )
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
                }
                yield pa.record_batch(columns)

    return materialize(texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA), "sketches")


def _find_components(
    texts: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = _assign_hubs(
        valid_sketches.select("doc_id", "fingerprint"), "fingerprint"
    )
    exact_duplicates = materialize(exact_duplicates.filter("doc_id <> hub"), "copies")
    representatives = look_up(
        valid_sketches,
        exact_duplicates,
        ["doc_id", "fingerprint"],
        "anti",
        at_most=exact_duplicates.count(),
    )
    doc_buckets = representatives.selectExpr(
        "doc_id", "n_shingles", "explode(buckets) AS bucket"
    )
    candidate_edges = materialize(
        _assign_hubs(doc_buckets, "bucket").drop("bucket").distinct(), "spokes"
    )
    n_edges = candidate_edges.count()
    candidate_texts = look_up(
        texts, candidate_edges.select("doc_id"), ["doc_id"], "semi", at_most=n_edges
    )
    shingle_sets = _materialize_shingle_sets(candidate_texts, settings)

    star_sizes = candidate_edges.groupBy("hub").agg(
        *named(count="count(1)", parts=_part_count_expr("true", settings))
    )
    members = materialize(
        look_up(candidate_edges, star_sizes, ["hub"], at_most=n_edges), "stars"
    )
    partitions = members.selectExpr(
        "hub",
        "pmod(xxhash64(hub, doc_id), parts) AS tile",
        "explode(array(hub, doc_id)) AS doc_id",
    )
    verified_edges = _verify_candidates(partitions.distinct(), shingle_sets, settings)
    components = connected_components(
        verified_edges.union(exact_duplicates.select("doc_id", "hub"))
    )

    split_members = members.filter("parts > 1").select("hub", "doc_id", "n_shingles")
    if n_split_members := split_members.count():
        cross_candidates = _find_cross_component_candidates(
            split_members, n_split_members, components, shingle_sets, settings
        )
        if n_cross_candidates := cross_candidates.count():
            tiles = _build_cross_component_tiles(
                cross_candidates, n_cross_candidates, settings
            )
            return connected_components(
                components.union(_verify_candidates(tiles, shingle_sets, settings))
            )
    return components


def _assign_hubs(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a non-unique ``key``, adding each group's smallest id as ``hub``."""
    hubs = (
        df.groupBy(key)
        .agg(*named(hub="min(doc_id)", count="count(1)"))
        .filter("count > 1")
    )
    hubs = materialize(hubs, "hubs")
    return look_up(df, hubs, [key], at_most=hubs.count()).drop("count")


def _materialize_shingle_sets(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                shingle_sets = hash_shingles(
                    batch["text"][chunk], settings.shingle_words
                )
                shingle_lists = pa.array(
                    [hashes.view(np.int64) for hashes in shingle_sets],
                    pa.list_(pa.int64()),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "shingles": shingle_lists}
                )

    shingle_sets = texts.distinct().mapInArrow(
        shingle_batches, "doc_id long, shingles array<long>"
    )
    return materialize(shingle_sets.filter("size(shingles) > 0"), "shingles")


def _part_count_expr(condition: str, settings: MinHashSettings) -> str:
    """Build a SQL aggregate for the partition count needed by members matching ``condition``."""
    weight_expr = f"greatest(n_shingles, {math.ceil(settings.part_shingles / settings.part_documents)})"
    n_parts_expr = (
        f"ceil(sum(IF({condition}, {weight_expr}, 0)) / {settings.part_shingles})"
    )
    return f"least(count_if({condition}), {n_parts_expr})"


def _verify_candidates(
    tiles: DataFrame, shingle_sets: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return edges spanning the clusters of similar documents in each ``hub`` and ``tile``."""
    threshold_ratio = settings.ratio

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        shingle_lists = tile["shingles"].combine_chunks()
        split_points = sizes_to_offsets(shingle_lists.value_lengths().to_numpy())[1:-1]
        parents = ids[
            cluster_by_jaccard(
                np.split(shingle_lists.flatten().to_numpy(), split_points),
                threshold_ratio,
            )
        ]
        return pa.table(
            {"node": ids[ids != parents], "parent": parents[ids != parents]}
        )

    groups = group_without_coalescing(tiles.join(shingle_sets, "doc_id"), "hub", "tile")
    return groups.applyInArrow(verify_tile, "node long, parent long")


def _find_cross_component_candidates(
    members: DataFrame,
    n_members: int,
    components: DataFrame,
    shingle_sets: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return the members of multi-component stars that could link to another component.

    A member qualifies if enough of its shingles also occur in other components to reach the
    threshold, even when the union includes the unshared shingles of its best-case partner. This
    filter has no false negatives, and prunes the many documents that share a bucket only because of
    a common passage or template.
    """
    members = assign_components(members, "doc_id", components)
    component_aggs = named(
        count="count(1)", mixed="min(component_id) < max(component_id)"
    )
    mixed_stars = (
        members.groupBy("hub").agg(*component_aggs).filter("mixed").drop("mixed")
    )
    members = materialize(
        look_up(members, mixed_stars, ["hub"], at_most=n_members).drop("count"), "mixed"
    )
    if members.isEmpty():
        return members

    labels = members.select("doc_id", "component_id").distinct()
    shingles = look_up(shingle_sets, labels, ["doc_id"], at_most=n_members).selectExpr(
        "doc_id", "component_id", "size(shingles) AS size", "explode(shingles) AS hash"
    )
    shared_hashes = materialize(
        shingles.groupBy("hash").agg(*component_aggs).filter("mixed"), "common-shingles"
    )
    shared_shingles = look_up(
        shingles, shared_hashes, ["hash"], at_most=shared_hashes.count()
    )
    numerator, denominator = settings.ratio
    # "room" is the maximum number of unshared shingles a partner may have, and "own" is the
    # minimum number this member has.
    slack_expr = f"{denominator} * count DIV {numerator} - size"
    bound_aggs = named(room=f"max({slack_expr})", own="min(size - count)")
    doc_bounds = (
        shared_shingles.groupBy("doc_id", "size")
        .count()
        .groupBy("doc_id")
        .agg(*bound_aggs)
    )
    members = look_up(
        members, doc_bounds.filter("room >= 0"), ["doc_id"], at_most=n_members
    )
    members = materialize(members, "hopeful")
    min_unshared = members.groupBy("hub").agg(
        *named(count="count(1)", fewest="min(own)")
    )
    members = look_up(members, min_unshared, ["hub"], at_most=n_members).filter(
        "room >= fewest"
    )
    return materialize(members.drop("room", "own", "count", "fewest"), "unsettled")


def _build_cross_component_tiles(
    members: DataFrame, n_members: int, settings: MinHashSettings
) -> DataFrame:
    """Build tiles that pair each member outside a star's largest component with every member.

    Those members, flagged as ``stray``, occupy the first partitions. Partitions of the largest
    component are never paired with each other, so a huge cluster of near duplicates adds no
    pairwise cost of its own.
    """
    largest_aggs = named(
        main="max(struct(count, component_id)).component_id", count="sum(count)"
    )
    largest_components = (
        members.groupBy("hub", "component_id").count().groupBy("hub").agg(*largest_aggs)
    )
    members = look_up(members, largest_components, ["hub"], at_most=n_members).drop(
        "count"
    )
    members = materialize(
        members.withColumns(named_exprs(stray="component_id <> main")), "strays"
    )
    part_count_aggs = named(
        stray_parts=_part_count_expr("stray", settings),
        main_parts=_part_count_expr("NOT stray", settings),
    )
    star_sizes = (
        members.groupBy("hub")
        .agg(*named(count="count(1)"), *part_count_aggs)
        .filter("stray_parts > 0")
    )
    hash_expr = "xxhash64(hub, doc_id)"
    n_parts_expr = "(stray_parts + main_parts)"
    return (
        look_up(members, star_sizes, ["hub"], at_most=n_members)
        .selectExpr(
            "*",
            f"IF(stray, pmod({hash_expr}, stray_parts), stray_parts + pmod({hash_expr}, main_parts)) AS own",
            f"explode(sequence(0L, IF(stray, {n_parts_expr}, stray_parts) - 1)) AS other",
        )
        .selectExpr(
            "hub",
            f"least(own, other) * {n_parts_expr} + greatest(own, other) AS tile",
            "doc_id",
        )
    )
