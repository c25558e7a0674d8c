"""Corpus-wide counts of id pairs, stored as dense vectors indexed by a minimal perfect hash.

Distinct pairs are sharded by their second id, and each shard's hash is built in its own task. The
number of pairs per id is bounded by the size of the other vocabulary, which prevents hot shards.
Each task then accumulates its partial counts into one dense vector per shard, and the vectors are
summed by tree aggregation. Shards are broadcast in waves with a bounded number of pairs,
regardless of the total.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from vitalframe.functions import named_exprs
from vitalframe.llm.frames import (
    group_without_coalescing,
    get_shuffle_partitions,
    materialize,
)
from vitalframe.llm.perfect_hash import ABSENT, PerfectHash

# Each pair takes 21 bytes in a broadcast.
PAIRS_PER_WAVE = 1 << 23
PAIRS_PER_SHARD = 1 << 18
FAN_IN = 16

_ID_BITS = 32
_SECOND_ID_MASK = 2**_ID_BITS - 1
_COUNT_VECTOR_SCHEMA = "shard long, node long, counts array<long>"


def encode_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    """Encode each pair of ids as a single 64-bit key."""
    return a_ids.astype(np.int64) << _ID_BITS | b_ids


class ShardWave(NamedTuple):
    """An in-memory subset of the shards. All other shards have empty tables in ``hashed``."""

    hashed: PerfectHash
    counts: np.ndarray | None = None
    is_best: np.ndarray | None = None

    def shards(self, pairs: np.ndarray) -> np.ndarray:
        """Return the shard id of each pair."""
        return (pairs & _SECOND_ID_MASK) % (len(self.hashed.bounds) - 1)

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's count and whether it is the highest count for its second id.

        Missing pairs get 0 and False.
        """
        slots = self.hashed.slots(pairs, self.shards(pairs))
        found = slots != ABSENT
        counts = np.zeros(len(pairs), np.int64)
        is_best = np.zeros(len(pairs), bool)
        counts[found], is_best[found] = (
            self.counts[slots[found]],
            self.is_best[slots[found]],
        )
        return counts, is_best


@dataclass(frozen=True)
class PairCounts:
    """Materialized shards, each with its ``keys``, ``pilots``, ``counts`` and ``is_best``.

    ``sizes`` holds the number of pairs per shard and is the only data kept on the driver.
    """

    shards: DataFrame
    sizes: tuple[int, ...]
    wave_pairs: int

    @classmethod
    def of(cls, tallies: DataFrame, wave_pairs: int = PAIRS_PER_WAVE) -> "PairCounts":
        """Sum the ``count`` column of ``tallies`` by ``pair``, a key from ``encode_pair_keys``."""
        tallies = materialize(tallies, "pair-tallies")
        index = cls(
            *_hash_shards(tallies, min(PAIRS_PER_SHARD, wave_pairs)), wave_pairs
        )
        leaves = [
            materialize(_build_count_vectors(tallies, wave), "pair-vectors")
            for wave in index.waves()
        ]
        totals = _tree_sum(reduce(DataFrame.unionByName, leaves)).drop("node")
        with_counts = index.shards.join(totals.hint("shuffle_hash"), "shard")
        return replace(
            index, shards=materialize(_flag_best_pairs(with_counts), "pair-counts")
        )

    def waves(self) -> Iterator[Broadcast]:
        """Yield one or more ``ShardWave`` broadcasts. Advancing unpersists the previous one."""
        wave_ids = np.cumsum([0, *self.sizes[:-1]]) // self.wave_pairs
        sc = self.shards.sparkSession.sparkContext
        broadcast = None
        for wave_id in np.unique(wave_ids):
            if broadcast:
                broadcast.unpersist()
            first, last = np.flatnonzero(wave_ids == wave_id)[[0, -1]]
            wave_shards = (
                self.shards.filter(f"shard BETWEEN {first} AND {last}")
                .toArrow()
                .sort_by("shard")
            )
            keys, pilots, *value_arrays = (
                column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
                for column in wave_shards.drop_columns("shard").columns
            )
            perfect_hash = PerfectHash.side_by_side(
                keys, pilots, (wave_ids == wave_id) * self.sizes
            )
            broadcast = sc.broadcast(ShardWave(perfect_hash, *value_arrays))
            yield broadcast

    def rows(self) -> DataFrame:
        """Return one row per pair: ``a_id``, ``b_id``, ``count`` and ``is_best`` for its b_id."""
        return self.shards.selectExpr(
            "inline(arrays_zip(keys, counts, is_best))"
        ).selectExpr(
            f"int(shiftright(keys, {_ID_BITS})) AS a_id",
            f"int(keys & {_SECOND_ID_MASK}) AS b_id",
            "counts AS count",
            "is_best",
        )


def _hash_shards(
    tallies: DataFrame, pairs_per_shard: int
) -> tuple[DataFrame, tuple[int, ...]]:
    pairs = materialize(tallies.select("pair").distinct(), "pairs")
    n_shards = max(get_shuffle_partitions(pairs), -(-pairs.count() // pairs_per_shard))

    def build_hash(shard: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        perfect_hash = PerfectHash.of(rows["pair"].to_numpy())
        return pa.table(
            {
                "shard": shard,
                "keys": [perfect_hash.keys],
                "pilots": [perfect_hash.pilots],
            }
        )

    sharded = pairs.withColumns(
        named_exprs(shard=f"(pair & {_SECOND_ID_MASK}) % {n_shards}")
    )
    schema = "shard long, keys array<long>, pilots array<int>"
    shards = materialize(
        group_without_coalescing(sharded, "shard").applyInArrow(build_hash, schema),
        "pair-hashes",
    )
    sizes = dict(shards.selectExpr("shard", "size(pilots)").collect())
    return shards, tuple(sizes.get(shard, 0) for shard in range(n_shards))


def _build_count_vectors(tallies: DataFrame, broadcast: Broadcast) -> DataFrame:
    """Build the aggregation tree's leaves: a slot-indexed count vector per task and wave shard."""

    def scatter_add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wave, node = broadcast.value, None
        sizes = np.diff(wave.hashed.bounds)
        counts = np.zeros(len(wave.hashed.keys), np.int64)
        for batch in batches:
            pairs = batch["pair"].to_numpy()
            node = batch["node"][0].as_py()
            shards = wave.shards(pairs)
            in_wave = sizes[shards] > 0
            slots = wave.hashed.slots(pairs[in_wave], shards[in_wave])
            if (slots == ABSENT).any():
                raise RuntimeError("a tallied pair is missing from its perfect hash")
            np.add.at(counts, slots, batch["count"].to_numpy()[in_wave])
        for shard, vector in enumerate(np.split(counts, wave.hashed.bounds[1:-1])):
            if vector.any():
                yield pa.record_batch(
                    {"shard": [shard], "node": [node], "counts": [vector]}
                )

    return tallies.withColumns(named_exprs(node="spark_partition_id()")).mapInArrow(
        scatter_add, _COUNT_VECTOR_SCHEMA
    )


def _tree_sum(vectors: DataFrame) -> DataFrame:
    """Reduce to one vector per shard, summing at most ``FAN_IN`` vectors at a time in any task."""

    def sum_vectors(siblings: pa.Table) -> pa.Table:
        flat_counts = siblings["counts"].combine_chunks().flatten().to_numpy()
        total = flat_counts.reshape(len(siblings), -1).sum(axis=0)
        return (
            siblings[:1]
            .drop_columns("counts")
            .append_column("counts", pa.array([total]))
        )

    max_node = vectors.selectExpr("max(node)").first()[0]
    while max_node:
        parents = vectors.withColumns(named_exprs(node=f"node DIV {FAN_IN}"))
        vectors = parents.groupBy("shard", "node").applyInArrow(
            sum_vectors, _COUNT_VECTOR_SCHEMA
        )
        max_node //= FAN_IN
    return vectors


def _flag_best_pairs(shards: DataFrame) -> DataFrame:
    """Add ``is_best``. Pairs with the same second id share a shard, so no shuffle is needed."""

    def flag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = []
            for keys, counts in zip(batch["keys"], batch["counts"], strict=True):
                b_ids = keys.values.to_numpy() & _SECOND_ID_MASK
                counts = counts.values.to_numpy()
                max_counts = np.zeros(b_ids.max() + 1, np.int64)
                np.maximum.at(max_counts, b_ids, counts)
                flags.append(counts == max_counts[b_ids])
            yield batch.append_column("is_best", pa.array(flags, pa.list_(pa.bool_())))

    return shards.mapInArrow(
        flag_batches, f"{shards.schema.toDDL()}, is_best array<boolean>"
    )
