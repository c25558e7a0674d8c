"""Bin-pack document pieces into training sequences with an island-model genetic algorithm.

Pieces are ranked by length and assigned to shards round-robin, so every shard has a bounded size
and the same length distribution as the corpus. Each shard is evolved on several islands, one Spark
group each. Between epochs, a shuffle migrates each island's best packing to the next island in a
ring. The search uses only lengths and bin indices; the best packing of each shard is then joined
back to the pieces.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, named
from vitalframe.llm.frames import group_without_coalescing, nest, materialize, unnest
from vitalframe.llm.grouping_genetics import Island
from vitalframe.operators.numbering import with_position

_PACKING_SCHEMA = """shard long, island int, rank int, bins int, spread double, packing binary,
    lengths binary"""


@dataclass(frozen=True)
class EvolutionSettings:
    """Search budget. Each shard of ``shard_pieces`` pieces is evolved on ``islands`` islands of
    ``population`` packings, each producing up to ``children`` offspring in each of ``epochs``.
    """

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 5
    epochs: int = 3
    children: int = 30
    seed: int = 0


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    settings: EvolutionSettings = EvolutionSettings(),
    order: str | None = None,
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ``ValueError``. Every row is packed, including duplicates, and other columns are
    preserved. Sequences are filled contiguously from offset 0. No shard uses more sequences than
    best-fit decreasing would, and the result does not depend on input partitioning. Empty input
    returns no rows.

    If ``order`` names a sort column, such as a mixture's slot, each shard is a contiguous range of
    that order and sequence ids follow it. No piece then moves by more than the length of a shard.
    """
    keyed = nest(
        pieces, key=F.monotonically_increasing_id(), length=F.col("length").cast("long")
    )
    rows = materialize(keyed, "pieces")
    n_short, n_invalid = rows.selectExpr(
        f"count_if(length < {capacity})",
        f"count(1) - count_if(length BETWEEN 1 AND {capacity})",
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    piece_cols = ["key", "length", "row.doc_id", "row.piece"]
    if order:
        with_sort_key = rows.select(*piece_cols, F.col("row")[order].alias("place"))
        ranked = with_position(with_sort_key, ["place", "doc_id", "piece", "key"])
        n_shards = max(-(-ranked.count() // settings.shard_pieces), 1)
        sequence_id_col = "turn"
        short_pieces = _renumber_for_contiguous_shards(
            ranked.filter(f"length < {capacity}"), n_shards, settings
        )
    else:
        ranked = with_position(
            rows.select(*piece_cols), ["length", "doc_id", "piece", "key"]
        )
        n_shards = max(-(-n_short // settings.shard_pieces), 1)
        sequence_id_col = "position"
        short_pieces = ranked.filter(f"length < {capacity}")

    packings = (
        short_pieces.groupBy(*named(shard=f"(position - 1) % {n_shards}"))
        .agg(*named(lengths="sort_array(collect_list(length))"))
        .withColumns(
            named_exprs(island=f"explode(sequence(0, {settings.islands - 1}))")
        )
    )
    for epoch in range(settings.epochs):
        packings = _migrate(packings, settings) if epoch else packings
        packings = _evolve(packings, capacity, settings, epoch)

    bin_window = (
        "OVER (PARTITION BY shard, bin ORDER BY position DESC ROWS UNBOUNDED PRECEDING)"
    )
    packed = short_pieces.join(
        _assign_bins_from_best_packing(packings, n_shards), "position"
    ).selectExpr(
        "key",
        f"first({sequence_id_col}) {bin_window} AS sequence_id",
        f"sum(length) {bin_window} - length AS offset",
    )
    full_pieces = ranked.filter(f"length = {capacity}").selectExpr(
        "key", "position", "0L"
    )
    return unnest(
        rows.join(packed.union(full_pieces), "key"),
        sequence_id="sequence_id",
        offset="offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the ``doc_ids`` and
    ``offsets`` of its pieces, which a trainer can use to mask attention across documents.
    """
    sorted_pieces = named(
        pieces="sort_array(collect_list(struct(offset, doc_id, ids)))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(*sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _renumber_for_contiguous_shards(
    short_pieces: DataFrame, n_shards: int, settings: EvolutionSettings
) -> DataFrame:
    """Save ``position`` as ``turn`` and renumber so round-robin sharding gives contiguous ranges."""
    shard_expr = f"(turn - 1) DIV {settings.shard_pieces}"
    rank = f"row_number() OVER (PARTITION BY {shard_expr} ORDER BY length, turn)"
    new_position = named_exprs(
        position=f"({rank} - 1L) * {n_shards} + {shard_expr} + 1"
    )
    return short_pieces.withColumnRenamed("position", "turn").withColumns(new_position)


def _evolve(
    packings: DataFrame, capacity: int, settings: EvolutionSettings, epoch: int
) -> DataFrame:
    """Run one epoch on every island.

    The RNG is seeded by shard, island and epoch, so task retries are deterministic.
    """

    def evolve_island(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        rng = np.random.default_rng([settings.seed, shard, island_id, epoch])
        if epoch == 0:
            island = Island(group["lengths"][0].values.to_numpy(), capacity, rng)
            population = island.founders(settings.population)
        else:
            lengths = np.frombuffer(group["lengths"].drop_null()[0].as_py(), np.int64)
            island = Island(lengths, capacity, rng)
            serialized = sorted(set(group["packing"].to_pylist()))
            population = [np.frombuffer(packing, np.int32) for packing in serialized]
        population = island.evolve(population, settings.population, settings.children)
        bin_counts, spreads = zip(*map(island.cost, population), strict=True)
        return pa.table(
            {
                "shard": np.full(len(population), shard, np.int64),
                "island": np.full(len(population), island_id, np.int32),
                "rank": np.arange(len(population), dtype=np.int32),
                "bins": np.array(bin_counts, np.int32),
                "spread": spreads,
                "packing": [packing.tobytes() for packing in population],
                "lengths": [island.lengths.tobytes(), *[None] * (len(population) - 1)],
            }
        )

    return group_without_coalescing(packings, "shard", "island").applyInArrow(
        evolve_island, _PACKING_SCHEMA
    )


def _migrate(packings: DataFrame, settings: EvolutionSettings) -> DataFrame:
    target_islands = (
        f"IF(rank = 0, array(island, (island + 1) % {settings.islands}), array(island))"
    )
    return packings.selectExpr(
        "shard", f"explode({target_islands}) AS island", "packing", "lengths"
    )


def _assign_bins_from_best_packing(packings: DataFrame, n_shards: int) -> DataFrame:
    """Map each short piece's ``position`` to its ``shard`` and its ``bin`` in the best packing."""

    def assign_bins(elites: pa.Table) -> pa.Table:
        best = min(
            elites.to_pylist(),
            key=lambda row: (row["bins"], row["spread"], row["island"]),
        )
        bins = np.frombuffer(best["packing"], np.int32)
        positions = np.arange(len(bins)) * n_shards + best["shard"] + 1
        return pa.table(
            {"position": positions, "shard": (positions - 1) % n_shards, "bin": bins}
        )

    elites = packings.filter("rank = 0").drop("lengths")
    return elites.groupBy("shard").applyInArrow(
        assign_bins, "position long, shard long, bin int"
    )
