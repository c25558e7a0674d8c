"""Skew-tolerant row-based windows over series of any length.

A window partitioned by user sends each user's entire series to one task, and a shared account can
hold a third of all rows. ``apply_series_windows`` splits long series into blocks that overlap
enough for every window frame to contain the same rows as it would in the unsplit series.

Block boundaries come from a sample of the long series, but results do not depend on the sample.
It is a subset of the input, so ``window_rows`` sampled rows on either side of a boundary span at
least ``window_rows`` input rows. Using that range as the overlap is therefore always sufficient,
and the data is still shuffled only once.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalframe.functions import named_exprs, named
from vitalframe.operators.sizing import spread, task_count
from vitalframe.schemas import build_schema
from vitalframe.sources.folders import materialize

# Use several blocks per shuffle partition so that hash partitioning balances the load.
BLOCKS_PER_PARTITION = 4
MIN_BLOCK_ROWS = 100_000

# These three limit the data collected and broadcast, regardless of table size: the sample has
# about MAX_BLOCKS * SAMPLES_PER_BLOCK rows, one in SAMPLES_PER_BLOCK becomes a block boundary,
# and at most one in HOT_ROW_MIN_SAMPLES identifies a hot row (one with many exact duplicates).
MAX_BLOCKS = 65_536
SAMPLES_PER_BLOCK = 128
HOT_ROW_MIN_SAMPLES = 12

_MAX_COPIES_PER_PIECE = 1_000_000

# Returns its input DataFrame with an observation attached.
ObserveFunction = Callable[[DataFrame], DataFrame]

# Takes a batch of complete, sorted series and, for each row, its series' first and last index.
# Returns the columns to append.
ArrayFunction = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Sequence[pa.Array]]


class SeriesSpec(NamedTuple):
    """Partition and sort columns of a series. ``str()`` returns the SQL window specification."""

    partition: Sequence[str]
    order: Sequence[str]

    def __str__(self) -> str:
        order = ", ".join(f"{name} NULLS LAST" for name in self.order)
        return f"PARTITION BY {', '.join(self.partition)} ORDER BY {order}"

    def with_arrays(
        self, rows: DataFrame, array_fn: ArrayFunction, added_schema: StructType
    ) -> DataFrame:
        """Append the ``added_schema`` columns, computed by the vectorized function ``array_fn``.

        Each series must already be in a single partition. Spark only makes its rows contiguous,
        using a radix sort on the series hash. The full sort happens in Arrow, so a task holds one
        series and one Arrow batch in memory at a time.
        """
        partition_cols, order = self
        input_cols = rows.columns
        output_cols = rows.columns + added_schema.names

        def sort_and_apply(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
            (batch,) = (
                pa.Table.from_batches(chunks)
                .select(input_cols)
                .combine_chunks()
                .to_batches()
            )
            series_ids = np.zeros(len(batch), np.int64)
            for name in partition_cols:
                encoded = batch[name].dictionary_encode(null_encoding="encode")
                series_ids = (
                    series_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
                )
            sort_keys = pa.record_batch(
                [series_ids, *batch.select(order).columns], ["_number", *order]
            )
            sort_idx = pc.sort_indices(
                sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
            )
            batch = batch.take(sort_idx)
            starts = np.flatnonzero(
                np.diff(series_ids[sort_idx.to_numpy()], prepend=-1)
            )
            sizes = np.diff(starts, append=len(batch))
            first_idx = np.repeat(starts, sizes)
            last_idx = np.repeat(starts + sizes - 1, sizes)
            return pa.record_batch(
                [*batch.columns, *array_fn(batch, first_idx, last_idx)], output_cols
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_hash = [], None
            for batch in filter(len, batches):
                hashes = batch["_hash"].to_numpy()
                split_idx = int(np.searchsorted(hashes, hashes[-1]))
                if split_idx or (buffer and buffered_hash != hashes[-1]):
                    yield sort_and_apply([*buffer, batch.slice(0, split_idx)])
                    buffer = []
                buffer.append(batch.slice(split_idx))
                buffered_hash = hashes[-1]
            if buffer:
                yield sort_and_apply(buffer)

        hashed_df = rows.withColumns(
            named_exprs(_hash=f"hash({', '.join(partition_cols)})")
        )
        return hashed_df.sortWithinPartitions("_hash").mapInArrow(
            process_partition, build_schema(rows.schema, added_schema)
        )


class _BlockBoundaries(NamedTuple):
    """Sorted block boundaries (``_cuts``) and hot rows (``_crowded``) for each hot key."""

    per_key: DataFrame
    most_cuts: int
    most_crowded: int


def apply_series_windows(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    window_rows: int,
    window_fn: Callable[[DataFrame, SeriesSpec], DataFrame],
    *,
    row_count: int | None = None,
    counts: DataFrame | None = None,
    block_rows: int | None = None,
    buckets: int = 1,
    watch: ObserveFunction | None = None,
) -> DataFrame:
    """Apply window expressions to each ``key``'s rows, sorted by ``order`` with nulls last.

    ``window_fn`` receives the ``key`` and ``order`` columns and their ``SeriesSpec``. It adds or
    replaces columns, reading at most ``window_rows`` rows on either side across all its windows.
    Pass ``row_count`` to skip counting the input, and ``block_rows`` to override the block size.
    Pass ``counts``, a precomputed ``count`` per key, to also skip the scan for hot keys.
    With ``buckets``, each task gets its short series from only a few key hash buckets, so it writes
    fewer files. Use this with ``SeriesSpec.with_arrays``; a SQL window would add another shuffle.
    ``watch`` is applied to the input of the returned plan, but not to the count or sampling jobs.
    """
    rows = rows.selectExpr(key, *order)
    observed_df = watch(rows) if watch else rows
    if row_count is None:
        row_count = (
            rows.count()
            if counts is None
            else counts.agg(F.sum("count")).first()[0] or 0
        )
    counts = rows.groupBy(key).count() if counts is None else counts
    block_rows = block_rows or default_block_rows(rows, row_count)
    hot_keys = _find_hot_keys(counts, key, block_rows) if row_count > block_rows else []
    if not hot_keys:
        return window_fn(
            spread(observed_df, row_count, key, multiple=buckets),
            SeriesSpec([key], order),
        )

    is_hot_key = F.col(key).isin(hot_keys)
    boundaries = _find_block_boundaries(
        rows.filter(is_hot_key), key, order, window_rows, block_rows
    )
    if boundaries.most_crowded:
        number_duplicates = _build_duplicate_numbering(
            rows, key, order, boundaries, block_rows
        )
        rows = number_duplicates(rows)
        observed_df = number_duplicates(observed_df)
        order = [*order, "_copy"]
        boundaries = _find_block_boundaries(
            rows.filter(is_hot_key), key, order, window_rows, block_rows
        )
    if not boundaries.most_cuts:
        unsplit_df = spread(observed_df, row_count, key, multiple=buckets)
        return window_fn(unsplit_df, SeriesSpec([key], order)).drop("_copy")

    series_spec = SeriesSpec([key, "_block"], order)
    # A short series has only block 0, which hashes to the same partition as the key alone.
    bucket_key = F.expr(f"concat_ws('/', {key}, nullif(_block, 0))")
    partition_cols = [bucket_key] if buckets > 1 else series_spec.partition
    blocks_df = _assign_blocks(observed_df, key, order, boundaries)
    result_df = window_fn(
        spread(blocks_df, row_count, *partition_cols, multiple=buckets), series_spec
    )
    return result_df.filter("_block = _home").drop("_block", "_home", "_copy")


def _place(order: Sequence[str]) -> str:
    """Return a sort key struct with nulls last, like the window. Plain structs put nulls first."""
    return (
        f"struct({', '.join(f'{name} IS NULL AS no_{name}, {name}' for name in order)})"
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def default_block_rows(rows: DataFrame, row_count: int) -> int:
    """Return a block size that keeps all tasks busy and yields at most ``MAX_BLOCKS`` blocks."""
    target_blocks = BLOCKS_PER_PARTITION * task_count(rows, row_count)
    return max(MIN_BLOCK_ROWS, row_count // min(target_blocks, MAX_BLOCKS))


def _find_hot_keys(counts: DataFrame, key: str, block_rows: int) -> list:
    """Collect the keys with over ``block_rows`` rows. The block count bounds the result size."""
    return [row[key] for row in counts.filter(f"count > {block_rows}").collect()]


def _find_block_boundaries(
    rows: DataFrame, key: str, order: Sequence[str], window_rows: int, block_rows: int
) -> _BlockBoundaries:
    """Find each hot key's block boundaries and heavily duplicated rows from a single sample."""
    fraction = min(1.0, SAMPLES_PER_BLOCK / block_rows)
    stride = max(round(fraction * block_rows), window_rows)
    key_window = f"OVER (PARTITION BY {key} ORDER BY _place)"
    boundary_struct = "struct(_place, lend_from, lend_until)"
    boundaries_df = (
        rows.sample(fraction, seed=0)
        .repartition(key)
        .groupBy(key, *named(_place=_place(order)))
        .count()
        .selectExpr(
            key,
            "_place",
            f"count >= {HOT_ROW_MIN_SAMPLES} AS is_crowded",
            f"row_number() {key_window} AS number",
            f"lag(_place, {window_rows}) {key_window} AS lend_from",
            f"lead(_place, {window_rows}) {key_window} AS lend_until",
        )
        .selectExpr("*", f"number % {stride} = 0 AND lend_from < lend_until AS is_cut")
        .filter("is_cut OR is_crowded")
        .groupBy(key)
        .agg(
            *named(
                _cuts=f"sort_array(collect_list({boundary_struct}) FILTER (WHERE is_cut))",
                _crowded="collect_list(_place) FILTER (WHERE is_crowded)",
            )
        )
    )
    arrow_table = boundaries_df.toArrow()

    def max_list_length(name: str) -> int:
        return pc.max(pc.list_value_length(arrow_table[name])).as_py() or 0

    per_key_df = rows.sparkSession.createDataFrame(arrow_table, boundaries_df.schema)
    return _BlockBoundaries(
        per_key_df, max_list_length("_cuts"), max_list_length("_crowded")
    )


def _assign_blocks(
    rows: DataFrame, key: str, order: Sequence[str], boundaries: _BlockBoundaries
) -> DataFrame:
    """Assign each row a primary block (``_home``) and copy it to each overlapping ``_block``."""
    assigned_df = rows.join(
        F.broadcast(boundaries.per_key.select(key, "_cuts")), key, "left"
    )
    assigned_df = assigned_df.withColumns(
        named_exprs(_place=f"IF(_cuts IS NULL, NULL, {_place(order)})", _home="0")
    )
    # Binary search for the number of boundaries at or before the row, one bit at a time.
    for bit in reversed(range(boundaries.most_cuts.bit_length())):
        reached_boundary = f"get(_cuts, _home + {2**bit - 1})._place <= _place"
        assigned_df = assigned_df.withColumns(
            named_exprs(_home=f"IF({reached_boundary}, _home + {2**bit}, _home)")
        )
    first_block = "IF(_place < get(_cuts, _home - 1).lend_until, _home - 1, _home)"
    last_block = "IF(_place >= get(_cuts, _home).lend_from, _home + 1, _home)"
    ranges_df = assigned_df.selectExpr(
        key, *order, "_home", f"{first_block} AS _first", f"{last_block} AS _last"
    )
    return ranges_df.selectExpr(
        key, *order, "_home", "explode(sequence(_first, _last)) AS _block"
    )


def _build_duplicate_numbering(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    boundaries: _BlockBoundaries,
    block_rows: int,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds a ``_copy`` tiebreaker so hot rows can be split across blocks.

    The duplicates are counted and then regenerated in chunks. Unlike a random salt, this numbering
    is deterministic across task retries.
    """
    hot_rows_df = F.broadcast(
        boundaries.per_key.selectExpr(key, "explode(_crowded) AS _place")
    )
    keyed_df = rows.withColumns(named_exprs(_place=_place(order)))
    chunk_size = min(block_rows, _MAX_COPIES_PER_PIECE)
    duplicate_counts_df = (
        keyed_df.join(hot_rows_df, [key, "_place"], "left_semi")
        .groupBy(key, *order)
        .count()
    )
    numbered_df = (
        materialize(duplicate_counts_df)
        .selectExpr("*", f"explode(sequence(1, count, {chunk_size})) AS _first")
        .repartition(_get_shuffle_partitions(rows), key, *order, "_first")
        .selectExpr(
            key,
            *order,
            f"explode(sequence(_first, least(_first + {chunk_size - 1}, count))) AS _copy",
        )
    )

    def number_duplicates(df: DataFrame) -> DataFrame:
        remaining_df = df.withColumns(named_exprs(_place=_place(order)))
        remaining_df = remaining_df.join(hot_rows_df, [key, "_place"], "left_anti")
        return remaining_df.selectExpr(key, *order, "0L AS _copy").unionByName(
            numbered_df
        )

    return number_duplicates
