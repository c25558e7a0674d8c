"""Running aggregates over unbounded windows, for time series of any length.

``apply_series_windows`` overlaps adjacent blocks by a few rows, which is not enough for an
unbounded window. This module splits a long series at sampled timestamps, aggregates each block and
runs a prefix scan over the aggregates. Each block then starts from the *carry*: the cumulative
state of all preceding blocks.

Rows at a boundary timestamp form their own block, whose carry includes them. Rows with the same
timestamp therefore share the same history, and a heavily skewed timestamp can still be salted
across partitions. Results do not depend on the sample, and the rows are shuffled once.
"""

from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, named
from vitalframe.operators.series import SAMPLES_PER_BLOCK, default_block_rows

IS_BOUNDARY_BLOCK = "_block % 2 = 1"


@dataclass(frozen=True)
class TimeBlocks:
    """Block boundaries for range-partitioning long series by time.

    Each long series has a sorted ``_cuts`` array of boundary timestamps (``moment``) and their
    salt bucket counts (``pieces``). The number of boundaries is roughly the number of blocks that
    ``default_block_rows`` allows, which bounds both broadcast tables: boundaries and carries.
    """

    key: str
    time: str
    cuts: DataFrame
    most_cuts: int

    @classmethod
    def of(cls, df: DataFrame, key: str, time_col: str, block_rows: int | None = None):
        """Sample block boundaries for every series with more than about ``block_rows`` rows."""
        df = df.selectExpr(key, f"{time_col} AS moment")
        row_count = df.count()
        block_rows = block_rows or default_block_rows(df, row_count)
        fraction = min(1.0, SAMPLES_PER_BLOCK / block_rows)
        boundaries = (
            df.sample(fraction, seed=0)
            .filter("moment IS NOT NULL")
            .withColumns(
                named_exprs(
                    number=f"row_number() OVER (PARTITION BY {key} ORDER BY moment)"
                )
            )
            .filter(f"number % {round(fraction * block_rows)} = 0")
            .groupBy(key, "moment")
            .agg(*named(pieces="count(1)"))
            .groupBy(key)
            .agg(*named(_cuts="sort_array(collect_list(struct(moment, pieces)))"))
        )
        if row_count <= block_rows or not len(arrow_table := boundaries.toArrow()):
            return cls(key, time_col, boundaries.filter("false"), 0)
        max_boundaries = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
        return cls(
            key,
            time_col,
            df.sparkSession.createDataFrame(arrow_table, boundaries.schema),
            max_boundaries,
        )

    @property
    def partition(self) -> list[str]:
        """The partition columns for rows returned by ``place``."""
        return [self.key, "_block", "_piece"]

    def place(self, df: DataFrame, only_long: bool = False) -> DataFrame:
        """Assign each row a time-ordered ``_block`` (odd at a boundary) and a ``_piece`` salt."""
        salt = f"xxhash64({', '.join(f'`{name}`' for name in df.columns)}, _origin)"
        assigned_df = df.withColumns(
            named_exprs(_origin="spark_partition_id()", _passed="0")
        )
        assigned_df = assigned_df.join(
            F.broadcast(self.cuts), self.key, "inner" if only_long else "left"
        )
        # Binary search for the number of boundaries before the row, one bit at a time.
        for step in (2**bit for bit in reversed(range(self.most_cuts.bit_length()))):
            after_boundary = f"get(_cuts, _passed + {step - 1}).moment < {self.time}"
            assigned_df = assigned_df.withColumns(
                named_exprs(_passed=f"IF({after_boundary}, _passed + {step}, _passed)")
            )
        at_boundary = f"get(_cuts, _passed).moment = {self.time}"
        partition_exprs = named_exprs(
            _block=f"2 * _passed + IF({at_boundary}, 1, 0)",
            _piece=f"IF({at_boundary}, pmod({salt}, get(_cuts, _passed).pieces), 0)",
        )
        return assigned_df.withColumns(partition_exprs).drop(
            "_origin", "_passed", "_cuts"
        )

    def with_carry(self, assigned_df: DataFrame, cumulative_df: DataFrame) -> DataFrame:
        """Add the ``_carry`` as of the last boundary at or before each row, or null if none exists.

        ``cumulative_df`` holds each key's ``_carry`` up to and including a ``_block``, for every
        block where it changes.
        """
        forward_fill = (
            f"last(_carry) IGNORE NULLS OVER (PARTITION BY {self.key} ORDER BY _block)"
        )
        carries = (
            self.cuts.selectExpr(self.key, "explode(sequence(1, size(_cuts))) AS _cut")
            .withColumns(named_exprs(_block="2 * _cut - 1"))
            .unionByName(
                cumulative_df.select(self.key, "_block", "_carry"),
                allowMissingColumns=True,
            )
            .selectExpr(self.key, "_cut", f"{forward_fill} AS _carry")
            .filter("_cut IS NOT NULL")
        )
        indexed_df = assigned_df.withColumns(
            named_exprs(_cut="shiftright(_block + 1, 1)")
        )
        return indexed_df.join(F.broadcast(carries), [self.key, "_cut"], "left").drop(
            "_cut"
        )


def with_running_max(
    df: DataFrame,
    key: str,
    time_col: str,
    value: str,
    output_col: str,
    *,
    block_rows: int | None = None,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` per key up to and including each row's time."""
    blocks = TimeBlocks.of(df, key, time_col, block_rows)
    cumulative_df = (
        blocks.place(df.filter(f"{value} IS NOT NULL"), only_long=True)
        .groupBy(key, "_block")
        .agg(*named(_carry=f"max({value})"))
        .withColumns(
            named_exprs(_carry=f"max(_carry) OVER (PARTITION BY {key} ORDER BY _block)")
        )
    )
    block_max_expr = f"max({value}) OVER (PARTITION BY {', '.join(blocks.partition)} ORDER BY {time_col})"
    block_max_df = blocks.place(df).withColumns(
        named_exprs(**{output_col: block_max_expr})
    )
    with_carry_df = blocks.with_carry(block_max_df, cumulative_df)
    return with_carry_df.select(
        *df.columns, *named(**{output_col: f"greatest({output_col}, _carry)"})
    )
