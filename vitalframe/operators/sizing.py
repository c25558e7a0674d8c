"""Shuffle partition sizing based on row count, so that sorts fit in memory at any scale."""

import math

from pyspark.sql import Column, DataFrame

ROWS_PER_TASK = 1_000_000


def task_count(rows: DataFrame, row_count: int) -> int:
    """Return the shuffle partition count, increased if tasks would exceed ``ROWS_PER_TASK``."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(row_count / ROWS_PER_TASK))


def spread(
    rows: DataFrame,
    row_count: int,
    *keys: str | Column,
    by_range: bool = False,
    multiple: int = 1,
) -> DataFrame:
    """Repartition by ``keys``, sizing the shuffle for approximately ``row_count`` rows.

    For small inputs, the partition count is left unset so that Spark can coalesce partitions.
    For large inputs, it is rounded up to a multiple of ``multiple``.
    """
    repartition = rows.repartitionByRange if by_range else rows.repartition
    parallelism = min(
        task_count(rows, 0), rows.sparkSession.sparkContext.defaultParallelism
    )
    if row_count <= parallelism * ROWS_PER_TASK:
        return repartition(*keys)
    return repartition(
        math.ceil(task_count(rows, row_count) / multiple) * multiple, *keys
    )
