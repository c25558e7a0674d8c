"""Global row numbering without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from vitalframe.functions import named_exprs, named
from vitalframe.sources.folders import materialize


def with_position(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort ``df`` and add ``position``, a consecutive row number starting at 1.

    Rows are numbered within each sorted partition and then offset by the sizes of the preceding
    partitions, so only one row per partition is collected. The sorted rows are checkpointed first
    because a retried sort could sample different partition boundaries.
    """
    id_cols = named_exprs(
        _partition="spark_partition_id()", _serial="monotonically_increasing_id()"
    )
    sorted_df = materialize(df.orderBy(*order).withColumns(id_cols))
    partition_stats_df = sorted_df.groupBy("_partition").agg(
        *named(first="min(_serial)", size="count(1)")
    )

    offsets, position = {}, 1
    for partition_id, first_id, size in sorted(partition_stats_df.collect()):
        offsets[partition_id] = position - first_id
        position += size
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    numbered_df = sorted_df.withColumns(
        named_exprs(position=f"_serial + array({offsets_sql})[_partition]")
    )
    return numbered_df.drop(*id_cols)
