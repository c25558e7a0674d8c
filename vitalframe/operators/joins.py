"""A salted lookup join for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs

ROWS_PER_SHARD = 100_000
MAX_HOT_KEYS = 100_000


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
    salt: Sequence[str] = (),
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, salting hot keys to distribute them across tasks.

    Each hot key is sharded in proportion to its row count, and only lookup rows for hot keys are
    replicated. The shard size is the larger of ``rows_per_shard`` and the total row count divided
    by ``MAX_HOT_KEYS``. Every key larger than a shard is split, so the hot key list, which is the
    only table broadcast, has at most ``MAX_HOT_KEYS`` entries. The result is the same as a plain
    ``inner`` or ``left`` join.

    The salt is a hash of the row's values and source partition ID. Unlike a random salt, it is
    stable across task retries, and it still distributes exact duplicates from different partitions.

    Pass ``counts`` with an approximate ``count`` per key to avoid an extra scan of ``rows``.
    ``salt`` selects the columns to hash, so that the other columns can still be pruned.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how!r}")
    keys = list(keys)
    counts = rows.groupBy(*keys).count() if counts is None else counts
    counts = counts.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    shard_size_df = counts.selectExpr(
        f"greatest(sum(count) / {MAX_HOT_KEYS}, {rows_per_shard})"
    )
    num_shards = F.ceil(F.col("count") / shard_size_df.scalar()).alias("_shards")
    hot_keys_df = F.broadcast(counts.select(*keys, num_shards).filter("_shards > 1"))

    def with_shard(df: DataFrame, shard_expr: str) -> DataFrame:
        return (
            df.join(hot_keys_df, keys, "left")
            .withColumns(named_exprs(_shard=shard_expr))
            .drop("_shards")
        )

    salt_hash = f"xxhash64({', '.join(salt or rows.columns)}, _origin)"
    tagged_df = rows.withColumns(named_exprs(_origin="spark_partition_id()"))
    salted_df = with_shard(
        tagged_df, f"IF(_shards IS NULL, 0, pmod({salt_hash}, _shards))"
    ).drop("_origin")
    replicated_df = with_shard(
        lookup_df, "explode(sequence(0, coalesce(_shards, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*keys, "_shard"], how).drop("_shard")
