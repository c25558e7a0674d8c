"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named
from vitalframe.operators.joins import salted_join
from vitalframe.sources.datasets import store
from vitalframe.sources.folders import create_work_folder

MAX_BROADCAST_ROWS = 1_000_000


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared work folder and read them back.

    The table survives executor loss and gives the planner accurate size statistics.
    """
    return store(rows, create_work_folder(rows.sparkSession, name))


def select_ids_and_texts(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` and any ``extra_columns``.

    A redundant cast is skipped because it would stay in the plan and prevent Spark from reusing a
    shuffle of the texts.
    """
    is_long = dict(documents.dtypes).get("doc_id") == "bigint"
    doc_id = "doc_id" if is_long else "bigint(doc_id) AS doc_id"
    return documents.selectExpr(doc_id, "text", *extra_columns)


def nest(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unnest(rows: DataFrame, **results: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns of the same name."""
    input_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *named(**results)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_without_coalescing(rows: DataFrame, *keys: str):
    """Group by ``keys`` without letting AQE coalesce small but compute-heavy partitions."""
    return rows.repartition(get_shuffle_partitions(rows), *keys).groupBy(*keys)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str = "inner",
    *,
    at_most: int,
) -> DataFrame:
    """Join ``rows`` to a narrow lookup ``table`` whose row count is bounded by ``at_most``.

    Up to ``MAX_BROADCAST_ROWS``, the table is broadcast to avoid shuffling ``rows``. Above that,
    both sides are shuffled and hot keys are salted, except in semi and anti joins. The result is
    the same either way. A ``count`` column in the table is treated as the number of ``rows`` per
    join key.
    """
    if at_most <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), keys, how)
    if how in ("semi", "anti"):
        return rows.join(table, keys, how)
    return salted_join(
        rows, table, keys, how, counts=table if "count" in table.columns else None
    )


def uniform_hash_expr(*columns: str) -> str:
    """Return a SQL expression that deterministically hashes ``columns`` uniformly into [0, 1)."""
    return f"shiftrightunsigned(xxhash64({', '.join(columns)}), 11) / {2**53}D"


def bounded_sample(rows: DataFrame, max_rows: int, *key: str) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest ``key`` hashes.

    The order is independent of partitioning. A prefilter limits the sort to about that many rows.
    """
    fraction = (1.2 * max_rows + 100) / max(rows.count(), 1)
    candidates = rows.filter(f"{uniform_hash_expr(*key)} < {fraction}D")
    return candidates.orderBy(F.expr(uniform_hash_expr(*key)), *rows.columns).limit(
        max_rows
    )
