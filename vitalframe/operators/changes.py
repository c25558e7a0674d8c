"""Row-level diff between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_CHANGE_TYPE = """
    CASE WHEN old IS NULL THEN 'inserted'
         WHEN new IS NULL THEN 'deleted'
         WHEN old = new THEN 'unchanged'
         ELSE 'updated' END
"""


def compare(old_df: DataFrame, new_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key in either snapshot, with its ``change``, ``old`` and ``new`` values.

    ``old`` and ``new`` are structs of the non-key columns of ``old_df``, and are null where the key
    is absent from that snapshot. Both keys and values are compared with null-safe equality.
    """
    value_cols = ", ".join(name for name in old_df.columns if name not in key_cols)

    def to_key_value(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            f"struct({', '.join(key_cols)}) AS _key", f"struct({value_cols}) AS {alias}"
        )

    joined = to_key_value(old_df, "old").join(
        to_key_value(new_df, "new"), "_key", "full"
    )
    return joined.selectExpr("_key.*", f"{_CHANGE_TYPE} AS change", "old", "new")
