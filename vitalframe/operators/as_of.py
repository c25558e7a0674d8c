"""As-of (point-in-time) join: match each row to the version known at that row's timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vitalframe.operators.time_blocks import with_running_max


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    known_from_col: str,
    priority_cols: Sequence[str] = (),
    *,
    block_rows: int | None = None,
) -> DataFrame:
    """Left join each row to its key's top-ranked version with ``known_from_col <= time_col``.

    Versions are ranked in descending order by ``priority_cols``, then ``known_from_col``, then
    their remaining columns, with no limit on age. All added values come from the same version,
    nulls included. They are null if no version matches, or if the key or time is null. Duplicate
    rows are preserved and duplicate versions have no effect. Apart from the key, the two sides must
    have no column names in common.

    Rather than joining rows to versions pairwise, this unions both sides and takes a running
    maximum over time, so either side can have any number of rows per key.
    """
    version_cols = [name for name in versions.columns if name != key]
    if conflicting_cols := sorted(set(version_cols) & set(df.columns)):
        raise ValueError(
            f"both sides of the as-of join have the columns {conflicting_cols}"
        )
    ranking = ", ".join(dict.fromkeys([*priority_cols, known_from_col, *version_cols]))
    valid_versions = versions.filter(
        f"{key} IS NOT NULL AND {known_from_col} IS NOT NULL"
    )
    candidates = valid_versions.selectExpr(
        key, f"{known_from_col} AS {time_col}", f"struct({ranking}) AS _offer"
    )
    unioned = df.unionByName(candidates, allowMissingColumns=True)
    with_best = with_running_max(
        unioned, key, time_col, "_offer", "_best", block_rows=block_rows
    )
    best_cols = (f"_best.{name}" for name in version_cols)
    return with_best.filter("_offer IS NULL").select(*df.columns, *best_cols)
