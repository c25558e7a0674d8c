"""Connected components: distributed on Spark, and in memory for small graphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.functions import named_exprs, named
from vitalframe.llm.frames import look_up, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest id in its component as ``parent``. Roots have no row.

    ``edge_list`` holds undirected edges in the id columns ``node`` and ``parent``. Self-loops,
    duplicates and nulls are ignored. Large-star and small-star steps alternate (Kiveris et al.,
    2014), so the number of iterations is roughly logarithmic in the length of a chain. Neighbors are
    only aggregated to their minimum, never collected, and every iteration is materialized.
    """
    oriented_edges = edge_list.filter("node <> parent").selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    edges = materialize(oriented_edges.distinct(), "components")
    while not _is_star_forest(edges):
        n_edges = edges.count()
        edges = materialize(
            _small_star(_large_star(edges, n_edges), n_edges), "components"
        )
    return edges


def assign_components(
    df: DataFrame, id_column: str, components: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``kept``. Rows with a null id have no component and are kept."""
    parents = components.withColumnRenamed("node", id_column)
    component_cols = named_exprs(
        component_id=f"coalesce(parent, {id_column})", kept="parent IS NULL"
    )
    joined = look_up(df, parents, [id_column], "left", at_most=components.count())
    return joined.withColumns(component_cols).drop("parent")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each ``left``/``right`` pair, labeling each by its smallest index."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    degrees = endpoints.groupBy("id").agg(
        *named(is_child="max(is_child)", degree="count(1)")
    )
    return degrees.filter("is_child AND degree > 1").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Redirect each edge to the minimum parent of its current parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = look_up(edges, grandparents, ["parent"], "left", at_most=n_edges)
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and all of its other parents to its minimum parent."""
    joined = look_up(edges, _min_parents(edges), ["node"], at_most=n_edges)
    new_edges = joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return new_edges.distinct()
