"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in
the length of the longest path, and the edge count never grows. Each step needs only a node's minimum neighbour, which
is a simple aggregation, so no task has to hold an adjacency list or a whole component in memory.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from tillhouse.functions.sql import alias_columns
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize, staged


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` that has an edge to another node, with its ``component``, identified by its minimum node."""
    # Orient every edge from the larger node (child) to the smaller node (parent).
    directed_df = edges_df.filter(f"{src_col} <> {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS child",
        f"least({src_col}, {dst_col}) AS parent",
    )
    with ExitStack() as stack:
        current_edges_df = stack.enter_context(staged(directed_df.distinct()))
        while not _has_converged(current_edges_df):
            # Delete the previous iteration's staged data as soon as the next is written.
            with stack.pop_all():
                current_edges_df = stack.enter_context(
                    staged(_small_star(_large_star(current_edges_df)))
                )
        nodes_df = current_edges_df.selectExpr(
            "explode(array(child, parent)) AS node", "parent AS component"
        )
        return materialize(nodes_df.distinct())


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents_df = (
        edges_df.groupBy("child")
        .agg(*alias_columns(grandparent="min(parent)"))
        .withColumnRenamed("child", "parent")
    )
    return lookup_join(edges_df, grandparents_df, ["parent"]).selectExpr(
        "child", "coalesce(grandparent, parent) AS parent"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and reattach its other parents as children of that one."""
    min_parents_df = edges_df.groupBy("child").agg(
        *alias_columns(least_parent="min(parent)")
    )
    other_parents_df = lookup_join(edges_df, min_parents_df, ["child"], "inner").filter(
        "parent > least_parent"
    )
    reparented_df = other_parents_df.selectExpr("parent AS child", "least_parent")
    return (
        union_all([min_parents_df, reparented_df])
        .withColumnRenamed("least_parent", "parent")
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return True if every node with a parent has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, child, TRUE, parent, FALSE) AS (node, is_child)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(*alias_columns(unsettled="bool_or(is_child) AND count(*) > 1"))
        .filter("unsettled")
        .isEmpty()
    )
