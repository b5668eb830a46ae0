"""Walking parent links of a hierarchy to its root, with broken links and cycles.

Pointer doubling: every node keeps the walk found so far (itself, its parent,
its grandparent, ...) and the next node to visit.  Each round joins every
unfinished node to the state of its next node and appends that node's walk,
so walk lengths double and a depth-d tree needs about log2(d) rounds.  A walk
ends at parent 0 (root), at a parent that does not exist (broken) or at a
node already on the walk (cycle).  Each round is one join of the node table
with itself; the round's state is checkpointed to keep the plan short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROOT, BROKEN, CYCLE = "root", "broken", "cycle"


def walk_to_root(nodes: DataFrame, node: str = "id", parent: str = "parentId") -> DataFrame:
    """``(id, walk ARRAY, status)``: walk lists the node, then its ancestors upward."""
    base = nodes.select(F.col(node).alias("id"), F.col(parent).alias("parent"))
    ids = base.select(F.col("id").alias("_pid"))
    state = base.join(ids, F.col("parent") == F.col("_pid"), "left").select(
        "id",
        F.array(F.col("id")).alias("walk"),
        F.when(F.col("parent") == 0, F.lit(ROOT))
        .when(F.col("_pid").isNull(), F.lit(BROKEN)).alias("status"),
        F.when((F.col("parent") != 0) & F.col("_pid").isNotNull(), F.col("parent")).alias("next"),
    )
    state = state.checkpoint()
    # Walks double each round and end at the latest when they meet themselves.
    while state.where(F.col("status").isNull()).take(1):
        ahead = state.select(
            F.col("id").alias("_y"), F.col("walk").alias("_y_walk"),
            F.col("status").alias("_y_status"), F.col("next").alias("_y_next"))
        active = state.where(F.col("status").isNull()).join(ahead, F.col("next") == F.col("_y"))
        seen = F.transform(F.col("_y_walk"), lambda e: F.array_contains(F.col("walk"), e))
        # Computed in its own step: inside one select, a lambda's reference to
        # "walk" would resolve to the new "walk" alias of the same select list.
        active = active.withColumn("_repeat_at", F.array_position(seen, True))
        repeat_at = F.col("_repeat_at")
        extended = active.select(
            "id",
            F.when(repeat_at > 0, F.concat("walk", F.slice("_y_walk", 1, repeat_at - 1)))
            .otherwise(F.concat("walk", "_y_walk")).alias("walk"),
            F.when(repeat_at > 0, F.lit(CYCLE)).otherwise(F.col("_y_status")).alias("status"),
            F.when(repeat_at > 0, F.lit(None)).otherwise(F.col("_y_next")).alias("next"),
        )
        state = state.where(F.col("status").isNotNull()).unionByName(extended).checkpoint()
    return state.select("id", "walk", "status")


def tree_paths(walks: DataFrame) -> DataFrame:
    """Path from the topmost node reached down to the node ('1_101_10101_' style)."""
    return walks.select(
        F.col("id").alias("catId"),
        F.concat(F.array_join(F.reverse(F.col("walk").cast("array<string>")), "_"), F.lit("_")).alias("path"),
        F.size("walk").alias("depth"),
        F.element_at("walk", -1).alias("root_id"),
        "status",
    )
