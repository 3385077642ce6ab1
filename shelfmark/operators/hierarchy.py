"""Traverse parent-child hierarchies of any depth, which may contain cycles and dangling parent references.

Both operators take ``nodes`` with one row per ``id`` and its ``parent``. Each pass multiplies the
distance covered, so the number of joins is logarithmic in the depth.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.sources.scratch import materialize

JUMPS_PER_PASS = 8


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``root`` and ``depth``. Both are null for nodes in or below a cycle.

    A root is a node whose parent is null or unknown.
    """
    paths = materialize(
        _nullify_unknown_parents(nodes).selectExpr(
            "id",
            "coalesce(parent, id) AS top",
            "int(parent IS NOT NULL) AS depth",
            "parent IS NULL AS rooted",
        )
    )
    for num_passes in count(1):
        jumps = paths.toDF("top", "next_top", "next_depth", "next_rooted")
        for _ in range(JUMPS_PER_PASS - 1):
            paths = paths.join(jumps, "top").selectExpr(
                "id",
                "next_top AS top",
                "depth + next_depth AS depth",
                "next_rooted AS rooted",
            )
        paths = materialize(paths)
        # Depths are contiguous: if no node is at the maximum depth covered so far, none can be deeper.
        if paths.filter(
            f"rooted AND depth = {JUMPS_PER_PASS**num_passes - 1}"
        ).isEmpty():
            break
    return paths.selectExpr(
        "id", "if(rooted, top, NULL) AS root", "if(rooted, depth, NULL) AS depth"
    )


def ancestor_pairs(nodes: DataFrame) -> DataFrame:
    """Return the transitive closure as distinct ``id, ancestor`` pairs, including each node paired with itself."""
    # The frontier flag marks the farthest ancestor found so far, unless a cycle has already led past it.
    seed_expr = "inline(array((id AS ancestor, false AS frontier), (parent AS ancestor, true AS frontier)))"
    pairs = _materialize_pairs(
        _nullify_unknown_parents(nodes)
        .selectExpr("id", seed_expr)
        .filter("ancestor IS NOT NULL")
    )
    while not pairs.filter("frontier").isEmpty():
        frontier = pairs.filter("frontier").selectExpr("id", "ancestor AS via")
        next_pairs = frontier.join(pairs.withColumnRenamed("id", "via"), "via").drop(
            "via"
        )
        pairs = _materialize_pairs(
            pairs.withColumn("frontier", F.lit(False)).unionByName(next_pairs)
        )
    return pairs.drop("frontier")


def _materialize_pairs(pairs: DataFrame) -> DataFrame:
    return materialize(
        pairs.groupBy("id", "ancestor").agg(F.bool_and("frontier").alias("frontier"))
    )


def _nullify_unknown_parents(nodes: DataFrame) -> DataFrame:
    known_parents = nodes.selectExpr("id AS parent", "id AS known_parent")
    return nodes.join(known_parents, "parent", "left").selectExpr(
        "id", "known_parent AS parent"
    )
