"""Detect communities of items with shared members using spectral clustering.

The leading singular vectors of the normalised item-member matrix are computed by subspace iteration.
Each pass is two joins and two aggregations over the memberships, so item pairs are never generated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import salted_join
from shelfmark.operators.kernels import nearest_rows, normalize_rows
from shelfmark.sources.scratch import materialize

# Degree regularisation, so that noise from rare items and members does not dominate the leading singular vectors.
ITEM_PRIOR, MEMBER_PRIOR = 20, 5
_PASSES_PER_STEP = 2


def item_communities(
    memberships: DataFrame, num_communities: int, num_dims: int = 16, num_steps: int = 3
) -> DataFrame:
    """Cluster materialized, distinct ``item, member`` rows and return ``item, size, community``.

    The items with the most members are used as cluster seeds, and each item is assigned to the nearest seed.
    """
    axis_cols = [f"axis{axis}" for axis in range(num_dims)]
    item_degrees = memberships.groupBy("item").agg(F.count("*").alias("size"))
    member_degrees = memberships.groupBy("member").agg(F.count("*").alias("activity"))
    with_item_degrees = salted_join(memberships, item_degrees, "item", "member")
    edges = salted_join(
        with_item_degrees, member_degrees, "member", "item", count_in=memberships
    )
    weight_expr = (
        f"1 / sqrt((size + {ITEM_PRIOR}D) * (activity + {MEMBER_PRIOR})) AS weight"
    )
    edges = materialize(edges.selectExpr("item", "member", weight_expr))

    def propagate(vectors: DataFrame, source_col: str, target_col: str) -> DataFrame:
        weighted_sums = (
            F.expr(f"sum(weight * {name}) AS {name}") for name in axis_cols
        )
        return (
            salted_join(edges, vectors, source_col, target_col)
            .groupBy(target_col)
            .agg(*weighted_sums)
        )

    vectors = item_degrees.selectExpr(
        "item", *(f"double(hash(item, '{name}')) AS {name}" for name in axis_cols)
    )
    for _ in range(num_steps):
        for _ in range(_PASSES_PER_STEP):
            vectors = propagate(propagate(vectors, "item", "member"), "member", "item")
        vectors = _orthonormalize(materialize(vectors), axis_cols)

    embeddings = item_degrees.join(
        vectors.select("item", F.array(*axis_cols).alias("vector")), "item"
    )
    seed_vectors = (
        embeddings.orderBy(F.desc("size"), "item")
        .limit(num_communities)
        .toArrow()["vector"]
    )

    @F.arrow_udf("long")
    def find_nearest_seed(batch: pa.Array) -> pa.Array:
        return pa.array(
            nearest_rows(normalize_rows(batch), normalize_rows(seed_vectors), 1)[:, 0]
        )

    return materialize(
        embeddings.select(
            "item", "size", find_nearest_seed("vector").alias("community")
        )
    )


def _orthonormalize(vectors: DataFrame, axis_cols: list[str]) -> DataFrame:
    """Return an orthonormal basis for the same subspace. Dimensions beyond its rank are set to zero."""
    upper = np.triu_indices(len(axis_cols))
    gram = np.zeros((len(axis_cols), len(axis_cols)))
    gram[upper] = vectors.selectExpr(
        *(f"zeroifnull(sum({axis_cols[i]} * {axis_cols[j]}))" for i, j in zip(*upper))
    ).first()
    eigenvalues, eigenvectors = np.linalg.eigh(gram, "U")
    transform = eigenvectors / np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues[-1], eigenvalues, np.inf)
    )
    exprs = (
        " + ".join(
            f"{name} * {factor:.17e}D" for name, factor in zip(axis_cols, column)
        )
        for column in transform.T
    )
    return vectors.selectExpr(
        "item", *(f"{expr} AS {name}" for expr, name in zip(exprs, axis_cols))
    )
