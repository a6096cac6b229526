"""Connected components by graph contraction: link each node to its minimum neighbour, collapse the trees and repeat.

The number of iterations is logarithmic in component size, regardless of path length, and converged components drop
out. Neighbours are aggregated to their minimum and never collected, so the algorithm handles nodes of arbitrarily
high degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tillhouse.operators.joins import semi_join, lookup_join
from tillhouse.sources.scratch import Scratch

# Each path compression pass shortens paths by this factor.
_HOPS_PER_PASS = 4


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots themselves get no row.

    ``input_edges`` must have two columns of non-null nodes. Edge direction and duplicates are ignored.
    """
    edges = scratch.save(_orient_edges(input_edges))
    components = edges.limit(0)
    while not edges.isEmpty():
        roots = _compress_paths(
            edges.groupBy("node").agg(F.min("root").alias("root")), scratch
        )
        components = _relabel_endpoint(components, "root", roots).unionByName(roots)
        edges = scratch.save(
            _orient_edges(
                _relabel_endpoint(
                    _relabel_endpoint(edges, "node", roots), "root", roots
                )
            )
        )
    return components


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    return oriented.filter(col("node") != col("root"))


def _compress_paths(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow parent pointers until every node points directly to the root of its tree."""
    parents = scratch.save(parents)
    while semi_join(parents, parents.select(col("node").alias("root"))).count() > 0:
        ancestors = parents
        for _ in range(_HOPS_PER_PASS - 1):
            ancestors = _relabel_endpoint(ancestors, "root", parents)
        parents = scratch.save(ancestors)
    return parents


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, parents: DataFrame
) -> DataFrame:
    """Replace each node in ``endpoint_col`` with its parent, leaving nodes without a parent unchanged."""
    joined = lookup_join(edges, parents.toDF(endpoint_col, "_further"), endpoint_col)
    return joined.withColumn(endpoint_col, coalesce("_further", endpoint_col)).drop(
        "_further"
    )
