"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.sources.scratch import materialize

_EDGE_COLUMNS = ("a", "b")
# While the seed is unchanged, a hub keeps its neighbours' minimum hash and merges with them all in its second pass.
_PASSES_PER_SEED = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a representative node of its ``component``.

    Self-loops are ignored. Each pass merges every node into the lowest-hash node among itself and its neighbours.
    This shrinks the graph by a constant factor on average, regardless of its diameter, and passes continue until
    no edges remain. Neighbours are only aggregated, never collected into adjacency lists.
    """
    mappings = []
    edges = _normalize_edges(edges)
    for pass_index in count():
        seed = pass_index // _PASSES_PER_SEED
        hashed_endpoints = ", ".join(
            f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS node)"
            for endpoint in _EDGE_COLUMNS
        )
        candidates = edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({hashed_endpoints}) AS winner"
        )
        mapping = candidates.groupBy("node").agg(
            F.expr("min(winner).node AS component")
        )
        mappings.append(mapping)
        for endpoint in _EDGE_COLUMNS:
            edges = (
                skew_join(edges, mapping.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = _normalize_edges(edges)
        if edges.isEmpty():
            break

    # Compose the mappings in reverse, so the small tables are joined first and the largest only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = skew_join(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = resolved.selectExpr("node", "coalesce(final, component) AS component")
    return materialize(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
