"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripdock.cluster import pin
from tripdock.llm.joins import with_group_aggregates


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for each vertex connected to another by an edge ``(a, b)``.

    Each component is labelled with its smallest id. The iteration count grows logarithmically
    with the longest path, and no step collects a vertex's adjacency list.
    """
    edges = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges = edges.filter("high > low")
    while True:
        neighbours = pin(edges.distinct()).selectExpr(
            "stack(2, high, low, low, high) AS (id, other)"
        )
        bounds = {"lowest": F.min("other"), "highest": F.max("other")}
        neighbours = pin(with_group_aggregates(neighbours, ["id"], "other", **bounds))
        # Converged when every component is a star: any vertex with a smaller neighbour has degree 1.
        if not neighbours.filter("lowest < id AND lowest < highest").count():
            return neighbours.filter("other = lowest").selectExpr(
                "id", "least(id, lowest) AS component"
            )
        # Large star: connect each vertex's larger neighbours to the minimum id in its neighbourhood.
        edges = neighbours.filter("other > id").selectExpr(
            "other AS high", "least(id, lowest) AS low"
        )
        # Small star: connect each vertex and its smaller neighbours to the smallest of them.
        edges = with_group_aggregates(edges, ["high"], "low", lowest=F.min("low"))
        edges = edges.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
