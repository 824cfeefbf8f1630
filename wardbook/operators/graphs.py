"""Connected components and PageRank, implemented as iterative joins and aggregations.

Each pass is materialized to shared storage to truncate lineage, so losing an executor only
requires recomputing one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.frames import filter_not_null, union_all
from wardbook.operators.joins import lookup, salted_lookup
from wardbook.sources.storage import (
    materialize,
    materialize_with_metrics,
    rotate_iteration_folders,
)

# A high-degree node's outgoing edges are salted into slices of about this size, and its score is
# replicated to each slice.
EDGES_PER_SLICE = 100_000

_STEPS_PER_PASS = 6
# Relative floating-point noise in a high-degree node's score. It comes from summing many terms
# and does not shrink with more iterations.
_ROUNDING_NOISE = 1e-10


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked `node` to `root`, the smallest id in its component. Root nodes are omitted.

    `links` has two columns of non-null ids. Each node is first merged into its smallest neighbour.
    This resolves most record-linkage components, so only the rest need the iterative algorithm.
    """
    edges = _materialize_edges(links)
    parents = materialize(_lowest_neighbours(edges).toDF("node", "root"))
    contracted_edges = _relabel(
        _relabel(edges, "node", parents, edges), "root", parents, edges
    )
    stars = _contract_to_stars(_materialize_edges(contracted_edges))
    return materialize(
        _relabel(parents, "root", stars, parents).unionByName(stars).distinct()
    )


def _materialize_edges(links: DataFrame) -> DataFrame:
    """Materialize distinct edges from the larger id `node` to the smaller id `root`, minus self-loops."""
    left_col, right_col = links.columns
    edges = links.select(
        F.greatest(left_col, right_col).alias("node"),
        F.least(left_col, right_col).alias("root"),
    )
    return materialize(edges.filter("node != root").distinct())


def _relabel(
    edges: DataFrame, endpoint_col: str, labels: DataFrame, like: DataFrame
) -> DataFrame:
    """Replace the ids in `endpoint_col` with their labels, leaving unmatched ids unchanged."""
    labelled_edges = salted_lookup(
        edges, labels.toDF(endpoint_col, "label"), endpoint_col, like=like
    )
    return labelled_edges.withColumn(
        endpoint_col, F.coalesce("label", endpoint_col)
    ).drop("label")


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges until every component is a star rooted at its smallest node.

    Uses the alternating large-star and small-star algorithm (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). The edge count never grows, the number of passes is logarithmic
    in practice, and only each node's minimum neighbour is needed, never its adjacency list.
    """
    folders = rotate_iteration_folders(edges.sparkSession)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), like=edges), next(folders))
    return edges


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    return _relabel(edges, "root", _lowest_neighbours(edges), edges)


def _small_star(edges: DataFrame, like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = salted_lookup(edges, _lowest_neighbours(edges), "node", like=like)
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node either has exactly one root or is a root, but not both."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, true AS up), (root AS id, false AS up)))"
    )
    node_status = endpoints.groupBy("id").agg(
        F.expr("bool_or(up) AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank `score` per `node` from edges with `source`, `target` and positive `weight`.

    Scores sum to 1, and each is within the relative `tolerance` of the exact solution. Dangling
    nodes (those without outgoing edges) distribute their score uniformly across all nodes.

    Up to a scale factor, the solution satisfies x = base + damping * flow(x) for any positive base.
    If an iteration changes no score by more than e * base, every score has a relative error of at
    most e. This is the convergence criterion, so there is no iteration limit.
    """
    transitions = materialize(_build_transition_edges(edges))
    scores = transitions.filter("is_anchor").selectExpr(
        "target AS node", "1D AS score", "slices"
    )
    base = 1 - damping
    folders = rotate_iteration_folders(edges.sparkSession)
    while True:
        for _ in range(_STEPS_PER_PASS):
            scores = _pagerank_step(transitions, scores, base, damping)
        scores, metrics = materialize_with_metrics(
            scores,
            next(folders),
            change=f"max(abs(score - previous) - {_ROUNDING_NOISE} * score)",
            total="sum(score)",
            stranded="sum(if(is_dead_end, score, 0))",
            nodes="count(*)",
        )
        if not metrics["nodes"]:
            return scores.select("node", "score")
        # Reserve half the tolerance for error in the total used to normalise the scores.
        if metrics["change"] <= base * tolerance / (2 + tolerance):
            return scores.select(
                "node", (F.col("score") / metrics["total"]).alias("score")
            )
        # This base conserves the total score, which removes the slowest-converging error term.
        teleport_mass = (1 - damping) * metrics["total"] + damping * metrics["stranded"]
        base = teleport_mass / metrics["nodes"]


def _build_transition_edges(edges: DataFrame) -> DataFrame:
    """Compute each edge's transition probability and add a zero-weight self-loop to every node.

    The self-loop (`is_anchor`) retains nodes without incoming edges across iterations, and carries
    each node's previous score and number of `slices`.
    """
    endpoints = edges.selectExpr("source", "weight").union(
        edges.selectExpr("target", "0")
    )
    out_weights = (
        filter_not_null(endpoints, "source")
        .groupBy("source")
        .agg(
            F.expr("sum(weight) AS outflow"),
            F.expr(f"ceil(count(*) / {EDGES_PER_SLICE}) slices"),
        )
    )
    transitions = salted_lookup(edges, out_weights, "source").selectExpr(
        "*", "weight / outflow AS share", "false AS is_anchor"
    )
    self_loops = out_weights.selectExpr(
        "*", "source AS target", "0D AS share", "true AS is_anchor"
    )
    return union_all([transitions, self_loops]).selectExpr(
        *("source", "target", "share", "is_anchor", "slices"),
        "outflow = 0 AND is_anchor AS dead_end",
        "pmod(hash(target), slices) AS slice",
    )


def _pagerank_step(
    transitions: DataFrame, scores: DataFrame, base: float, damping: float
) -> DataFrame:
    # A shuffle hash join lets all iterations in a pass reuse one shuffle of the edges.
    slice_expr = "explode(sequence(0, slices - 1)) AS slice"
    source_scores = scores.selectExpr("node AS source", "score", slice_expr).hint(
        "shuffle_hash"
    )
    return (
        lookup(transitions, source_scores, ["source", "slice"], "inner")
        .groupBy(F.expr("target AS node"))
        .agg(
            F.expr(f"{base!r}D + {damping!r}D * sum(share * score) AS score"),
            F.expr("max(score) FILTER (WHERE is_anchor) AS previous"),
            F.expr("max(slices) FILTER (WHERE is_anchor) AS slices"),
            F.expr("bool_or(dead_end) AS is_dead_end"),
        )
    )
