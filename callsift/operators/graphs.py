"""Graph algorithms as iterative joins. Each pass is materialized, so plans stay short and survive executor loss.

Neighbours are always aggregated, never collected, so even a supernode with a third of all edges is handled safely.
"""

from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.skew import skew_join
from callsift.workspace import materialize, materialize_with_metrics

HOPS_PER_PASS = 4
RANK_STEPS_PER_PASS = 6
RANK_HISTORY_SIZE = 8
# After this many passes, fall back to plain iteration, which is slower but guaranteed to converge.
MAX_EXTRAPOLATED_PASSES = 20


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve `node` -> `target` pointer chains. Return `node`, the final `target`, `hops` and `has_ended`.

    Uses pointer jumping: each pass joins every path to the path starting at its current target, doubling its length.
    If a pass resolves no new paths, the remaining ones lead into a cycle and never end.
    """
    paths = materialize(
        pointers.withColumns({"hops": F.lit(1).cast("long"), "has_ended": F.lit(False)})
    )
    n_ended = 0
    while True:
        next_paths = paths.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "has_ended").alias("onward"),
        )
        extended_paths = (
            paths.where(~F.col("has_ended"))
            .join(next_paths, "target", "left")
            .select(
                "node",
                F.coalesce("onward.target", "target").alias("target"),
                (F.col("hops") + F.zeroifnull("onward.hops")).alias("hops"),
                F.coalesce("onward.has_ended", F.lit(True)).alias("has_ended"),
            )
        )
        paths, metrics = materialize_with_metrics(
            extended_paths.unionByName(paths.where("has_ended")),
            ended=F.count_if("has_ended"),
            all=F.count("*"),
        )
        if metrics["ended"] in (n_ended, metrics["all"]):
            return paths
        n_ended = metrics["ended"]


def find_nearest_roots(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the `depth` and nearest `root` of each `node` reachable over `source` -> `node` edges.

    Runs a breadth-first search with several hops per pass, breaking ties by the smallest root. Edges into visited
    nodes are pruned from later passes.
    """
    frontier = materialize(
        roots.select(
            "node", F.lit(0).alias("depth"), F.col("node").alias("root")
        ).distinct()
    )
    layers = [frontier]
    depth = 0
    edges = edges.select("source", "node").toDF("node", "next")
    while True:
        edges = materialize(
            edges.join(
                layers[-1].select(F.col("node").alias("next")), "next", "left_anti"
            )
        )
        visited = frontier
        for hop in range(depth, depth + HOPS_PER_PASS):
            visited = _expand_frontier(visited, edges, hop)
        layer, metrics = materialize_with_metrics(
            visited.where(F.col("depth") > depth), depth=F.max("depth")
        )
        layers.append(layer)
        depth += HOPS_PER_PASS
        if metrics["depth"] != depth:
            return reduce(DataFrame.unionByName, layers)
        frontier = layer.where(F.col("depth") == depth)


def _expand_frontier(visited: DataFrame, edges: DataFrame, depth: int) -> DataFrame:
    """Return the visited nodes plus the successors of those at `depth`."""
    expanded = visited.join(edges, "node", "left").select(
        "depth",
        "root",
        F.posexplode(
            F.array("node", F.when(F.col("depth") == depth, F.col("next")))
        ).alias("hops", "node"),
    )
    candidate = F.struct((F.col("depth") + F.col("hops")).alias("depth"), "root")
    return (
        expanded.where(F.isnotnull("node"))
        .groupBy("node")
        .agg(F.min(candidate).alias("best"))
        .select("node", "best.*")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a `one` - `other` edge to another node with the smallest node in its `component`.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), 'Connected Components in MapReduce and
    Beyond', which flatten even a long chain in few passes and never increase the edge count.
    """
    edges = edges.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    while True:
        edges = materialize(edges.where(F.col("high") != F.col("low")).distinct())
        adjacency = edges.select(
            F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
        )
        nodes = adjacency.groupBy("node").agg(
            F.least("node", F.min("neighbour")).alias("component"),
            (
                (F.min("neighbour") > F.col("node"))
                | (F.min("neighbour") == F.max("neighbour"))
            ).alias("in_star"),
        )
        nodes, non_star_metrics = materialize_with_metrics(
            nodes, count=F.count_if(~F.col("in_star"))
        )
        if not non_star_metrics["count"]:
            return nodes.drop("in_star")
        large_star = edges.join(nodes.withColumnRenamed("node", "low"), "low").select(
            "high", "component"
        )
        min_edges = large_star.groupBy("high").agg(F.min("component").alias("low"))
        edges = (
            skew_join(large_star, min_edges, "high")
            .select(F.col("component").alias("high"), "low")
            .unionByName(min_edges)
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Add `score`, the PageRank of each `node` over distinct `source` -> `node` edges. Scores sum to 1.

    Teleportation and dangling nodes both distribute rank uniformly, so they only scale the result. It is enough to
    solve weight = 1 + damping * (sum of incoming weight contributions) and normalize once at the end.

    Small closed cycles make plain iteration converge slowly. Each pass therefore starts from the combination of earlier
    results that minimizes the residual (Anderson acceleration), which roughly halves the passes over the edges.
    """
    source_shares = edges.groupBy("source").agg((damping / F.count("*")).alias("share"))
    # Zero-weight self-loops keep nodes without incoming edges in the aggregation.
    self_loops = nodes.select(
        "node", F.col("node").alias("source"), F.lit(0.0).alias("share")
    )
    weighted_edges = materialize(
        edges.join(source_shares, "source").unionByName(self_loops)
    )
    empty_array = F.array().cast("array<double>")
    state = nodes.select("node").withColumns(
        {"weight": F.lit(1.0), "results": empty_array, "changes": empty_array}
    )
    gram_matrix = np.zeros((0, 0))
    updated_weight = (1 + F.sum(F.col("share") * F.col("weight"))).alias("weight")
    for pass_index in count():
        weights = state.select("node", "weight")
        for _ in range(RANK_STEPS_PER_PASS):
            contributions = weighted_edges.join(
                weights.withColumnRenamed("node", "source"), "source"
            )
            weights = contributions.groupBy("node").agg(updated_weight)

        history_size = (
            min(len(gram_matrix) + 1, RANK_HISTORY_SIZE)
            if pass_index < MAX_EXTRAPOLATED_PASSES
            else 1
        )
        result, residual = F.col("result"), F.col("result") - F.col("weight")
        state = state.join(
            weights.withColumnRenamed("weight", "result"), "node"
        ).withColumns(
            {
                "results": F.slice(F.array_prepend("results", result), 1, history_size),
                "changes": F.slice(
                    F.array_prepend("changes", residual), 1, history_size
                ),
            }
        )
        state, metrics = materialize_with_metrics(
            state,
            worst=F.max(F.abs(residual) / F.greatest(result, F.lit(1.0))),
            total=F.sum(result),
            overlaps=F.array(
                *(
                    F.sum(residual * F.get("changes", lag))
                    for lag in range(history_size)
                )
            ),
        )
        if (metrics["worst"] or 0) <= tolerance:
            return nodes.join(
                state.select("node", (result / F.lit(metrics["total"])).alias("score")),
                "node",
            )
        gram_matrix = np.pad(gram_matrix, (1, 0))[:history_size, :history_size]
        gram_matrix[0, :] = gram_matrix[:, 0] = metrics["overlaps"]
        extrapolated = sum(
            F.get("results", lag) * coeff
            for lag, coeff in enumerate(_solve_extrapolation_weights(gram_matrix))
        )
        state = state.withColumn("weight", extrapolated).drop("result")


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return coefficients summing to 1 that give the minimum-norm combination of vectors with this Gram matrix."""
    scales = np.diag(gram_matrix) ** -0.5
    cosines = gram_matrix * np.outer(scales, scales) + 1e-13 * np.eye(len(scales))
    coeffs = scales * np.linalg.solve(cosines, scales)
    return (coeffs / coeffs.sum()).tolist()
