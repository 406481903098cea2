"""PageRank and connected components on the product co-purchase graph.

Edges are rows of ``target`` and ``item``, present in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from tillroll.operators.cooccurrence import (
    count_buyers_per_item,
    find_overlapping_items,
    count_shared_buyers,
)
from tillroll.operators.joins import find_hot_keys, lookup_join, salted_join
from tillroll.sources.scratch import materialize, release_scratch_tables

CONVERGENCE_CHECK_INTERVAL = 8
MAX_ITERATIONS = 200


def product_centrality(purchases: DataFrame, min_shared: int = 2) -> DataFrame:
    """Compute PageRank weighted by shared buyers, over product pairs with at least ``min_shared``."""
    edges = count_shared_buyers(purchases, min_shared)
    return page_rank(edges.select("target", "item", col("n_customers").alias("weight")))


def find_product_groups(
    purchases: DataFrame, min_shared: int = 3, min_overlap: float = 0.1
) -> DataFrame:
    """Return each product's ``group_id`` (the lowest ID in its component) and ``group_size``.

    Two products are connected if they share at least ``min_shared`` buyers and their Jaccard
    similarity is at least ``min_overlap``. An isolated product forms a group of size 1.
    """
    buyer_counts = materialize(count_buyers_per_item(purchases))
    components = connected_components(
        find_overlapping_items(purchases, buyer_counts, min_shared, min_overlap)
    )

    members = buyer_counts.join(components, "item", "left").select(
        "item", coalesce("root", "item").alias("group_id")
    )
    non_root_counts = components.groupBy(col("root").alias("group_id")).count()
    return lookup_join(members, non_root_counts, "group_id", "left").select(
        "item", "group_id", (coalesce("count", lit(0)) + 1).alias("group_size")
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-4,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compute ``n_links`` and ``centrality`` per ``item`` from undirected edges with a ``weight``.

    Iteration stops when every node's relative residual is within ``tolerance``. On an undirected
    graph, Chebyshev extrapolation from the last two iterates nearly halves the error per iteration,
    whereas power iteration only guarantees a 15% reduction. Raises ``ArithmeticError`` if it does
    not converge within ``max_iterations``.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.groupBy("target").agg(
            count("*").alias("n_links"), F.sum("weight").alias("total")
        )
    )
    transitions = lookup_join(edges, nodes, "target").select(
        "target", "item", (col("weight") / col("total") * damping).alias("share")
    )
    # Zero-weight self-loops carry each node's previous ranks, so an iteration needs only one join.
    transitions = transitions.union(nodes.select("target", "target", lit(0.0)))
    hot_keys = find_hot_keys(edges, ["target"])
    is_self_loop = col("target") == col("item")

    def update_ranks(ranks: DataFrame, step_size: float) -> DataFrame:
        contributions = (
            salted_join(transitions, ranks.hint("shuffle_hash"), ["target"], hot_keys)
            .groupBy(col("item").alias("target"))
            .agg(
                (F.sum(col("value") * col("share")) + 1 - damping).alias("given"),
                F.max(when(is_self_loop, col("value"))).alias("last"),
                F.max(when(is_self_loop, col("last"))).alias("older"),
            )
        )
        next_rank = col("older") + (col("given") - col("older")) * step_size
        return contributions.select("target", "given", "last", next_rank.alias("value"))

    # Ranks are scaled to a mean of 1 and initialized from weighted degree, a close approximation.
    initial_rank = (
        col("total") / nodes.agg(avg("total")).first()[0] * damping + 1 - damping
    )
    ranks = nodes.select(
        "target", initial_rank.alias("last"), initial_rank.alias("value")
    )
    for step_sizes in batched(
        islice(_chebyshev_strides(damping), max_iterations), CONVERGENCE_CHECK_INTERVAL
    ):
        previous_ranks, ranks = ranks, materialize(
            reduce(update_ranks, step_sizes, ranks)
        )
        release_scratch_tables(previous_ranks)
        residual = F.abs(col("given") - col("last")) / greatest(
            "given", lit(1 - damping)
        )
        max_residual, total_rank = (
            ranks.agg(F.max(residual), F.sum("given")).fillna(0).first()
        )
        if max_residual <= tolerance:
            release_scratch_tables(edges)
            centrality = (col("given") / total_rank).alias("centrality")
            item = col("target").alias("item")
            return nodes.join(ranks, "target").select(item, "n_links", centrality)
    raise ArithmeticError(f"PageRank has not converged in {max_iterations} steps")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``item`` to ``root``, the lowest node in its component. Roots have no row.

    Large-star and small-star steps alternate until every component is a star (Kiveris et al.,
    2014). This takes a logarithmic number of passes and never collects an adjacency list.
    """
    node = col("node")
    neighbour = col("other")
    min_node = col("lowest")

    def find_min_neighbours(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy(node).agg(least(node, F.min(neighbour)).alias("lowest"))

    def materialize_edges(pairs: DataFrame) -> DataFrame:
        return materialize(
            pairs.toDF("node", "other").filter(node != neighbour).distinct()
        )

    descending_edges = materialize_edges(
        edges.select(greatest("target", "item"), least("target", "item"))
    )
    while not _is_star_forest(descending_edges):
        ascending_edges = descending_edges.select(
            neighbour.alias("node"), node.alias("other")
        )
        parents = find_min_neighbours(descending_edges.union(ascending_edges))
        large_star = materialize_edges(
            lookup_join(ascending_edges, parents, "node").select(neighbour, min_node)
        )
        release_scratch_tables(descending_edges)
        parents = find_min_neighbours(large_star)
        descending_edges = materialize_edges(
            lookup_join(large_star, parents, "node")
            .select(neighbour, min_node)
            .union(parents)
        )
        release_scratch_tables(large_star)
    return descending_edges.toDF("item", "root")


def _is_star_forest(descending_edges: DataFrame) -> bool:
    """Check whether every node that has a lower-ID neighbour has degree 1."""
    endpoints = descending_edges.select(
        posexplode(array("node", "other")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.min("side").alias("side")
    )
    return degrees.filter((col("side") == 0) & (col("n") > 1)).isEmpty()


def _chebyshev_strides(damping: float) -> Iterator[float]:
    yield 1.0
    step_size = 2.0
    while True:
        step_size = 1 / (1 - damping**2 * step_size / 4)
        yield step_size
