"""Graph algorithms implemented as iterative joins. No step collects a node's full adjacency list."""

from pyspark.sql import DataFrame

from tallywatch.functions.sql import to_column_map, to_columns
from tallywatch.operators.frames import join_salted, union_by_name
from tallywatch.scratch import Saved, materialize

# Breadth-first search compacts its per-hop results beyond this many layers, to keep query plans small.
_MAX_LAYERS = 16


def to_undirected_edges(
    pairs: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return distinct undirected edges as ``low`` and ``high``, excluding self-loops."""
    filtered_pairs = pairs.filter(f"{src_column} != {dst_column}")
    return filtered_pairs.selectExpr(
        f"least({src_column}, {dst_column}) AS low",
        f"greatest({src_column}, {dst_column}) AS high",
    ).distinct()


def get_neighbours(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into both directions, as ``node`` and ``neighbour``."""
    return edges.selectExpr("stack(2, low, high, high, low) AS (node, neighbour)")


def connected_components(nodes: DataFrame, edges: Saved) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by the id of an arbitrary member."""
    leader_mappings, _ = contract_graph(edges)
    return resolve_components(nodes, leader_mappings)


def contract_graph(edges: Saved, until: int = 0) -> tuple[list[DataFrame], Saved]:
    """Contract the graph to at most ``until`` edges. Return each iteration's leader mapping and the remaining edges.

    In each iteration, every ``node`` merges into a ``leader``: the node with the lowest hash among itself and its
    neighbours. Reseeding the hash shrinks the graph by a constant fraction per iteration, so even a long
    chain takes a logarithmic number of iterations (randomised contraction: Bögeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020).
    """
    leader_mappings = []
    while edges.row_count > until:
        leaders = materialize(
            _select_leaders(edges.rows, salt=len(leader_mappings)), "leaders"
        ).rows
        edges = materialize(_contract_edges(edges.rows, leaders), "links")
        leader_mappings.append(leaders)
    return leader_mappings, edges


def resolve_components(nodes: DataFrame, leader_mappings: list[DataFrame]) -> DataFrame:
    """Label each ``node`` with its ``component``: its final leader after applying all mappings."""
    labels = nodes.selectExpr("*", "node AS leader")
    if leader_mappings:
        # Compose the mappings in reverse order, so that most joins are between small tables.
        final_mapping = leader_mappings[-1]
        for mapping in reversed(leader_mappings[:-1]):
            final_mapping = materialize(
                _update_leaders(mapping, final_mapping), "leaders"
            ).rows
        labels = _update_leaders(labels, final_mapping)
    return labels.withColumnRenamed("leader", "component")


def _select_leaders(edges: DataFrame, salt: int) -> DataFrame:
    def build_sort_key(node_column: str) -> str:
        return (
            f"struct(xxhash64({salt}, {node_column}) AS draw, {node_column} AS holder)"
        )

    min_sort_key = (
        f"least(min({build_sort_key('neighbour')}), {build_sort_key('node')})"
    )
    return (
        get_neighbours(edges)
        .groupBy("node")
        .agg(*to_columns(f"{min_sort_key}.holder AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Map edge endpoints to their leaders. One salted join covers both endpoints and handles high-degree nodes."""
    endpoints = join_salted(
        edges.selectExpr("low", "high", "explode(array(low, high)) AS node"),
        leaders,
        ["node"],
    )
    leader_pairs = endpoints.groupBy("low", "high").agg(
        *to_columns("min(leader) AS one", "max(leader) AS other")
    )
    return to_undirected_edges(leader_pairs, "one", "other")


def _update_leaders(df: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Remap each row's leader through ``next_mapping``, leaving unmatched leaders unchanged."""
    joined_df = join_salted(
        df,
        next_mapping.selectExpr("node AS leader", "leader AS later_leader"),
        ["leader"],
        "left",
    )
    return joined_df.withColumns(
        to_column_map(leader="coalesce(later_leader, leader)")
    ).selectExpr(*df.columns)


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Find every ``node`` reachable from the origins by breadth-first search along ``node`` to ``target`` edges.

    ``hops`` is the shortest path length, and ``origin`` is the smallest origin id at that distance. Each
    iteration materializes only newly visited nodes.
    """
    frontier = materialize(
        origins.selectExpr("node", "0 AS hops", "node AS origin").distinct(), "reached"
    )
    if frontier.row_count:
        edges = materialize(edges, "edges").rows
    visited_layers = [frontier.rows]
    while frontier.row_count:
        grouped_by_target = join_salted(edges, frontier.rows, ["node"]).groupBy(
            *to_columns("target AS node")
        )
        candidates = grouped_by_target.agg(
            *to_columns("min(hops) + 1 AS hops", "min(origin) AS origin")
        )
        frontier = materialize(
            candidates.join(union_by_name(visited_layers), "node", "left_anti"),
            "reached",
        )
        visited_layers.append(frontier.rows)
        if len(visited_layers) > _MAX_LAYERS:
            visited_layers = [
                materialize(union_by_name(visited_layers), "reached").rows
            ]
    return union_by_name(visited_layers)
