"""Graph analysis of payments between the bank's registered businesses."""

from pyspark.sql import DataFrame

from tallywatch.functions.sql import to_columns
from tallywatch.operators.frames import join_salted
from tallywatch.operators.graph import (
    connected_components,
    find_nearest_origins,
    get_neighbours,
    to_undirected_edges,
)
from tallywatch.operators.turnover import IS_INFLOW, IS_OUTFLOW, successful_transactions
from tallywatch.scratch import materialize


def _filter_registered(
    df: DataFrame, id_column: str, businesses: DataFrame
) -> DataFrame:
    """Keep rows whose ``id_column`` is a registered business. Salting avoids skew from high-degree nodes."""
    return join_salted(
        materialize(df, "pairs").rows,
        businesses.selectExpr(f"business_id AS {id_column}"),
        [id_column],
    )


def find_payment_groups(transactions: DataFrame, businesses: DataFrame) -> DataFrame:
    """Assign each registered business to its connected component in the undirected payment graph.

    The group id is the smallest business id in the component. A business without partners forms its own group.
    """
    pairs = to_undirected_edges(
        successful_transactions(transactions), "business_id", "counterparty_id"
    )
    edges = materialize(
        _filter_registered(
            _filter_registered(pairs, "low", businesses), "high", businesses
        ),
        "links",
    )
    degrees = (
        get_neighbours(edges.rows)
        .groupBy("node")
        .agg(*to_columns("count(*) AS partners"))
    )
    nodes = businesses.selectExpr("business_id AS node").join(degrees, "node", "left")
    labelled_nodes = materialize(connected_components(nodes, edges), "members").rows
    component_stats = labelled_nodes.groupBy("component").agg(
        *to_columns("min(node) AS group_id", "count(*) AS group_size")
    )
    return join_salted(labelled_nodes, component_stats, ["component"]).selectExpr(
        "node AS business_id",
        "group_id",
        "group_size",
        "coalesce(partners, 0) AS partner_count",
    )


def find_downstream_exposure(
    origins: DataFrame, transactions: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Return the origins and every registered business reachable from them through any number of payments.

    A payment may be recorded as either the payer's outflow or the payee's inflow.
    """
    payment_edges = (
        successful_transactions(transactions)
        .filter(f"({IS_INFLOW} OR {IS_OUTFLOW}) AND business_id != counterparty_id")
        .selectExpr(
            f"IF({IS_OUTFLOW}, business_id, counterparty_id) AS node",
            f"IF({IS_OUTFLOW}, counterparty_id, business_id) AS target",
        )
        .distinct()
    )
    reachable_nodes = find_nearest_origins(
        origins.selectExpr("business_id AS node"),
        _filter_registered(payment_edges, "target", businesses),
    )
    return reachable_nodes.selectExpr(
        "node AS business_id", "hops", "origin AS source_business_id"
    )
