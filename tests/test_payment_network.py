"""Tests for the payment graph algorithms, checked against a plain Python breadth-first search."""

import itertools
from collections import defaultdict

from tallywatch.operators.payments import find_downstream_exposure, find_payment_groups
from tallywatch.plans import investigations
from tallywatch.plans.definitions import load_sql_definition
from tallywatch.sources.schemas import BUSINESSES, TRANSACTIONS
from tallywatch.vocabulary import INFLOW, OUTFLOW
from tests.builders import business, make_df, transaction
from tests.comparing import run_sql, collect_tuples


def search(adjacency, origins):
    """Run a multi-source BFS and return ``{node: (hops, nearest origin)}``, breaking ties by smallest origin ID."""
    visited = frontier = {origin: (0, origin) for origin in origins}
    while frontier:
        candidates = [
            (target, (hops + 1, origin))
            for node, (hops, origin) in frontier.items()
            for target in adjacency[node]
        ]
        frontier = {
            target: path_info
            for target, path_info in sorted(candidates, reverse=True)
            if target not in visited
        }
        visited = visited | frontier
    return visited


def column(query, source_dir):
    return run_sql(query, source_dir).column(0).to_pylist()


def payment(payer, payee, **values):
    return transaction(
        "2026-03-10",
        **{"business_id": payer, "counterparty_id": payee, "direction": OUTFLOW}
        | values,
    )


def test_payment_groups(spark, any_data):
    business_ids = set(column("SELECT business_id FROM business_clients", any_data))
    neighbours = defaultdict(set)
    for row in run_sql(
        load_sql_definition("successful_transactions"), any_data
    ).to_pylist():
        for src, dst in itertools.permutations(
            {row["business_id"], row["counterparty_id"]} & business_ids, 2
        ):
            neighbours[src].add(dst)
    components = {node: search(neighbours, [node]) for node in business_ids}
    expected = [
        (node, min(component), len(component), len(neighbours[node]))
        for node, component in components.items()
    ]
    assert collect_tuples(
        investigations.business_payment_groups(spark, any_data)
    ) == sorted(expected)


def test_payment_groups_for_long_chain_star_and_isolated_node(spark):
    chain = [f"chain{i:03d}" for i in range(200)]
    spokes = [f"spoke{i}" for i in range(100)]
    rows = [
        *itertools.starmap(payment, itertools.pairwise(chain)),
        *(payment("the hub", spoke, direction=None) for spoke in spokes),
        payment("alone", "alone"),
        payment("alone", None),
        payment("alone", "outsider"),
        payment("outsider", "the hub"),
        payment("alone", chain[0], status="failed"),
    ]
    businesses_df = make_df(
        spark, BUSINESSES, map(business, [*chain, *spokes, "the hub", "alone"])
    )
    groups_df = (
        find_payment_groups(make_df(spark, TRANSACTIONS, rows), businesses_df)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert collect_tuples(groups_df) == [
        ("alone", 1, 1),
        ("chain000", 200, 200),
        ("spoke0", 101, 101),
    ]


def test_inflow_drop_exposure(spark, sample):
    business_ids = set(column("SELECT business_id FROM business_clients", sample))
    origins = column(
        f"SELECT entity_id FROM ({load_sql_definition('inflow_anomalies')}) WHERE deviation_sigma < 0",
        sample,
    )
    transactions_sql = f"FROM ({load_sql_definition('successful_transactions')}) WHERE date BETWEEN '2026-03-02' AND '2026-03-31'"
    payees = defaultdict(set)
    for row in run_sql(transactions_sql, sample).to_pylist():
        if row["direction"] == OUTFLOW:
            payees[row["business_id"]] |= {row["counterparty_id"]} & business_ids
        elif row["direction"] == INFLOW:
            payees[row["counterparty_id"]] |= {row["business_id"]} & business_ids
    expected = sorted(
        (node, *path_info) for node, path_info in search(payees, origins).items()
    )
    assert len(expected) > len(origins)
    assert (
        collect_tuples(investigations.inflow_drop_exposure(spark, sample)) == expected
    )


def test_exposure_uses_shortest_path_and_breaks_ties_by_smallest_origin_id(spark):
    rows = [
        *(
            payment(payer, payee)
            for payer, payee in [
                "Za",
                "Yb",
                "Zb",
                "ba",
                "ac",
                "ca",
                "cc",
                "cX",
                "Xe",
                "fa",
            ]
        ),
        payment("d", "c", direction=INFLOW),
        payment("a", "e", direction="other"),
    ]
    origins_df, businesses_df = (
        make_df(spark, BUSINESSES, map(business, ids)) for ids in ("YZZ", "abcdef")
    )
    assert collect_tuples(
        find_downstream_exposure(
            origins_df, make_df(spark, TRANSACTIONS, rows), businesses_df
        )
    ) == [
        ("Y", 0, "Y"),
        ("Z", 0, "Z"),
        ("a", 1, "Z"),
        ("b", 1, "Y"),
        ("c", 2, "Z"),
        ("d", 3, "Z"),
    ]
