"""K-means clustering of businesses into peer groups with similar cash-flow features."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from tallywatch.defaults import MIN_HISTORY_DAYS, SEED
from tallywatch.functions.numbers import to_cents, deviation
from tallywatch.functions.sql import to_columns, literal, alias_exprs
from tallywatch.operators.turnover import (
    IS_CASH_WITHDRAWAL,
    IS_INFLOW,
    successful_transactions,
)
from tallywatch.periods import DAY

log = logging.getLogger(__name__)

FEATURES = {
    "log_count": "log1p(sum(tx_count))",
    "log_amount": "coalesce(log1p(try_divide(sum(cents_moved), sum(amounts) * 100)), 0D)",
    "inflow_share": "sum(inflows) / sum(tx_count)",
    "cash_share": "sum(withdrawals) / sum(tx_count)",
    "weekend_share": "sum(IF(weekday(date) >= 5, tx_count, 0)) / sum(tx_count)",
}

_BUSINESSES_PER_TASK = 100_000

# In standard deviations: k-means has converged when no centroid moves further than this.
_CONVERGENCE_TOLERANCE = 1e-3
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class PeerGroupModel:
    """Feature scaling parameters, cluster centroids in standardized units, and whether the fit converged."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]]
    settled: bool = True

    def assign(self, features: DataFrame) -> DataFrame:
        """Add ``cluster_id``, the index of the nearest centroid. Also works for businesses not seen in training."""
        scaled_exprs = _standardized_feature_exprs(self.means, self.deviations)
        distances = ", ".join(
            " + ".join(
                f"pow({value} - ({literal(coord)}), 2)"
                for value, coord in zip(scaled_exprs, centroid, strict=True)
            )
            for centroid in self.centres
        )
        nearest_cluster = "int(array_position(distances, array_min(distances)) - 1)"
        with_distances = features.selectExpr(
            "*", f"CAST(array({distances}) AS array<double>) AS distances"
        )
        return with_distances.selectExpr(
            *features.columns, f"{nearest_cluster} AS cluster_id"
        )


def build_cash_flow_features(transactions: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each business with at least ``MIN_HISTORY_DAYS`` active days."""
    daily_aggs = to_columns(
        "count(*) AS tx_count",
        "count(amount) AS amounts",
        f"sum(abs({to_cents('amount')})) AS cents_moved",
        f"count_if({IS_INFLOW}) AS inflows",
        f"count_if({IS_CASH_WITHDRAWAL}) AS withdrawals",
    )
    return (
        successful_transactions(transactions)
        .groupBy(*to_columns(DAY.of("operation_time"), "business_id"))
        .agg(*daily_aggs)
        .groupBy("business_id")
        .agg(*to_columns("count(*) AS active_days", *alias_exprs(FEATURES)))
        .filter(f"active_days >= {MIN_HISTORY_DAYS}")
        .drop("active_days")
    )


def fit_peer_groups(
    features: DataFrame,
    groups: int,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> PeerGroupModel:
    """Fit the feature scaling and the centroids. Clusters are numbered from least to most active."""
    business_count, means, stddevs = features.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in FEATURES)})",
        f"array({', '.join(map(deviation, FEATURES))})",
    ).first()
    if not business_count:
        return PeerGroupModel([], [], [])
    if not any(stddevs):
        return PeerGroupModel(means, stddevs, [[0.0] * len(FEATURES)])
    # K-means samples its initial centroids by row position, so partitioning and order must depend only on the ids.
    vectors = (
        features.repartition(
            math.ceil(business_count / _BUSINESSES_PER_TASK) + 1, "business_id"
        )
        .sortWithinPartitions("business_id")
        .select(
            array_to_vector(
                array(*to_columns(*_standardized_feature_exprs(means, stddevs)))
            ).alias("features")
        )
    )
    model = KMeans(
        k=groups, seed=seed, tol=_CONVERGENCE_TOLERANCE, maxIter=max_iterations
    ).fit(vectors)
    if not (converged := model.summary.numIter < max_iterations):
        log.warning(
            "The peer groups had not settled after %d iterations", max_iterations
        )
    return PeerGroupModel(
        means,
        stddevs,
        sorted(centroid.tolist() for centroid in model.clusterCenters()),
        converged,
    )


def _standardized_feature_exprs(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[str]:
    return [
        f"(({name} - ({literal(mean)})) / {literal(stddev)})" if stddev else "0D"
        for name, mean, stddev in zip(FEATURES, means, stddevs, strict=False)
    ]
