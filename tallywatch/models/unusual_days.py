"""Multivariate anomaly scoring of each client's daily usage, friction and tickets.

Each signal is first converted to a residual against the client's own baseline. A single Gaussian, fitted
across all clients, then models how the residuals covary: more sessions bring more friction, for
instance. A day's score is its Mahalanobis distance, so no rule or threshold is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallywatch.functions.sql import literal, alias_exprs

SIGNALS = {
    "service_events": "log1p(service_events)",
    "service_sessions": "log1p(service_sessions)",
    "cancellations": "log1p(cancellations)",
    "spending": "log1p(greatest(cents_spent, 0) / 100)",
    "friction_events": "log1p(friction_event_count)",
    "task_sessions": "log1p(session_count)",
    "failed_sessions": "log1p(session_count - completed_session_count)",
    "task_duration": "log1p(greatest(try_divide(total_duration_sec, timed_sessions), 0) / 60)",
    "ux_tickets": "log1p(ux_tickets_count)",
}

# Added to each variance as regularization, so that a rare signal does not dominate the score whenever it occurs.
VARIANCE_FLOOR = 0.05

# Weight of the global mean in each client's baseline, as an equivalent number of the client's own days.
PRIOR_DAYS = 0.5

SCORE_DECIMALS = 6


@dataclass(frozen=True)
class DayAnomalyModel:
    """The inverse covariance matrix of the residuals, in the order of ``SIGNALS``."""

    precision: Sequence[Sequence[float]]

    def score(self, residuals: DataFrame) -> DataFrame:
        """Return each day's ``anomaly_score`` and its largest contributor, ``main_signal``."""
        contributions = (
            f"{signal} * ({' + '.join(f'{literal(weight)} * {other}' for weight, other in zip(row, SIGNALS))})"
            for signal, row in zip(SIGNALS, self.precision, strict=True)
        )
        squared_distance = " + ".join(
            f"shares[{index}]" for index in range(len(SIGNALS))
        )
        top_signal_position = "int(array_position(shares, array_max(shares)))"
        return (
            residuals.selectExpr(
                "date", "client_id", f"array({', '.join(contributions)}) AS shares"
            )
            .selectExpr(
                "*",
                f"round(sqrt(greatest({squared_distance}, 0D)), {SCORE_DECIMALS}) AS anomaly_score",
            )
            .selectExpr(
                "date",
                "client_id",
                "anomaly_score",
                f"IF(anomaly_score > 0, element_at({literal(list(SIGNALS))}, {top_signal_position}), NULL) AS main_signal",
            )
        )


def compute_baseline_residuals(daily_activity: DataFrame) -> DataFrame:
    """Subtract the client's baseline, a leave-one-out mean shrunk towards the global mean, from each day's signals.

    A client's first day is therefore compared with the global mean. Residuals are scaled down to account
    for the uncertainty of a baseline with a short history. The input is scanned twice.
    """
    signals = daily_activity.selectExpr("date", "client_id", *alias_exprs(SIGNALS))
    global_means = signals.selectExpr(
        *(f"coalesce(avg({signal}), 0D)" for signal in SIGNALS)
    ).first()
    client_window = "OVER (PARTITION BY client_id)"
    effective_days = f"(count(*) {client_window} - 1 + {literal(PRIOR_DAYS)})"

    def residual_expr(signal: str, global_mean: float) -> str:
        baseline = f"(sum({signal}) {client_window} - {signal} + {literal(PRIOR_DAYS * global_mean)}) / {effective_days}"
        return f"({signal} - {baseline}) / sqrt(1 + 1 / {effective_days}) AS {signal}"

    return signals.selectExpr(
        "date", "client_id", *map(residual_expr, SIGNALS, global_means)
    )


def fit_day_anomaly_model(residuals: DataFrame) -> DayAnomalyModel:
    """Estimate the covariance matrix in one pass. Only this small matrix is collected to the driver for inversion."""
    names = list(SIGNALS)
    row_idx, col_idx = np.triu_indices(len(names))
    covariance_exprs = (
        f"coalesce(avg({names[i]} * {names[j]}), 0D)"
        for i, j in zip(row_idx, col_idx, strict=True)
    )
    covariance = np.zeros((len(names), len(names)))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = list(
        residuals.selectExpr(*covariance_exprs).first()
    )
    return DayAnomalyModel(
        np.linalg.inv(covariance + VARIANCE_FLOOR * np.eye(len(names))).tolist()
    )
