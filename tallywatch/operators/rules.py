"""Declarative alert rules, each defining a metric, direction, baseline and message template."""

import json
import math
import os
from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import StrEnum
from pathlib import Path

from tallywatch import defaults
from tallywatch.functions.text import validate_template
from tallywatch.operators.series import SERIES_BY_METRIC, Series

# SQL expression for each message template placeholder. The trend labels are Russian for "drop" and "spike".
MESSAGE_FIELDS = {
    "metric": "metric_name",
    "trend": "IF(deviation_sigma < 0, 'падение', 'всплеск')",
    "value": "metric_value",
    "mean": "baseline_mean",
    "std": "baseline_std",
    "sigma": "deviation_sigma",
}


class Direction(StrEnum):
    """The direction of deviation that triggers a rule."""

    BOTH = "both"
    DROP = "drop"
    SPIKE = "spike"


@dataclass(frozen=True)
class Rule:
    """An alert rule that fires when a daily metric is at least ``threshold`` standard deviations from its baseline.

    ``side`` sets the direction to monitor. The baseline consists of the days with data in the preceding
    ``window_days`` calendar days, and entities with fewer than ``min_days`` of them are not scored.
    ``anomaly_type`` overrides the default type derived from the series and direction.
    """

    metric: str
    side: Direction
    message: str = "{metric}: {value:.2f} (норма {mean:.2f} ± {std:.2f})"
    threshold: float = defaults.THRESHOLD
    window_days: int = defaults.BASELINE_DAYS
    min_days: int = defaults.MIN_HISTORY_DAYS
    anomaly_type: str | None = None

    def __post_init__(self) -> None:
        if self.metric not in SERIES_BY_METRIC:
            raise ValueError(
                f"Unknown metric {self.metric!r}; use one of {sorted(SERIES_BY_METRIC)}."
            )
        if self.side not in list(Direction):
            raise ValueError(
                f"Unknown side {self.side!r}; use one of {[side.value for side in Direction]}."
            )
        if not self.threshold > 0:
            raise ValueError(
                f"The threshold for {self.metric} must be positive, not {self.threshold}."
            )
        if (
            not isinstance(self.window_days, int)
            or not 1 <= self.min_days <= self.window_days
        ):
            raise ValueError(
                f"window_days for {self.metric} must be a whole number, and min_days from 1 to it."
            )
        validate_template(self.message, MESSAGE_FIELDS)

    @property
    def series(self) -> Series:
        """The series that contains this rule's metric."""
        return SERIES_BY_METRIC[self.metric]

    @property
    def alert_type(self) -> str:
        """The anomaly type of this rule's alerts. A rule that detects spikes never defaults to a ``_drop`` type."""
        default_type = self.series.anomaly_type
        if default_type.endswith("_drop") and self.side != Direction.DROP:
            default_type = default_type.removesuffix("drop") + (
                "spike" if self.side == Direction.SPIKE else "anomaly"
            )
        return self.anomaly_type or default_type

    @property
    def limits(self) -> tuple[float, float]:
        """The lower and upper z-score limits at or beyond which the rule fires."""
        return (
            -math.inf if self.side == Direction.SPIKE else -float(self.threshold),
            math.inf if self.side == Direction.DROP else float(self.threshold),
        )


# The standard rules, using the message wording that analysts are familiar with.
TURNOVER_RULES = (
    Rule(
        "inflow_sum",
        Direction.BOTH,
        "{trend} входящих оборотов: {value:.0f} руб (норма {mean:.0f} ± {std:.0f})",
    ),
    Rule(
        "tx_count",
        Direction.BOTH,
        "{trend} числа транзакций: {value:.0f} (норма {mean:.1f} ± {std:.1f})",
    ),
)
USAGE_RULES = (
    Rule(
        "session_count",
        Direction.DROP,
        "Падение сессий: {value:.0f} (норма {mean:.1f} ± {std:.1f})",
    ),
    Rule(
        "unique_services_used",
        Direction.DROP,
        "Сокращение числа используемых сервисов: {value:.0f} (норма {mean:.1f} ± {std:.1f})",
    ),
)
FRICTION_RULES = (
    Rule(
        "friction_event_count",
        Direction.SPIKE,
        "Всплеск friction-событий: {value:.0f} (норма {mean:.1f} ± {std:.1f})",
    ),
    Rule(
        "funnel_success_rate",
        Direction.DROP,
        "Падение успешности воронок: {value:.2%} (норма {mean:.2%} ± {std:.2%})",
    ),
    Rule(
        "avg_task_duration_sec",
        Direction.SPIKE,
        "Рост времени выполнения задач: {value:.0f}с (норма {mean:.0f} ± {std:.0f})",
    ),
)
STANDARD_RULES = TURNOVER_RULES + USAGE_RULES + FRICTION_RULES

FUNNEL_RULES = (
    Rule("friction_per_session", Direction.SPIKE),
    Rule("success_rate", Direction.DROP),
)

type Rules = Iterable[Rule] | str | os.PathLike


def get_standard_rule(metric: str) -> Rule:
    """Return the standard rule for a metric."""
    return {rule.metric: rule for rule in STANDARD_RULES}[metric]


def load_rules(rules: Rules, threshold: float | None = None) -> tuple[Rule, ...]:
    """Load and validate rules from an iterable or from a JSON file that lists each rule's fields.

    In a file, the entry ``"standard"`` expands to all standard rules. ``threshold`` overrides every
    rule's threshold. Only one rule per metric is allowed, because the metric is part of the alert key.
    """
    if isinstance(rules, str | os.PathLike):
        rules = _read_rules(Path(rules))
    rules = tuple(
        rule if threshold is None else replace(rule, threshold=threshold)
        for rule in rules
    )
    metrics = [rule.metric for rule in rules]
    if not metrics or len(set(metrics)) < len(metrics):
        raise ValueError(
            f"Give at least one rule and at most one per metric, not {metrics}."
        )
    return rules


def _read_rules(path: Path) -> list[Rule]:
    rules: list[Rule] = []
    try:
        for entry in json.loads(path.read_text(encoding="utf-8")):
            rules += STANDARD_RULES if entry == "standard" else [Rule(**entry)]
    except TypeError as error:
        raise ValueError(f"{path} is not a list of rules: {error}") from error
    return rules


def group_rules_by_series(rules: Iterable[Rule]) -> dict[Series, list[Rule]]:
    """Group rules by series so that each series can be scored in a single pass."""
    rules_by_series: dict[Series, list[Rule]] = {}
    for rule in rules:
        rules_by_series.setdefault(rule.series, []).append(rule)
    return rules_by_series


def get_max_window_days(rules: Iterable[Rule]) -> int:
    """Return the number of days of history that the rules require."""
    return max(rule.window_days for rule in rules)
