"""Synthetic history for empty marts, so that detectors have a baseline from the first day.

Each entity's all-time profile is repeated for every date with random variation. The rows are not real
measurements: prefer a backfill where raw history exists.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywatch import defaults
from tallywatch.functions.dates import DAY_MASK_DAYS, day_mask
from tallywatch.functions.draws import RandomDraws
from tallywatch.functions.numbers import to_money, rounded_ratio
from tallywatch.functions.sql import to_column_map, to_columns, literal, alias_exprs
from tallywatch.operators.frames import union_by_name
from tallywatch.periods import ALL_TIME, DateRange, Days
from tallywatch.vocabulary import NIL_UUID

# Variation in synthetic days: the normal noise factor, and the rate and factors of anomalous days.
NORMAL_FACTOR_RANGE = (0.75, 1.25)
ANOMALY_RATE = 0.05
DROP_FACTOR_RANGE = (0.05, 0.15)
SPIKE_FACTOR_RANGE = (3.0, 5.0)

# Assumed values for measures that the profiles do not provide.
INFLOW_SHARE = 0.55
OUTFLOW_SHARE = 0.45
DEFAULT_BALANCE = 10_000
MIN_BALANCE_RATIO_RANGE = (0.5, 0.9)
VOLATILITY_RATIO_RANGE = (0.01, 0.1)
DAILY_SPENDING_RANGE = (0, 50_000)
COMPLETION_RATE_RANGE = (0.7, 0.95)
DEFAULT_DURATION_SEC = 120
MAX_DAILY_TICKETS = 2


class _RandomFactors(RandomDraws):
    """Builds SQL expressions for the random factors in one mart's synthetic rows."""

    def day_factor(self) -> str:
        """Return a per-row multiplier: usually 1, occasionally a drop or a spike."""
        anomaly_draw = self.uniform("kind of day")
        return f"""CASE WHEN {anomaly_draw} < {literal(ANOMALY_RATE / 2)} THEN {self.uniform("slump", *DROP_FACTOR_RANGE)}
                        WHEN {anomaly_draw} < {literal(ANOMALY_RATE)} THEN {self.uniform("spike", *SPIKE_FACTOR_RANGE)}
                        ELSE 1D END"""

    def near(self, column: str, if_empty: int = 0) -> str:
        """Return the profile value with random noise, floored at zero. ``if_empty`` replaces null and zero inputs."""
        base_value = f"IF({column} != 0, double({column}), {if_empty})"
        return (
            f"greatest({base_value} * {self.uniform(column, *NORMAL_FACTOR_RANGE)}, 0D)"
        )

    def swinging(self, column: str, if_empty: int = 0) -> str:
        """Like ``near``, but scaled by ``day_factor`` for measures that follow the day's drop or spike."""
        return f"{self.near(column, if_empty)} * day_factor"


def expand_over_days(profile: DataFrame, days: DateRange) -> DataFrame:
    """Repeat each profile row for every date in the range."""
    return profile.selectExpr(f"explode({days.dates()}) AS date", "*")


def _expand_with_random_factors(
    profile: DataFrame, key: Sequence[str], days: DateRange, seed: int
) -> tuple[DataFrame, _RandomFactors]:
    factors = _RandomFactors(["date", *key], seed)
    return (
        expand_over_days(profile, days).withColumns(
            to_column_map(day_factor=factors.day_factor())
        ),
        factors,
    )


def bootstrap_turnover(
    profile: DataFrame, days: DateRange, seed: int = defaults.SEED
) -> DataFrame:
    """Generate synthetic rows for the daily turnover mart from each business's profile."""
    profile = profile.withColumns(
        to_column_map(tx_count="inflow_count + outflow_count")
    )
    rows, factors = _expand_with_random_factors(profile, ["business_id"], days, seed)
    base_measures = to_column_map(
        inflow_sum=to_money(factors.swinging("inflow_sum")),
        tx_count=f"greatest(floor({factors.swinging('tx_count')}), 1)",
        balance_avg=to_money(factors.near("balance_avg", if_empty=DEFAULT_BALANCE)),
    )
    measures = {
        "inflow_sum": "inflow_sum",
        "outflow_sum": to_money(factors.swinging("outflow_sum")),
        "inflow_count": f"floor(tx_count * {literal(INFLOW_SHARE)})",
        "outflow_count": f"floor(tx_count * {literal(OUTFLOW_SHARE)})",
        "tx_count": "tx_count",
        "avg_tx_amount": to_money("inflow_sum / tx_count"),
        "unique_counterparties": f"greatest(floor({factors.near('unique_counterparties', if_empty=1)}), 1)",
        "active_day": "1",
        "cash_withdrawal_sum": to_money(factors.near("cash_withdrawal_sum")),
        "balance_avg": "balance_avg",
        "balance_min": to_money(
            f"balance_avg * {factors.uniform('lowest balance', *MIN_BALANCE_RATIO_RANGE)}"
        ),
        "balance_volatility": to_money(
            f"balance_avg * {factors.uniform('volatility', *VOLATILITY_RATIO_RANGE)}"
        ),
    }
    return rows.withColumns(base_measures).selectExpr(
        *factors.key, *alias_exprs(measures)
    )


def bootstrap_usage(
    profile: DataFrame, days: DateRange, seed: int = defaults.SEED
) -> DataFrame:
    """Generate synthetic rows for the daily usage mart from each client's per-service profile."""
    rows, factors = _expand_with_random_factors(
        profile, ["client_id", "service_id"], days, seed
    )
    base_measures = to_column_map(
        session_count=f"floor({factors.swinging('session_count', if_empty=1)})"
    )
    measures = {
        "session_count": "session_count",
        "event_count": f"greatest(floor({factors.swinging('event_count')}), session_count)",
        "tx_sum": f"rint({factors.uniform('spending', *DAILY_SPENDING_RANGE)} * day_factor * 100) / 100",
        "tx_count": f"floor({factors.swinging('tx_count')})",
        "cancel_count": f"floor({factors.near('cancel_count')})",
    }
    return rows.withColumns(base_measures).selectExpr(
        *factors.key, *alias_exprs(measures)
    )


def bootstrap_friction(
    profile: DataFrame, days: DateRange, seed: int = defaults.SEED
) -> DataFrame:
    """Generate synthetic rows for the friction mart from each client's profile, with a nil funnel id."""
    rows, factors = _expand_with_random_factors(profile, ["client_id"], days, seed)
    base_measures = to_column_map(
        session_count=f"greatest(floor({factors.near('session_count', if_empty=1)}), 1)"
    )
    completed_sessions = (
        f"floor(session_count * {factors.uniform('completed', *COMPLETION_RATE_RANGE)})"
    )
    measures = {
        "funnel_id": literal(NIL_UUID),
        "friction_event_count": f"floor({factors.swinging('friction_count')})",
        "rage_click_count": f"floor({factors.swinging('rage_click')})",
        "idle_count": f"floor({factors.swinging('idle')})",
        "ui_error_count": f"floor({factors.swinging('ui_error')})",
        "exit_without_action_count": f"floor({factors.near('exit_without')})",
        "session_count": "session_count",
        "completed_session_count": completed_sessions,
        "funnel_success_rate": rounded_ratio(
            completed_sessions, "session_count", places=4
        ),
        "avg_task_duration_sec": f"rint({factors.near('avg_duration', if_empty=DEFAULT_DURATION_SEC)} * 100) / 100",
        "ux_tickets_count": f"floor({factors.uniform('tickets', 0, MAX_DAILY_TICKETS + 1)})",
        "is_active_day": "1",
    }
    return rows.withColumns(base_measures).selectExpr(
        *factors.key, *alias_exprs(measures)
    )


def cap_profiles(profile: DataFrame, key: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` profiles, numbered in ``position``. Ordering by key makes the choice deterministic.

    The limit is applied before the window, so only the retained rows move to a single partition.
    """
    position = f"row_number() OVER (ORDER BY {', '.join(key)}) AS position"
    return profile.orderBy(*key).limit(limit).selectExpr("*", position)


def build_replacement_report(
    before: DataFrame,
    real: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    control_col: str,
    stored_days: Days = ALL_TIME,
) -> DataFrame:
    """Count rows removed, replaced, added and kept per date when real history replaced a mart's non-``real`` rows.

    ``row_count`` and ``control_total``, the sum of ``control_col``, describe the mart after the replacement.
    An entity's dates are encoded as bitmasks, so its many synthetic rows are shuffled as one. Keys are matched only on
    ``stored_days``, which must include every date in ``before``.
    """
    states = {
        "was_stored": before,
        "was_real": real,
        "is_stored": after.filter(stored_days.has_date()),
    }
    key_dates = union_by_name(
        rows.selectExpr(*key, f"date AS {state}") for state, rows in states.items()
    )
    mask_start = f"date_sub(date, pmod(unix_date(date), {DAY_MASK_DAYS})) AS first_date"
    by_entity = key_dates.groupBy(
        *to_columns(mask_start, *(name for name in key if name != "date"))
    )
    masks = by_entity.agg(
        *to_columns(*(f"{day_mask(state)} AS {state}" for state in states))
    )
    flags = (f"getbit(coalesce({state}, 0L), later) = 1 AS {state}" for state in states)
    per_key = (
        masks.selectExpr(
            "first_date", *states, f"explode(sequence(0, {DAY_MASK_DAYS - 1})) AS later"
        )
        .selectExpr("date_add(first_date, later) AS date", *flags)
        .filter("was_stored")
    )
    aggs = to_columns(
        "count_if(was_stored AND NOT was_real AND NOT is_stored) AS removed_rows",
        "count_if(was_stored AND NOT was_real AND is_stored) AS replaced_rows",
        "count(is_row) - count_if(was_stored AND is_stored) AS added_rows",
        "count_if(was_real) AS kept_rows",
        "count(is_row) AS row_count",
        "coalesce(sum(control), 0) AS control_total",
    )
    per_row = after.selectExpr("date", "true AS is_row", f"{control_col} AS control")
    return union_by_name([per_key, per_row]).groupBy("date").agg(*aggs)
