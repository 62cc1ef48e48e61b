"""Default values for parameters shared across jobs."""

import os
from datetime import UTC, date, datetime

# Environment variables (ISO format) that an orchestrator can set for all jobs in a run.
RUN_TIME_VARIABLE = "TALLYWATCH_RUN_TIME"
HISTORY_START_VARIABLE = "TALLYWATCH_HISTORY_START"

# Earlier event timestamps indicate an uninitialized clock.
EARLIEST_PLAUSIBLE_DAY = date(2000, 1, 1)

# Refresh lookback windows, relative to the run date, to pick up late-arriving rows.
DAILY_LOOKBACK_DAYS = 2
MONTHLY_LOOKBACK_DAYS = 32

# Baseline windows in calendar days, and the minimum number of days with data required to score an entity.
BASELINE_DAYS = 30
LONG_BASELINE_DAYS = 90
MIN_HISTORY_DAYS = 5

# Z-score threshold: the number of standard deviations from the baseline mean at which a rule fires.
THRESHOLD = 2.0

# Days of synthetic history written by a cold start, and the random seed used to generate it.
COLD_START_DAYS = 30
SEED = 42


def default_run_time() -> datetime:
    """Return the default run time from the environment, falling back to the current UTC time."""
    env_value = os.environ.get(RUN_TIME_VARIABLE)
    return datetime.fromisoformat(env_value) if env_value else datetime.now(UTC)


def default_history_start() -> date:
    """Return the start date for full-history reports from the environment, or ``EARLIEST_PLAUSIBLE_DAY`` if unset."""
    env_value = os.environ.get(HISTORY_START_VARIABLE)
    return date.fromisoformat(env_value) if env_value else EARLIEST_PLAUSIBLE_DAY
