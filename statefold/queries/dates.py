"""Reporting dates for the predefined jobs, fixed so that results are reproducible."""

from datetime import UTC, date, datetime

from statefold.interval import DEFAULT_START, Interval

NOW = datetime(2025, 1, 1, tzinfo=UTC)
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2024, 12, 31)

# The default interval for a load run without arguments.
HISTORY_INTERVAL = Interval(DEFAULT_START, NOW)

# Covers events from the consumer table snapshot through the end of July.
CATCH_UP_ARGUMENTS = ("2023-11-01 00:00:00", "2024-08-01 00:00:00")
CATCH_UP_INTERVAL = Interval.from_arguments(CATCH_UP_ARGUMENTS)
