"""The event-time interval covered by a load."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

# Default start time for a load, and the format of its arguments: yyyy-MM-dd HH:mm:ss.
DEFAULT_START = datetime(2020, 1, 1, tzinfo=UTC)
ARGUMENT_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
MAX_ARGUMENTS = 2


class ArgumentError(ValueError):
    """Raised for invalid arguments, such as interval bounds that cannot be parsed."""


@dataclass(frozen=True)
class Interval:
    """A time range with inclusive bounds. Naive datetimes are treated as UTC.

    A start after the end is allowed and matches no events.
    """

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))

    @classmethod
    def from_arguments(
        cls, arguments: Sequence[str], now: datetime | None = None
    ) -> Self:
        """Parse ``[start [end]]``; the start defaults to 2020-01-01 and the end to now.

        Unlike scheduler requests, these arguments may include fractional seconds.
        """
        if len(arguments) > MAX_ARGUMENTS:
            raise ArgumentError(
                f"Give a start and an end at most, not {len(arguments)} values."
            )
        bounds = [_parse_argument(text) for text in arguments]
        defaults = [DEFAULT_START, now or datetime.now(UTC)]
        return cls(*bounds, *defaults[len(bounds) :])


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC; a naive datetime is assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _parse_argument(text: str) -> datetime:
    if not re.fullmatch(ARGUMENT_PATTERN + r"(\.[0-9]{1,9})?", text):
        raise ArgumentError(f"{text!r} is not written as yyyy-MM-dd HH:mm:ss[.ffffff].")
    try:
        return datetime.fromisoformat(text)
    except ValueError as error:
        raise ArgumentError(f"{text!r} is not a possible time.") from error
