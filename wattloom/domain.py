"""Electricity market constants and domain types shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

NETWORK = "NEM"
LOCAL_ZONE = "Australia/Sydney"

INTERVAL = timedelta(minutes=5)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
INTERVALS_PER_HOUR = HOUR // INTERVAL

# Night is defined as 19:00 to 06:30 local time.
NIGHT_START = timedelta(hours=19)
NIGHT_LENGTH = timedelta(hours=11, minutes=30)


class Region(NamedTuple):
    state: str
    lat: float
    lon: float


# The five market regions, each with its state and a centroid used as the fallback for missing coordinates.
MARKET_REGIONS = {
    "NSW1": Region("NSW", -32.16, 147.02),
    "QLD1": Region("QLD", -22.58, 144.43),
    "VIC1": Region("VIC", -36.85, 144.28),
    "SA1": Region("SA", -34.29, 135.71),
    "TAS1": Region("TAS", -42.02, 146.60),
}

# The bounding box of Australia in degrees (inclusive).
LAT_RANGE = (-44.0, -9.0)
LON_RANGE = (112.0, 154.5)

# Maps each measure to its lowercase metric aliases in the source data.
MEASURE_METRICS = {
    "power_mw": ("power", "power_mw"),
    "emissions_tco2e": ("emissions", "emissions_tco2e", "co2_emissions"),
}
MEASURES = tuple(MEASURE_METRICS)


def utc(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or UTC).astimezone(UTC)


@dataclass(frozen=True)
class TimeWindow:
    """A half-open time range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("the ends of a window need a time zone")
        if self.start >= self.end:
            raise ValueError(f"a window must end after it starts: {self}")

    @classmethod
    def of(cls, start: str, end: str) -> TimeWindow:
        return cls(utc(start), utc(end))

    def split(self, length: timedelta) -> list[TimeWindow]:
        """Split into consecutive windows of the given length; the last one may be shorter."""
        num_windows = -((self.start - self.end) // length)
        starts = [self.start + i * length for i in range(num_windows)]
        return [
            TimeWindow(start, end)
            for start, end in zip(starts, [*starts[1:], self.end])
        ]

    def __str__(self) -> str:
        return f"{self.start.isoformat()}/{self.end.isoformat()}"
