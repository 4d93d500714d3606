"""Default reporting periods for jobs; callers can override them."""

from wattloom.domain import TimeWindow, utc

ARCHIVE_WINDOW = TimeWindow.of("2026-03-31", "2026-04-07")
BACKFILL_WINDOW = TimeWindow.of("2026-04-17", "2026-05-12")
OBSERVATION_WINDOW = TimeWindow.of("2026-05-12", "2026-05-19")

INITIAL_PUBLISH_WATERMARK = utc("2026-04-01")
INCREMENT_START = utc("2026-04-06")
RELAY_PAUSE = utc("2026-05-01")

# Forecast models are trained on rows before these cutoffs and evaluated on later rows.
READINGS_TRAINING_END = utc("2026-04-05")
MARKET_TRAINING_END = utc("2026-05-12")
