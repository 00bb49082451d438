"""Parameters for the built-in queries."""

from datetime import UTC, datetime


def _ms(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> int:
    return int(datetime(year, month, day, hour, minute, tzinfo=UTC).timestamp()) * 1000


# User agent of the site's first-party client.
OWN_AGENT = "Java Demo Client/1.0"

# Time zone of a client that does not log in UTC.
CLIENT_ZONE = "America/New_York"

# Inclusive ranges of window end times: one over stored results and two over the recorded traffic.
DASHBOARD_RANGE = (_ms(2025, 3, 7, 12), _ms(2025, 3, 9))
TRAFFIC_RANGE = (_ms(2025, 3, 9, 23), _ms(2025, 3, 10, 1))
BACKFILL_RANGE = (_ms(2025, 3, 9, 22, 10), _ms(2025, 3, 10, 1))
DASHBOARD_RANGES = {"recent": DASHBOARD_RANGE, "early": (1_000, 2_000)}

# Arrival-time cutoffs that split replayed traffic into batches.
MIDNIGHT = _ms(2025, 3, 10)
HOURLY_CUTOFFS = (_ms(2025, 3, 9, 23), MIDNIGHT, _ms(2025, 3, 10, 1))

# Labelled requests before this timestamp form the training set; those at or after it form the holdout set.
HOLDOUT_CUTOFF = _ms(2025, 3, 10, 1)
