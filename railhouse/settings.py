"""Business settings shared across jobs."""

from datetime import date

# Default as-of date for queries. Jobs take the date as an argument so runs are reproducible.
AS_OF = date(2025, 4, 9)

# First day of the standard calendar dimension.
CALENDAR_START = date(2025, 1, 1)

# Watermark for the initial load: only later service days are accepted.
INITIAL_WATERMARK = date(2023, 12, 31)

LOCAL_TIMEZONE = "Europe/Helsinki"

# A train is late once its delay exceeds this many minutes.
LATE_MINUTES = 5

# Delays above this threshold usually come from timestamps recorded with the wrong date.
EXTREME_DELAY_MINUTES = 720

# Minimum time a passenger needs to change trains.
TRANSFER_SECONDS = 180
