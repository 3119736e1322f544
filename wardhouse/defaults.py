"""Default dates for the built-in jobs.

Loaders and reports take the time as an argument instead of reading the system clock, so every
run is reproducible.
"""

from datetime import date, datetime

from wardhouse.periods import Period

# Date range for a warehouse without a date dimension. An existing dimension takes precedence.
CALENDAR_PERIOD = Period(date(2023, 1, 1), date(2025, 12, 31))

# Date range covered by the stays in the existing warehouse.
HISTORY_PERIOD = Period(date(2023, 3, 1), date(2024, 5, 31))

REPORT_TIME = datetime(2024, 5, 31, 23, 10)
LOAD_TIME = datetime(2025, 5, 31, 22, 0)
