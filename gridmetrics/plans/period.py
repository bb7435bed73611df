"""Default reporting period for plans, as UTC dates."""

from datetime import date

FIRST_DAY = date(2025, 8, 30)
LAST_DAY = date(2025, 9, 2)
