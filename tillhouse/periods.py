"""The reporting calendar: default dates for queries."""

from datetime import date

REPORT_YEAR = 2024

# Load dates of the current and previous daily runs.
LOAD_DATE = date(REPORT_YEAR, 12, 31)
PREVIOUS_LOAD_DATE = date(REPORT_YEAR, 12, 30)

# Inclusive end dates of the initial load, for merged and refreshed tables respectively.
FIRST_MERGE_THROUGH = date(REPORT_YEAR, 6, 30)
LAST_MONTH_CLOSE = date(REPORT_YEAR, 11, 30)

# Customers with no records landed since this date are dormant.
DORMANT_CUTOFF = date(REPORT_YEAR, 7, 1)

# Inclusive training data cutoffs for the customer models and the daily forecast.
TRAINING_CUTOFF = date(REPORT_YEAR, 9, 30)
FORECAST_CUTOFF = date(REPORT_YEAR, 12, 3)

# A load date after the last month-end close whose drops are later found to be invalid.
WITHDRAWN_DATE = date(REPORT_YEAR, 12, 16)
