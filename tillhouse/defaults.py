"""Default values for job date parameters.

Jobs never read the system clock, so reruns produce the same tables. Scheduled runs pass their dates explicitly.
"""

from datetime import date, datetime

RUN_TIME = datetime(2024, 7, 1, 6)
BATCH_DAY = RUN_TIME.date()
# Exclusive end date of the reporting period.
REPORT_DAY = date(2024, 6, 1)
# Train/test split: models train on data before this date and are evaluated on data from this date onward.
HOLDOUT_DAY = date(2024, 4, 1)
# The repeat purchase model has a 90-day prediction horizon, so it needs an earlier test cutoff.
REPEAT_CUTOFF_DAY = date(2024, 3, 1)
# As-of timestamp for point-in-time queries on the customer dimension.
HISTORY_TIME = datetime(2024, 1, 1)
# The recovery drill interrupts the batch containing loads on or after this date.
DRILL_SPLIT_DAY = date(2024, 6, 15)
# Customers who haven't ordered since this time have their personal data erased.
INACTIVE_SINCE = datetime(2024, 1, 1)
