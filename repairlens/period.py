"""Default reporting period for queries.

The library never reads the system clock, so every run is reproducible.
"""

from datetime import date, datetime, timedelta

WEEK = timedelta(days=7)

FIRST_DAY = date(2023, 2, 1)
RUN_TIME = datetime(2023, 8, 24, 15, 17)
RUN_DATE = RUN_TIME.date()
NEXT_RUN_DATE = RUN_DATE + timedelta(days=1)
PREVIOUS_RUN_TIME = RUN_TIME - WEEK
WEEKLY_RUN_DATES = tuple(RUN_DATE - weeks * WEEK for weeks in (3, 2, 1, 0))
# Models are trained on data before this cutoff and evaluated on the rest.
TRAINING_END = datetime(2023, 7, 1)
