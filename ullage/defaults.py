"""Default reporting period for jobs called from Python without dates.

The CLI never uses these defaults because all of its date options are required.
"""

from datetime import UTC, date, datetime

RUN_DATE = date(2024, 1, 8)

FIRST_RUN_DATE = date(2024, 1, 4)
LAST_RUN_DATE = date(2024, 1, 10)

PERIOD_START = datetime(2024, 1, 3, 0, 0, 0, tzinfo=UTC)
PERIOD_END = datetime(2024, 1, 9, 23, 59, 59, tzinfo=UTC)

# Models are trained on data before this date.
PREDICTION_DATE = date(2024, 1, 2)
