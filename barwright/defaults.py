"""Default arguments for entry points that take only a SparkSession and a data directory.

Jobs never read the system clock, so any date can be replayed. These values match the 2025-03-10
snapshot of the tables; override them for any other date or market.
"""

from datetime import date, datetime

TODAY = date(2025, 3, 10)
BENCHMARK = "ZUQAV11"

# Run date of the catch-up plan for lagging tickers.
CATCH_UP_DAY = date(2025, 3, 1)

# Rows landed at or after this time are merged into the history instead of included in its initial build.
MERGE_FROM = datetime(2025, 2, 24)

# Trigger times of the scheduled refreshes to replay.
REFRESH_TRIGGER_TIMES = (
    datetime(2025, 2, 24, 9),
    datetime(2025, 2, 26, 9),
    datetime(2025, 3, 2, 9),
)

# Dates of the refreshes replayed before cleanup. Each runs as of the start of its day.
REFRESH_DAYS = (date(2024, 9, 2), date(2025, 2, 24), date(2025, 3, 10))

# Train/test split: models are trained on earlier sessions and evaluated from this date onward.
HOLDOUT_FROM = date(2024, 12, 1)
