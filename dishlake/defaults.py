"""Default parameters for the standard reporting period.

The values are fixed rather than derived from the current time, so job runs are reproducible.
"""

from datetime import date, datetime

AS_OF = date(2024, 12, 31)
YEAR = AS_OF.year

# Default timestamp for loaded rows that have none, and the upper bound for generated data.
PERIOD_END = datetime(2025, 1, 1)

SEED = 2024

# Models train on data before these dates; the rest of the period is held out for evaluation.
TRAINING_END = date(2024, 10, 1)
FORECAST_START = date(2024, 12, 1)
