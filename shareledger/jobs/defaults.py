"""Default job parameters for the month-end run of 1 June 2024.

Jobs never read the system clock, so reruns are deterministic. Override these values for other runs.
"""

from datetime import date, datetime

RUN_TIME = datetime(2024, 6, 1, 12, 34, 56)
RECORD_DATE = date(2024, 1, 1)
CLOSING_DATE = date(2024, 1, 1)
HOME_EXCHANGE = "Korvane Stock Exchange"

# Models train on trades before these dates; later trades are held out for evaluation.
TRAINING_CUTOFF = date(2024, 3, 1)
FORECAST_MONTH = date(2024, 5, 1)
