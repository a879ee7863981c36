"""Default dates and file tag for queries that are given only a folder of input tables."""

from datetime import date, datetime

from tillsweep.operators.calendar import Period

AS_OF = datetime(2024, 2, 28, 18)
MONTH_END_AS_OF = datetime(2024, 2, 29, 18)
TODAY = AS_OF.date()
SUMMARY_DATE = date(2024, 1, 31)

FIRST_TRADING_DAY = date(2023, 12, 1)
TO_DATE = Period(FIRST_TRADING_DAY, TODAY)
TO_MONTH_END = Period(FIRST_TRADING_DAY, MONTH_END_AS_OF.date())
MISSED_DAYS = Period(date(2024, 2, 27), MONTH_END_AS_OF.date())
PAST_MONTHS = Period(FIRST_TRADING_DAY, date(2024, 1, 31))

# Start dates of the holdout sets used to evaluate the models.
VERDICTS_HOLDOUT_START = date(2024, 2, 20)
DISPUTES_HOLDOUT_START = date(2024, 2, 10)
TAKINGS_HOLDOUT_START = date(2024, 2, 10)
DELIVERIES_HOLDOUT_START = date(2024, 1, 20)

FILE_TAG = "TST"
