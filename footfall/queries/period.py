"""The default reporting period for queries."""

from datetime import datetime, timedelta

# End of the period, used as the reference time for search recency and inactivity durations.
AS_OF = datetime(2024, 4, 1)
# Models are trained on data before this time and evaluated on the last week of the period.
CUTOFF = AS_OF - timedelta(weeks=1)
