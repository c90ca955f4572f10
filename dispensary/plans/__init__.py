"""Jobs over a folder of raw tables.

Each job takes ``(spark, root)`` plus keyword parameters, reads the tables it
needs from ``root`` with their declared schemas, runs operators and returns a
DataFrame. Jobs that produce snapshots also write them into a new folder.
Report parameters default to the last day of the shipped history.
"""

import datetime as dt

# The extract's history ends on this day; reports default to it and its month.
REPORT_DAY = dt.date(2024, 5, 31)
REPORT_MONTH = "2024-05"
