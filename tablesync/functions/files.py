"""Landing time of hourly archive files.

Archive files are named by the date and hour they were landed, ``YYYY-MM-DD-H`` with the hour
not zero-padded (``2026-03-02-5``), either as the file name (``2026-03-02-5.json.gz``) or as a
folder of the path (``activity/2026-03-02-5/writer-000.json``). Text order of such names is not
time order, so ordering by landing goes through this timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_HOUR = r"(\d{4}-\d{2}-\d{2})-(\d{1,2})(?:/|\.|$)"
# The date in an archive path, as its first group.
LANDING_DATE = _DATE_HOUR


def landing_time(path: str | Column) -> Column:
    """Timestamp of the date and hour (UTC) written in an archive path; null when there is none."""
    path = F.col(path) if isinstance(path, str) else path
    day = F.regexp_extract(path, _DATE_HOUR, 1)
    hour = F.regexp_extract(path, _DATE_HOUR, 2)
    return F.when(
        day != "",
        F.try_to_timestamp(F.concat(day, F.lit(" "), F.lpad(hour, 2, "0"), F.lit("Z")), F.lit("yyyy-MM-dd HHX")),
    )
