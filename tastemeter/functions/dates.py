"""Posting times as typed into review exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Month/day/year hour:minute, as in 3/9/2021 7:05.
SLASHED = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
#: Year-month-day hour:minute:second, as in 2021-03-09 07:05:00.
DASHED = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})\z"


def posting_time(raw: str | Column) -> Column:
    """The time when the whole text is one in either form and exists on a 24-hour clock, else null."""
    raw = F.col(raw) if isinstance(raw, str) else raw

    def read(pattern: str, *groups: int) -> Column:
        parts = [F.regexp_extract(raw, pattern, g).try_cast("int") if g else F.lit(0) for g in groups]
        # A second of 60 would be taken for the next minute, and there is no year 0.
        return F.when((parts[0] > 0) & (parts[5] < 60), F.try_make_timestamp_ntz(*parts))

    return F.coalesce(read(SLASHED, 3, 1, 2, 4, 5, 0), read(DASHED, 1, 2, 3, 4, 5, 6))
