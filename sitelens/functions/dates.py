"""Calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def months_between_dates(later: Column, earlier: Column) -> Column:
    """Months from ``earlier`` to ``later`` with times of day dropped.

    12 x year difference + month difference + day difference / 31, with no
    day term when both days are month ends (Spark's ``months_between`` rule
    once both sides are plain dates).  Negative when ``later`` is earlier.
    """
    return F.months_between(later.cast("date"), earlier.cast("date"), roundOff=False)
