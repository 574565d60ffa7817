"""The library's fine rule and loan-state predicates as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(8,2)"
TOTAL = "decimal(18,2)"

OPEN_STATUSES = ("issued", "overdue")


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def late_fine(due: Column, returned: Column, rate, cap) -> Column:
    """Days late times the daily rate, capped per loan; 0.00 when either date is NULL or not late.

    The NULL guard comes before the cap, so a missing date never yields the cap.
    """
    days = F.datediff(returned, due)
    priced = F.least(days.cast("decimal(10,0)") * F.lit(rate).cast(MONEY), F.lit(cap).cast(MONEY))
    return F.when(days > 0, priced).otherwise(F.lit(0)).cast(MONEY)


def is_open(status: Column) -> Column:
    """An open loan holds a borrower slot: stored status issued or overdue (lost does not count)."""
    return status.isin(*OPEN_STATUSES)


def past_due(due: Column, as_of) -> Column:
    return due < F.lit(as_date(as_of))


def utc_wall(ts: Column) -> Column:
    """A zoned timestamp as its UTC wall-clock time (timestamp_ntz), whatever the session time zone."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    tz = spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a zoned timestamp."""
    return F.to_date(utc_wall(ts))
