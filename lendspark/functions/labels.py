"""Export-ready text labels: rupee amounts with Indian digit grouping and day-month-year dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder shown for a missing date.
MISSING = "—"

# A comma goes after every digit followed by whole pairs of digits and then exactly three digits.
_INDIAN_GROUPS = r"(\d)(?=(\d{2})*\d{3}$)"


def rupees(amount: Column) -> Column:
    """'Rs. ' + amount with two decimals and Indian grouping (1,23,456.00); the minus follows 'Rs. '."""
    fixed = F.abs(amount).cast("decimal(20,2)").cast("string")
    whole = F.substring_index(fixed, ".", 1)
    frac = F.substring_index(fixed, ".", -1)
    grouped = F.regexp_replace(whole, _INDIAN_GROUPS, "$1,")
    sign = F.when(amount < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(amount.isNull(), F.lit(None)).otherwise(F.concat(F.lit("Rs. "), sign, grouped, F.lit("."), frac))


def day_label(d: Column) -> Column:
    """Two-digit day, English three-letter month, four-digit year; the placeholder for NULL."""
    return F.coalesce(F.date_format(d, "dd MMM yyyy"), F.lit(MISSING))
