"""Integer year arithmetic used by the reports.

Years are plain integers; the current year is always a parameter, never read
from the clock, so a job gives the same answer whenever it runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The year the profile job treats as "now".
AS_OF_YEAR = 2021
# Bucket given to people whose birth year is unknown.  It is shared with the
# births of 1900 to 1909.
UNKNOWN_BIRTH_DECADE = 190


def decade(year: Column) -> Column:
    """Release decade on the year scale: 1994 gives 1990."""
    return year - year % 10


def birth_decade(year: Column, unknown: int = UNKNOWN_BIRTH_DECADE) -> Column:
    """Birth decade on the decade scale: 1955 gives 195, NULL gives ``unknown``."""
    return F.coalesce(F.floor(year / 10).cast("int"), F.lit(unknown))


def age(birth: Column, death: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    """Age at death or at ``as_of_year``; 0 when the birth year is unknown.

    The result is not clamped, so a death before birth gives a negative age.
    """
    lived = F.try_subtract(F.coalesce(death, F.lit(as_of_year)), birth)
    return F.when(birth.isNull(), F.lit(0)).otherwise(lived).cast("int")


def year_or(year: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    """A title year with NULL read as ``as_of_year`` (still running or unknown)."""
    return F.coalesce(year, F.lit(as_of_year)).cast("int")
