"""Helpers for ERP flags: integers that are set when non-null and non-zero. Most systems store -1, some store 1."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Yes/no labels used in reports and manually entered review decisions.
YES = "Ja"
NO = "Nein"


def is_set(flag: str) -> Column:
    """Check whether an integer or boolean flag column is set. Never returns null."""
    return F.coalesce(F.col(flag).cast("boolean"), F.lit(False))


def is_cleared(flag: str) -> Column:
    """Check whether a flag is exactly 0. A null flag is neither set nor cleared."""
    return F.coalesce(~F.col(flag).cast("boolean"), F.lit(False))


def yes_no(condition: Column) -> Column:
    return F.when(condition, YES).otherwise(NO)


def flag_label(flag: str) -> Column:
    """Format a flag for display as 'Ja' or 'Nein', or as '' if it is null."""
    return F.when(F.col(flag).isNull(), "").otherwise(yes_no(is_set(flag)))
