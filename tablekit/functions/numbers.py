"""Column expressions that read text as numbers without raising.

Profiles average the text columns that hold numbers. A plain cast of every value is
slow when most values are not numbers (each failure is an exception inside the JVM)
and raises under ANSI mode, so the value is cast only when a regular expression says
it reads as a number. The guard also fixes the accepted spellings independently of
the session's cast rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a number: white space around it, an optional sign, then digits
# with an optional point and exponent, or nan / inf / infinity in any letter case.
NUMBER_TEXT_PATTERN = (
    r"(?i)\A[\x00-\x20]*[+-]?(?:nan|inf|infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?)[\x00-\x20]*\z"
)


def reads_as_number(text: Column) -> Column:
    """True when ``text`` reads as a double under :data:`NUMBER_TEXT_PATTERN`."""
    return F.coalesce(text.rlike(NUMBER_TEXT_PATTERN), F.lit(False))


def number_or_null(text: Column) -> Column:
    """``text`` as a double when it reads as a number, else NULL."""
    return F.when(reads_as_number(text), text.try_cast("double"))
