"""Default reporting dates for plans.

The dates are fixed rather than read from the system clock so that reports are reproducible.
"""

from datetime import date

AS_OF = date(2025, 7, 31)

# The last complete tax year.
TAX_YEAR = AS_OF.year - 1
FIRST_DAY = date(TAX_YEAR, 1, 1)
LAST_DAY = date(TAX_YEAR, 12, 31)

# End of the year before the tax year. Cost calculations can resume from a snapshot at this date.
SNAPSHOT_DAY = date(TAX_YEAR - 1, 12, 31)

# Train/test split: models are trained on data before this date and evaluated on the rest.
TEST_START = date(AS_OF.year, 1, 1)
