"""Parse values as finite doubles without raising on malformed input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with optional sign, fraction, exponent and surrounding spaces. Spark's cast is
# more permissive: it also accepts "NaN", "Infinity", "1d" and hexadecimal.
DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_decimal(text: Column) -> Column:
    """Parse decimal ``text`` as a double. Invalid input gives null and overflow gives infinity."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null, the only marker used for missing values."""
    return F.when(is_finite(number), number)
