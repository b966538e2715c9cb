"""Decimal-number text checks and parsing, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction (a point and digits), optional exponent.
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def is_decimal(text: Column) -> Column:
    """True when the text is a plain decimal number."""
    return text.rlike(DECIMAL_PATTERN)


def decimal_or_null(text: Column) -> Column:
    """The double value of decimal text; NULL for NULL or anything else."""
    return F.when(is_decimal(text), text.try_cast("double"))
