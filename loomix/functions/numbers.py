"""Checked text-to-number conversion: malformed text gives null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings: a base-10 integer, and a decimal number, each with an optional leading minus.
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_long(c: Column) -> Column:
    """Base-10 integer text to bigint; null if malformed or out of 64-bit range."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_int(c: Column) -> Column:
    """Base-10 integer text to int; null if malformed or out of 32-bit range."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_double(c: Column) -> Column:
    """Decimal text to double; null if malformed."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
