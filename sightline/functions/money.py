"""Decimal currency conversion and formatting. All functions round half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, when

MICROS_PER_UNIT = 1_000_000


def round_to_cents(amount: Column) -> Column:
    """Round to the nearest cent, returning a decimal so that sums are exact."""
    return amount.cast("decimal(18,2)")


def from_micros(micros: Column) -> Column:
    """Convert micros (millionths of a unit) to a decimal amount rounded to two places."""
    return F.round(micros.cast("decimal(20,0)") / MICROS_PER_UNIT, 2)


def dollars(amount: Column, places: int = 0) -> Column:
    """Format an amount as a dollar string, such as ``$12,345`` or ``-$12``."""
    rounded = F.round(amount, places)
    return concat(
        when(rounded < 0, "-$").otherwise("$"), format_number(F.abs(rounded), places)
    )
