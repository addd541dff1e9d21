"""Money stored as integer cents, reported as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents_to_units(cents: Column) -> Column:
    """Cents to currency units as ``decimal(38,2)``, exactly."""
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")


def sum_cents_as_units(cents: Column) -> Column:
    """Exact sum of cents, in currency units; NULL when every input is NULL."""
    return cents_to_units(F.sum(cents.cast("decimal(38,0)")))
