"""Keeping expensive expressions evaluated once per row.

When a filter or generator sits above a projection, Catalyst substitutes
the projected expressions into it; a parse result referenced by several
later checks would then re-run its regular expressions once per reference.
Emitting the values through a generator (``explode`` of a one-element
array) gives them fresh attributes that later operators cannot re-inline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """``df`` with ``keep`` columns plus ``computed`` ones, each computed exactly once per row."""
    packed = F.explode(F.array(F.struct(*[expr.alias(name) for name, expr in computed.items()])))
    return (df.select(*keep, packed.alias("_once"))
            .select(*keep, *[F.col(f"_once.{name}").alias(name) for name in computed]))
