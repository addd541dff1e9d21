"""Picking one version of each key.

These are aggregations, not windows: ``max_by`` combines map-side, so a key
with very many rows never lands whole in one task before the final merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str | Column,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``.

    Ties must be exact copies (as they are for replayed loads); otherwise the
    winner among tied rows is arbitrary.
    """
    keys = list(keys)
    payload = [c for c in (columns or df.columns) if c not in keys]
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])


def state_of_history(changes: DataFrame, key: str, payload: Sequence[str], *,
                     version_col: str = "_version", op_col: str = "_op",
                     delete_op: str = "D", keep_version: bool = False) -> DataFrame:
    """Table state described by a change history.

    Per key, the change with the greatest version wins; the key is present
    unless that change is a delete.  Filter ``changes`` first to read an
    earlier state (``_version <= v``, ``_commit_ts <= ts``).
    """
    cols = list(payload) + [op_col, version_col]
    latest = latest_per_key(changes.select(key, *cols), [key], version_col, cols)
    present = latest.filter(F.col(op_col) != F.lit(delete_op))
    out = [key, *payload] + ([version_col] if keep_version else [])
    return present.select(*out)
