"""Table changes as DataFrame transforms.

Parquet tables cannot be updated in place, so each operator takes the current
rows and returns the next state; jobs write that state as a new table version
and never overwrite a path the plan is still reading.  Row counts of a change
are gathered with ``observe`` during the write, not by another scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class MergeConflictError(ValueError):
    """Two different source rows act on the same target row."""


class ConstraintError(ValueError):
    """A NOT NULL or similar constraint would be broken; nothing is written."""


@dataclass
class Change:
    """The next state of a table and a counter filled when it is written."""

    rows: DataFrame
    observation: Observation
    metric: str

    def affected(self) -> int:
        return int(self.observation.get[self.metric])


def delete_where(table: DataFrame, condition: Column) -> Change:
    """``DELETE FROM t WHERE condition``: rows where it is NULL stay."""
    gone = F.coalesce(condition, F.lit(False))
    obs = Observation("delete")
    flagged = table.withColumn("_gone", gone).observe(obs, F.count_if(F.col("_gone")).alias("deleted"))
    return Change(flagged.filter(~F.col("_gone")).drop("_gone"), obs, "deleted")


def update_where(table: DataFrame, assignments: dict[str, Column], condition: Column) -> Change:
    """``UPDATE t SET c = e WHERE p`` in one projection.

    Every assignment reads the row's old values, as one SQL statement does.
    """
    hit = F.coalesce(condition, F.lit(False))
    obs = Observation("update")
    flagged = table.withColumn("_hit", hit).observe(obs, F.count_if(F.col("_hit")).alias("updated"))
    cols = [F.when(F.col("_hit"), assignments[c]).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
            if c in assignments else F.col(c) for c in table.columns]
    return Change(flagged.select(*cols), obs, "updated")


def insert_rows(table: DataFrame, rows: DataFrame, defaults: dict[str, Column] | None = None,
                not_null: Sequence[str] = ()) -> DataFrame:
    """``INSERT INTO t(cols) SELECT ...``: omitted columns take defaults or NULL.

    Values are cast to the table's types.  A NOT NULL violation in any new
    row fails the whole insert before anything is written.
    """
    defaults = defaults or {}
    schema: StructType = table.schema
    filled = rows.select(*[
        (F.col(f.name) if f.name in rows.columns else defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
        for f in schema.fields])
    if not_null:
        bad = filled.filter(F.greatest(*[F.col(c).isNull().cast("int") for c in not_null], F.lit(0)) > 0)
        if not bad.isEmpty():
            raise ConstraintError(f"NOT NULL violated in {', '.join(not_null)}")
    return table.unionByName(filled)


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 update_when: Column | None = None) -> DataFrame:
    """``MERGE`` with ``WHEN MATCHED [AND p] THEN UPDATE`` and ``WHEN NOT MATCHED THEN INSERT``.

    ``update_when`` may refer to ``t.<col>`` and ``s.<col>``.  Exact copies
    in the source collapse first; two different source rows for one key are
    an error.  NULL keys never match.  Plan: one full outer join on the keys.
    """
    keys = list(keys)
    source = source.select(*target.columns).dropDuplicates()
    conflicts = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).count()
    if conflicts:
        raise MergeConflictError("two different source rows act on one target row")
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.withColumn("_s", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        eq = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = eq if cond is None else cond & eq
    joined = t.join(s, cond, "full_outer")
    matched = F.col("t._t").isNotNull() & F.col("s._s").isNotNull()
    take_source = F.col("t._t").isNull() | (matched & (F.lit(True) if update_when is None
                                                       else F.coalesce(update_when, F.lit(False))))
    return joined.select(*[F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
                           for c in target.columns])


def conform_schema(table: DataFrame, schema: StructType) -> DataFrame:
    """Give existing rows a new schema: added columns are NULL, dropped ones go, types change by cast."""
    return table.select(*[
        (F.col(f.name) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])
