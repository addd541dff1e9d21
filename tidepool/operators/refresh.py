"""Tables that follow their inputs without full recomputes.

``MaintainedAggregate`` keeps a single-table grouped count up to date from a
net change feed: sums and counts can be retracted, so each refresh only
aggregates the feed and adds it to the stored groups.

``DynamicTable`` keeps a grouped query over several inputs fresh: a refresh
finds the groups touched by the changed input rows, recomputes only those
groups, and reports how many result rows it inserted and deleted.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.models import write_table
from tidepool.session import bounded_broadcast


class MaintainedAggregate:
    """Grouped counts over one table, maintained from its change feed.

    ``measures`` maps an output column to a row condition; ``None`` counts
    every row.  The first measure decides whether a group exists: a group
    whose count drops to zero disappears.  Rows with a NULL group key form no
    group.  Definitions over joined tables are refused: retracting a join's
    rows needs the other side's history too.
    """

    def __init__(self, group_by: str, measures: dict[str, Column | None], path: str,
                 sources: Sequence[str] = ("base",)):
        if len(sources) != 1:
            raise ValueError("a maintained aggregate reads exactly one table; joins are refused")
        self.group_by = group_by
        self.measures = measures
        self.path = path
        self.version = 0
        self.table: DataFrame | None = None

    def _counts(self, rows: DataFrame, sign: Column) -> DataFrame:
        aggs = [F.sum(sign * (F.lit(1) if cond is None else cond.cast("int"))).cast("bigint").alias(name)
                for name, cond in self.measures.items()]
        return rows.filter(F.col(self.group_by).isNotNull()).groupBy(self.group_by).agg(*aggs)

    def build(self, base: DataFrame) -> DataFrame:
        self.table = write_table(self._counts(base, F.lit(1)), os.path.join(self.path, "v=0"))
        return self.table

    def apply_changes(self, feed: DataFrame) -> DataFrame:
        """Fold a net change feed (INSERT adds, DELETE subtracts) into the groups."""
        sign = F.when(F.col("action") == "INSERT", F.lit(1)).otherwise(F.lit(-1))
        delta = self._counts(feed, sign)
        names = list(self.measures)
        merged = (self.table.alias("t").join(delta.alias("d"), self.group_by, "full_outer")
                  .select(self.group_by, *[(F.coalesce(F.col(f"t.{n}"), F.lit(0))
                                            + F.coalesce(F.col(f"d.{n}"), F.lit(0))).cast("bigint").alias(n)
                                           for n in names]))
        kept = merged.filter(F.col(names[0]) != 0)
        self.version += 1
        self.table = write_table(kept, os.path.join(self.path, f"v={self.version}"))
        return self.table


class DynamicTable:
    """A grouped query over several inputs, refreshed group by group.

    ``definition(inputs)`` returns the full result keyed by ``key``.
    ``affected[name](changed_rows, old_inputs, new_inputs)`` returns the keys
    of result groups that rows changed in input ``name`` can touch.  A
    refresh recomputes only those groups and swaps them in.
    """

    def __init__(self, key: str, definition: Callable[[dict[str, DataFrame]], DataFrame],
                 affected: dict[str, Callable[[DataFrame, dict, dict], DataFrame]], path: str):
        self.key = key
        self.definition = definition
        self.affected = affected
        self.path = path
        self.version = 0
        self.inputs: dict[str, DataFrame] = {}
        self.table: DataFrame | None = None
        self.last_refresh: dict = {}

    def build(self, inputs: dict[str, DataFrame]) -> DataFrame:
        self.inputs = dict(inputs)
        self.table = write_table(self.definition(inputs), os.path.join(self.path, "v=0"))
        count = self.table.count()
        self.last_refresh = {"mode": "FULL", "rows_inserted": count, "rows_deleted": 0}
        return self.table

    def refresh(self, inputs: dict[str, DataFrame], changed: dict[str, DataFrame] | None = None,
                max_broadcast_keys: int = 1_000_000) -> DataFrame:
        """Recompute only the groups touched by changed input rows.

        ``changed[name]`` gives the rows inserted or deleted in an input,
        e.g. from its change feed; when ``changed`` is given, inputs it does
        not name are unchanged.  Without it every input is compared with its
        previous version, which reads both versions in full.
        """
        touched = None
        for name, new in inputs.items():
            if changed is not None:
                if name not in changed:
                    continue
                delta = changed[name]
            else:
                old = self.inputs[name]
                delta = old.exceptAll(new).unionByName(new.exceptAll(old))
            if delta.isEmpty():
                continue
            keys = self.affected[name](delta, self.inputs, inputs).select(self.key)
            touched = keys if touched is None else touched.unionByName(keys)
        if touched is None:
            self.last_refresh = {"mode": "NO_DATA", "rows_inserted": 0, "rows_deleted": 0}
            return self.table
        touched = bounded_broadcast(touched.distinct(), max_broadcast_keys)
        fresh = self.definition(inputs).join(touched, self.key, "left_semi")
        stale = self.table.join(touched, self.key, "left_semi")
        inserted = fresh.exceptAll(stale).count()
        deleted = stale.exceptAll(fresh).count()
        result = self.table.join(touched, self.key, "left_anti").unionByName(fresh)
        self.version += 1
        self.table = write_table(result, os.path.join(self.path, f"v={self.version}"))
        self.inputs = dict(inputs)
        self.last_refresh = {"mode": "INCREMENTAL", "rows_inserted": inserted, "rows_deleted": deleted}
        return self.table
