"""Type 2 slowly changing dimensions.

A snapshot job that runs at times t1 < t2 < ... keeps one row per version of
each key with ``valid_from`` and ``valid_to`` (NULL while open).  Given the
run times, the whole series of runs is computed in one pass: every source row
is assigned the first run that sees it, rows are reduced to one state per key
and run (map-side), and a window over each key's at most one-row-per-run
series opens and closes versions.  Intervals are half-open and never overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.dates import wall_time
from tidepool.operators.versions import latest_per_key


def _first_run_seeing(ts: Column, run_times: Sequence) -> Column:
    """Index of the first run time strictly after ``ts``; NULL when none."""
    expr = None
    for i, t in enumerate(run_times):
        cond = ts < wall_time(t)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def _run_time(index: Column, run_times: Sequence) -> Column:
    return F.element_at(F.array(*[wall_time(t) for t in run_times]), index + 1)


def scd2_from_states(history: DataFrame, key: str, check_cols: Sequence[str], run_times: Sequence,
                     *, commit_col: str = "_commit_ts", version_col: str = "_version",
                     op_col: str = "_op", delete_op: str = "D") -> DataFrame:
    """Check strategy over a change history.

    At each run the source is the state of changes committed before the run.
    A present key without an open version opens one; a key whose tracked
    columns differ (null-safe) from its open version closes it at the run
    time and opens a new one.  Keys missing from the source stay open.
    """
    times = sorted(run_times)
    rows = (history.withColumn("_run", _first_run_seeing(F.col(commit_col), times))
            .filter(F.col("_run").isNotNull()))
    per_run = latest_per_key(rows.select(key, "_run", version_col, op_col, *check_cols),
                             [key, "_run"], version_col, [op_col, *check_cols])
    present = per_run.filter(F.col(op_col) != delete_op)
    series = Window.partitionBy(key).orderBy("_run")
    prev = F.lag(F.struct(*check_cols)).over(series)
    same = F.lit(True)
    for c in check_cols:
        same = same & prev[c].eqNullSafe(F.col(c))
    opened = present.withColumn("_opens", prev.isNull() | ~same).filter("_opens")
    valid_from = _run_time(F.col("_run"), times)
    versions = opened.withColumn("valid_from", valid_from)
    return versions.select(
        key, *check_cols, "valid_from",
        F.lead("valid_from").over(series).alias("valid_to"),
        F.md5(F.concat_ws("|", F.col(key).cast("string"),
                          F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss.SSSSSS"))).alias("scd_id"))


def scd2_by_timestamp(source: DataFrame, key: str, updated_col: str, arrival_col: str,
                      columns: Sequence[str], run_times: Sequence) -> DataFrame:
    """Timestamp strategy: a new version whenever the key's ``updated_col`` moves forward.

    At each run the source holds the rows that arrived before the run, and
    per key its row with the greatest ``updated_col``.  A row whose time is
    not greater than the open version's is ignored; otherwise the open
    version closes at the new time, which opens the next version.
    """
    times = sorted(run_times)
    rows = (source.withColumn("_run", _first_run_seeing(F.col(arrival_col), times))
            .filter(F.col("_run").isNotNull()))
    per_run = latest_per_key(rows.select(key, "_run", updated_col, *columns), [key, "_run"],
                             updated_col, [updated_col, *columns])
    series = Window.partitionBy(key).orderBy("_run")
    seen = F.max(updated_col).over(series.rowsBetween(Window.unboundedPreceding, -1))
    moved = (per_run.withColumn("_seen", seen)
             .filter(F.col("_seen").isNull() | (F.col(updated_col) > F.col("_seen"))))
    return moved.select(key, *columns, F.col(updated_col).alias("valid_from"),
                        F.lead(updated_col).over(series).alias("valid_to"))
