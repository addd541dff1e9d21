"""Change capture over a keyed change history.

A history holds one row per key and version: key, payload, an operation
(``I``, ``U`` or ``D``) and a version that grows with commit time.  The state
at a version is, per key, the change with the greatest version not above it,
present unless that change is a delete.

Every function here groups the history by key.  Several
states (before and after a range, past and current) are picked in the same
aggregation with conditional ``max_by``, which combines map-side, so even a
key with a very long history is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.session import bounded_broadcast

MAX_BROADCAST_KEYS = 1_000_000
INSERT = "INSERT"
DELETE = "DELETE"


class StaleReadError(ValueError):
    """A read asked for a state older than the history still holds."""


def _row(payload: Sequence[str], op_col: str) -> Column:
    return F.struct(*[F.col(c) for c in payload], F.col(op_col).alias("_op"))


def pick_states(history: DataFrame, key: str, payload: Sequence[str],
                conditions: dict[str, Column | None], *, version_col: str = "_version",
                op_col: str = "_op") -> DataFrame:
    """Per key, the latest change among the rows meeting each condition.

    ``conditions`` maps an output name to a row filter (``None`` for all
    rows).  Each output column is a struct of the payload and ``_op``, NULL
    when no row of the key meets the condition.  ``_last_version`` is the
    key's greatest version overall.
    """
    row = _row(payload, op_col)
    version = F.col(version_col)
    aggs = []
    for name, cond in conditions.items():
        order = version if cond is None else F.when(cond, version)
        aggs.append(F.max_by(row, order).alias(name))
    aggs.append(F.max(version).alias("_last_version"))
    return history.groupBy(key).agg(*aggs)


def is_present(state: Column) -> Column:
    """True when a picked state exists and is not a delete."""
    return state.isNotNull() & (state["_op"] != F.lit("D"))


def payload_differs(a: Column, b: Column, payload: Sequence[str]) -> Column:
    """Null-safe inequality of two picked states' payloads."""
    same = F.lit(True)
    for c in payload:
        same = same & a[c].eqNullSafe(b[c])
    return ~same


def net_changes(history: DataFrame, key: str, payload: Sequence[str], from_version: int,
                to_version: int, *, version_col: str = "_version", op_col: str = "_op") -> DataFrame:
    """Net effect per key over ``(from_version, to_version]``.

    Absent then present gives an INSERT; present then absent a DELETE with
    the old values; a changed payload a DELETE and INSERT pair flagged
    ``is_update``.  Keys whose state ends where it started give nothing.

    The keys changed in the range are found first, so only their history is
    grouped, and it alone is shuffled if they are few enough to broadcast.
    """
    version = F.col(version_col)
    changed = history.filter((version > from_version) & (version <= to_version)).select(key).distinct()
    rows = history.filter(version <= to_version).join(bounded_broadcast(changed, MAX_BROADCAST_KEYS), key, "left_semi")
    states = pick_states(rows, key, payload, {"_before": version <= from_version, "_after": None},
                         version_col=version_col, op_col=op_col)
    before, after = F.col("_before"), F.col("_after")
    was, now = is_present(before), is_present(after)
    update = was & now & payload_differs(before, after, payload)

    def image(state: Column, action: str, flag: Column) -> Column:
        return F.struct(*[state[c].alias(c) for c in payload],
                        F.lit(action).alias("action"), flag.alias("is_update"))

    # No branch matches for keys that end where they started: NULL explodes to no rows.
    events = (F.when(~was & now, F.array(image(after, INSERT, F.lit(False))))
              .when(was & ~now, F.array(image(before, DELETE, F.lit(False))))
              .when(update, F.array(image(before, DELETE, F.lit(True)), image(after, INSERT, F.lit(True)))))
    return (states.select(key, F.explode(events).alias("_e"))
            .select(key, *[F.col(f"_e.{c}").alias(c) for c in payload], "_e.action", "_e.is_update"))


def append_only_changes(history: DataFrame, key: str, payload: Sequence[str], from_version: int,
                        to_version: int, *, version_col: str = "_version",
                        op_col: str = "_op") -> DataFrame:
    """Inserted rows in ``(from_version, to_version]``; updates and deletes ignored."""
    version = F.col(version_col)
    return (history.filter((F.col(op_col) == "I") & (version > from_version) & (version <= to_version))
            .select(key, version.alias("version"), *payload).distinct())


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """Classify keys between two full states as INSERT, DELETE or UPDATE."""
    o = old.select(key, F.struct(*payload).alias("_old"))
    n = new.select(key, F.struct(*payload).alias("_new"))
    joined = o.join(n, key, "full_outer")
    oc, nc = F.col("_old"), F.col("_new")
    change = (F.when(oc.isNull(), F.lit("INSERT")).when(nc.isNull(), F.lit("DELETE"))
              .when(payload_differs(oc, nc, payload), F.lit("UPDATE")))
    return (joined.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(key, "change", *[oc[c].alias(f"old_{c}") for c in payload],
                    *[nc[c].alias(f"new_{c}") for c in payload]))


def apply_net_changes(target: DataFrame, changes: DataFrame, key: str, payload: Sequence[str],
                      max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Three-way merge of a net change feed into a target state.

    Every key named by the feed leaves the target; the INSERT images (plain
    inserts and the new side of updates) come back.  The changed keys are
    broadcast when provably small, so the target is filtered in place with
    no shuffle; otherwise the anti join shuffles both sides.
    """
    inserts = changes.filter(F.col("action") == INSERT)
    dup = inserts.groupBy(key).count().filter(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError("two source rows act on one target row")
    touched = bounded_broadcast(changes.select(key).distinct(), max_broadcast_keys)
    kept = target.select(key, *payload).join(touched, key, "left_anti")
    return kept.unionByName(inserts.select(key, *payload))


def check_not_stale(requested, cutoff, what: str = "version") -> None:
    """Refuse a read older than the retention cutoff."""
    if cutoff is not None and requested is not None and requested < cutoff:
        raise StaleReadError(f"{what} {requested} is older than the retention cutoff {cutoff}")
