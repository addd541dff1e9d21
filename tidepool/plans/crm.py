"""Jobs over the CRM customer change feed.

The feed (``crm_changes``) is the table's history: per key at most one change
per version, inserts first, deletes with an empty payload, plus replayed
copies and late arrivals.  Arrival time never matters here; versions and
commit times decide every state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.dates import wall_time
from tidepool.operators import changes as cdc
from tidepool.operators.models import write_table
from tidepool.operators.scd import scd2_from_states
from tidepool.operators.versions import state_of_history
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

KEY = "cust_id"
PAYLOAD = ["cust_name", "city", "email"]
HISTORY_COLUMNS = [KEY, *PAYLOAD, "last_updated", "_op", "_version", "_commit_ts", "_statement_id"]


def crm_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crm_changes")


def crm_state(history: DataFrame, version: int | None = None, keep_version: bool = False) -> DataFrame:
    """CRM customers at ``version`` (the latest state when ``None``)."""
    rows = history if version is None else history.filter(F.col("_version") <= version)
    return state_of_history(rows, KEY, PAYLOAD, keep_version=keep_version)


def _state_sql(where: str = "TRUE", extra: str = "") -> str:
    return (f"SELECT cust_id, cust_name, city, email{extra} FROM crm_changes WHERE {where} "
            "QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY _version DESC) = 1 AND _op <> 'D'")


# ---------------------------------------------------------------------------

def snapshot_changes(spark: SparkSession, tables_dir: str, old_version: int = 1000,
                     new_version: int = 2000) -> DataFrame:
    """Keys inserted, updated or deleted between two states of the table.

    Both states come out of one aggregation of the history, then each key is
    classified; equal payloads give no row.
    """
    history = crm_history(spark, tables_dir).filter(F.col("_version") <= new_version)
    states = cdc.pick_states(history, KEY, PAYLOAD,
                             {"_old": F.col("_version") <= old_version, "_new": None})
    old, new = F.col("_old"), F.col("_new")
    was, now = cdc.is_present(old), cdc.is_present(new)
    change = (F.when(~was & now, F.lit("INSERT")).when(was & ~now, F.lit("DELETE"))
              .when(was & now & cdc.payload_differs(old, new, PAYLOAD), F.lit("UPDATE")))
    classified = states.withColumn("change", change).filter(F.col("change").isNotNull())
    return classified.select(
        KEY, "change",
        *[F.when(was, old[c]).alias(f"old_{c}") for c in PAYLOAD],
        *[F.when(now, new[c]).alias(f"new_{c}") for c in PAYLOAD])


SNAPSHOT_CHANGES_SQL = f"""
WITH o AS ({_state_sql('_version <= 1000')}), n AS ({_state_sql('_version <= 2000')})
SELECT COALESCE(o.cust_id, n.cust_id) AS cust_id,
       CASE WHEN o.cust_id IS NULL THEN 'INSERT' WHEN n.cust_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS change,
       o.cust_name AS old_cust_name, o.city AS old_city, o.email AS old_email,
       n.cust_name AS new_cust_name, n.city AS new_city, n.email AS new_email
FROM o FULL OUTER JOIN n ON o.cust_id = n.cust_id
WHERE o.cust_id IS NULL OR n.cust_id IS NULL
   OR (o.cust_name, o.city, o.email) IS DISTINCT FROM (n.cust_name, n.city, n.email)
"""


def standard_stream(spark: SparkSession, tables_dir: str, from_version: int = 1000,
                    to_version: int = 2000) -> DataFrame:
    """Net changes per key over a version range, updates as DELETE/INSERT pairs."""
    return cdc.net_changes(crm_history(spark, tables_dir), KEY, PAYLOAD, from_version, to_version)


def _net_changes_sql(lo, hi) -> str:
    return f"""
WITH b AS ({_state_sql(f'_version <= {lo}')}), a AS ({_state_sql(f'_version <= {hi}')}),
t AS (SELECT DISTINCT cust_id FROM crm_changes WHERE _version > {lo} AND _version <= {hi})
SELECT t.cust_id, a.cust_name, a.city, a.email, 'INSERT' AS action, false AS is_update
FROM t JOIN a ON a.cust_id = t.cust_id LEFT JOIN b ON b.cust_id = t.cust_id WHERE b.cust_id IS NULL
UNION ALL
SELECT t.cust_id, b.cust_name, b.city, b.email, 'DELETE', false
FROM t JOIN b ON b.cust_id = t.cust_id LEFT JOIN a ON a.cust_id = t.cust_id WHERE a.cust_id IS NULL
UNION ALL
SELECT t.cust_id, b.cust_name, b.city, b.email, 'DELETE', true
FROM t JOIN b ON b.cust_id = t.cust_id JOIN a ON a.cust_id = t.cust_id
WHERE (b.cust_name, b.city, b.email) IS DISTINCT FROM (a.cust_name, a.city, a.email)
UNION ALL
SELECT t.cust_id, a.cust_name, a.city, a.email, 'INSERT', true
FROM t JOIN b ON b.cust_id = t.cust_id JOIN a ON a.cust_id = t.cust_id
WHERE (b.cust_name, b.city, b.email) IS DISTINCT FROM (a.cust_name, a.city, a.email)
"""


STANDARD_STREAM_SQL = _net_changes_sql(1000, 2000)


def append_only_stream(spark: SparkSession, tables_dir: str, from_version: int = 1000,
                       to_version: int = 2000) -> DataFrame:
    """Inserted rows in a version range, each with its own values."""
    return cdc.append_only_changes(crm_history(spark, tables_dir), KEY, PAYLOAD, from_version, to_version)


APPEND_ONLY_STREAM_SQL = """
SELECT DISTINCT cust_id, _version AS version, cust_name, city, email FROM crm_changes
WHERE _op = 'I' AND _version > 1000 AND _version <= 2000
"""


def merge_change_feed(spark: SparkSession, tables_dir: str, from_version: int = 1000,
                      to_version: int = 2000) -> DataFrame:
    """Bring a target from one version to another by merging the net changes.

    The target at ``from_version`` and the net change feed are written first;
    the merge writes the next table version beside them.
    """
    run = new_run_dir(spark, "crm_merge")
    history = crm_history(spark, tables_dir)
    target = write_table(crm_state(history, from_version), os.path.join(run, f"target/v={from_version}"))
    feed = write_table(cdc.net_changes(history, KEY, PAYLOAD, from_version, to_version),
                       os.path.join(run, "feed"))
    merged = cdc.apply_net_changes(target, feed, KEY, PAYLOAD)
    return write_table(merged, os.path.join(run, f"target/v={to_version}"))


MERGE_CHANGE_FEED_SQL = _state_sql("_version <= 2000")


# ---------------------------------------------------------------------------
# Past states

def state_as_of(spark: SparkSession, tables_dir: str,
                as_of: dt.datetime = dt.datetime(2024, 1, 1),
                retention_cutoff: dt.datetime | None = None) -> DataFrame:
    """The table as it was at a commit time; arrival time plays no part."""
    cdc.check_not_stale(as_of, retention_cutoff, "as-of time")
    rows = crm_history(spark, tables_dir).filter(F.col("_commit_ts") <= wall_time(as_of))
    return state_of_history(rows, KEY, PAYLOAD, keep_version=True).withColumnRenamed("_version", "version")


STATE_AS_OF_SQL = _state_sql("_commit_ts <= TIMESTAMP '2024-01-01 00:00:00'", ", _version AS version")


def statement_version(history: DataFrame, statement_id: str) -> int:
    """Version committed by a statement; an unknown statement is an error."""
    found = (history.filter(F.col("_statement_id") == statement_id)
             .agg(F.min("_version").alias("v"), F.max("_version").alias("w")).first())
    if found is None or found["v"] is None:
        raise KeyError(f"unknown statement {statement_id!r}")
    if found["v"] != found["w"]:
        raise ValueError(f"statement {statement_id!r} spans several versions")
    return int(found["v"])


def statement_id_of_version(history: DataFrame, version: int) -> str:
    """The statement that committed ``version``; a version that no row carries is an error."""
    row = history.filter(F.col("_version") == version).agg(F.min("_statement_id")).first()
    if row is None or row[0] is None:
        raise KeyError(f"no statement committed version {version}")
    return row[0]


def states_around_statement(spark: SparkSession, tables_dir: str, statement_id: str | None = None,
                            version_of_statement: int = 1500) -> DataFrame:
    """The table just BEFORE and just AT a change statement, in one pass."""
    history = crm_history(spark, tables_dir)
    if statement_id is None:
        statement_id = statement_id_of_version(history, version_of_statement)
    s = statement_version(history, statement_id)
    v = F.col("_version")
    states = cdc.pick_states(history.filter(v <= s), KEY, PAYLOAD, {"_before": v < s, "_at": None})
    modes = F.array(F.struct(F.lit("BEFORE").alias("mode"), F.col("_before").alias("s")),
                    F.struct(F.lit("AT").alias("mode"), F.col("_at").alias("s")))
    exploded = states.select(KEY, F.explode(modes).alias("_m"))
    return (exploded.filter(cdc.is_present(F.col("_m.s")))
            .select(F.col("_m.mode").alias("mode"), KEY, *[F.col(f"_m.s.{c}").alias(c) for c in PAYLOAD]))


STATES_AROUND_STATEMENT_SQL = f"""
WITH s AS (SELECT MIN(_version) AS v FROM crm_changes WHERE _statement_id =
           (SELECT MIN(_statement_id) FROM crm_changes WHERE _version = 1500))
SELECT 'BEFORE' AS mode, * FROM ({_state_sql('_version < (SELECT v FROM s)')})
UNION ALL
SELECT 'AT' AS mode, * FROM ({_state_sql('_version <= (SELECT v FROM s)')})
"""


def restore_deleted(spark: SparkSession, tables_dir: str,
                    since: dt.datetime = dt.datetime(2024, 1, 1)) -> DataFrame:
    """Current table plus the keys deleted since ``since``, with their past values.

    Current and past states come from one aggregation; survivors are never
    duplicated or changed.  The repaired table is written.
    """
    history = crm_history(spark, tables_dir)
    states = cdc.pick_states(history, KEY, PAYLOAD,
                             {"_now": None, "_past": F.col("_commit_ts") <= wall_time(since)})
    now, past = F.col("_now"), F.col("_past")
    alive = cdc.is_present(now)
    restored = ~alive & cdc.is_present(past)
    chosen = F.when(alive, now).otherwise(past)
    repaired = (states.filter(alive | restored)
                .select(KEY, *[chosen[c].alias(c) for c in PAYLOAD], restored.alias("restored")))
    return write_table(repaired, new_run_dir(spark, "crm_restore"))


RESTORE_DELETED_SQL = f"""
WITH cur AS ({_state_sql()}),
past AS ({_state_sql("_commit_ts <= TIMESTAMP '2024-01-01 00:00:00'")})
SELECT cust_id, cust_name, city, email, false AS restored FROM cur
UNION ALL
SELECT p.cust_id, p.cust_name, p.city, p.email, true FROM past p
WHERE p.cust_id NOT IN (SELECT cust_id FROM cur)
"""


# ---------------------------------------------------------------------------
# Retention

class RetainedHistory:
    """A compacted history that refuses reads below its cutoff version."""

    def __init__(self, rows: DataFrame, cutoff_version: int):
        self.rows = rows
        self.cutoff_version = cutoff_version

    def state_at(self, version: int) -> DataFrame:
        cdc.check_not_stale(version, self.cutoff_version)
        return crm_state(self.rows, version)


def compact_history(history: DataFrame, cutoff_version: int) -> DataFrame:
    """One baseline row per key live at the cutoff, plus every later change once."""
    v = F.col("_version")
    cols = [c for c in HISTORY_COLUMNS if c != KEY]
    from tidepool.operators.versions import latest_per_key
    baseline = (latest_per_key(history.filter(v <= cutoff_version).select(*HISTORY_COLUMNS),
                               [KEY], "_version", cols)
                .filter(F.col("_op") != "D"))
    later = history.filter(v > cutoff_version).select(*HISTORY_COLUMNS).distinct()
    return baseline.select(*HISTORY_COLUMNS).unionByName(later)


def retain_history(spark: SparkSession, tables_dir: str, cutoff_version: int = 1500) -> DataFrame:
    """Compact the history to a retention cutoff and replace it with the result."""
    compacted = write_table(compact_history(crm_history(spark, tables_dir), cutoff_version),
                            new_run_dir(spark, "crm_retention"))
    return RetainedHistory(compacted, cutoff_version).rows


RETAIN_HISTORY_SQL = """
SELECT cust_id, cust_name, city, email, last_updated, _op, _version, _commit_ts, _statement_id FROM (
  SELECT * FROM crm_changes WHERE _version <= 1500
  QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY _version DESC) = 1) WHERE _op <> 'D'
UNION ALL
SELECT DISTINCT cust_id, cust_name, city, email, last_updated, _op, _version, _commit_ts, _statement_id
FROM crm_changes WHERE _version > 1500
"""


# ---------------------------------------------------------------------------
# Branches

def branch_history(parent: DataFrame, fork_version: int, branch_changes: DataFrame) -> DataFrame:
    """A branch's history: the parent's rows up to the fork plus its own changes.

    Nothing is copied: the parent's rows are read through a filter, and the
    branch stores only its own changes, numbered after the fork.
    """
    shared = parent.filter(F.col("_version") <= fork_version).select(KEY, *PAYLOAD, "_op", "_version")
    return shared.unionByName(branch_changes.select(KEY, *PAYLOAD, "_op", "_version"))


def delete_changes(state: DataFrame, version: int) -> DataFrame:
    """Delete rows for every key of ``state``, committed at ``version``."""
    return state.select(KEY, *[F.lit(None).cast("string").alias(c) for c in PAYLOAD],
                        F.lit("D").alias("_op"), F.lit(version).cast("bigint").alias("_version"))


def parent_and_branch_states(parent: DataFrame, branch: DataFrame) -> DataFrame:
    """Current state of a parent and of its branch, tagged by side."""
    return (crm_state(parent).select(F.lit("parent").alias("side"), KEY, *PAYLOAD)
            .unionByName(crm_state(branch).select(F.lit("branch").alias("side"), KEY, *PAYLOAD)))


# ---------------------------------------------------------------------------
# Consumers with offsets

class ChangeConsumers:
    """Independent readers of the change feed, each with its own offset.

    A read leaves the offsets alone; ``consume`` writes the net changes of
    (offset, latest] and only then advances that consumer's offset.  Offsets
    are kept as a small table written as a new version after every advance.
    """

    def __init__(self, spark: SparkSession, history: DataFrame, offsets: dict[str, int], root: str,
                 retention_cutoff: int | None = None):
        self.spark = spark
        self.history = history
        self.root = root
        self.retention_cutoff = retention_cutoff
        self._offset_version = 0
        self._write_offsets(offsets)

    def _write_offsets(self, offsets: dict[str, int]) -> None:
        self._offset_version += 1
        rows = [(k, int(v)) for k, v in sorted(offsets.items())]
        df = self.spark.createDataFrame(rows, "consumer string, offset_version bigint")
        df.coalesce(1).write.mode("overwrite").parquet(
            os.path.join(self.root, "offsets", f"v={self._offset_version}"))

    def offsets(self) -> dict[str, int]:
        path = os.path.join(self.root, "offsets", f"v={self._offset_version}")
        return {r["consumer"]: r["offset_version"] for r in self.spark.read.parquet(path).collect()}

    def latest_version(self) -> int:
        return int(self.history.agg(F.max("_version")).first()[0])

    def read(self, consumer: str, latest: int | None = None) -> DataFrame:
        offset = self.offsets()[consumer]
        cdc.check_not_stale(offset, self.retention_cutoff, "stream offset")
        latest = self.latest_version() if latest is None else latest
        return cdc.net_changes(self.history, KEY, PAYLOAD, offset, latest)

    def has_data(self, consumer: str) -> bool:
        offset = self.offsets()[consumer]
        return not self.history.filter(F.col("_version") > offset).isEmpty()

    def consume(self, consumer: str, target_path: str) -> DataFrame:
        latest = self.latest_version()
        written = write_table(self.read(consumer, latest).withColumn("consumer", F.lit(consumer)),
                              target_path)
        offsets = self.offsets()
        offsets[consumer] = latest
        self._write_offsets(offsets)
        return written


def serve_two_consumers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers 'a' (offset 1000) and 'b' (offset 1500) each consume once."""
    run = new_run_dir(spark, "crm_consumers")
    consumers = ChangeConsumers(spark, crm_history(spark, tables_dir), {"a": 1000, "b": 1500}, run)
    consumers.read("a")
    written = [consumers.consume(name, os.path.join(run, "written", name)) for name in ("a", "b")]
    out = written[0].unionByName(written[1])
    return out.select("consumer", KEY, *PAYLOAD, "action", "is_update")


_LATEST = "(SELECT MAX(_version) FROM crm_changes)"
SERVE_TWO_CONSUMERS_SQL = (
    f"SELECT 'a' AS consumer, * FROM ({_net_changes_sql(1000, _LATEST)}) "
    f"UNION ALL SELECT 'b', * FROM ({_net_changes_sql(1500, _LATEST)})")


# ---------------------------------------------------------------------------
# Maintained aggregate

def maintained_city_counts(spark: SparkSession, tables_dir: str, start_version: int = 1500) -> DataFrame:
    """Per-city customer counts kept up to date from the change feed.

    The aggregate is built once at ``start_version`` and stored; later
    versions are folded in as signed counts from the net changes (an update
    subtracts from its old city and adds to the new), never by recomputing
    the base table.
    """
    from tidepool.operators.refresh import MaintainedAggregate
    history = crm_history(spark, tables_dir)
    run = new_run_dir(spark, "city_counts")
    agg = MaintainedAggregate(group_by="city",
                              measures={"customers": None, "with_email": F.col("email").isNotNull()},
                              path=os.path.join(run, "aggregate"))
    agg.build(crm_state(history, start_version))
    latest = int(history.agg(F.max("_version")).first()[0])
    feed = cdc.net_changes(history, KEY, PAYLOAD, start_version, latest)
    return agg.apply_changes(feed)


MAINTAINED_CITY_COUNTS_SQL = f"""
SELECT city, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(email) AS BIGINT) AS with_email
FROM ({_state_sql()}) WHERE city IS NOT NULL GROUP BY city
"""


# ---------------------------------------------------------------------------
# Type 2 history

SNAPSHOT_TIMES = tuple(dt.datetime(y, m, 1) for y, m in
                       [(2023, 4), (2023, 7), (2023, 10), (2024, 1), (2024, 4), (2024, 7),
                        (2024, 10), (2025, 1)])


def customer_snapshots(spark: SparkSession, tables_dir: str,
                       run_times: tuple[dt.datetime, ...] = SNAPSHOT_TIMES) -> DataFrame:
    """Type 2 snapshot (check strategy) of the CRM table at each run time."""
    history = crm_history(spark, tables_dir)
    return scd2_from_states(history, KEY, PAYLOAD, run_times, commit_col="_commit_ts")


# ---------------------------------------------------------------------------

def contact_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct e-mails across shop customers, staff and current CRM customers."""
    shop = read_table(spark, tables_dir, "shop_customers").select("email")
    staff = read_table(spark, tables_dir, "staff").select("email")
    crm = crm_state(crm_history(spark, tables_dir)).select("email")
    return (shop.unionAll(staff).unionAll(crm).filter(F.col("email").isNotNull())
            .groupBy("email").agg(F.count(F.lit(1)).alias("occurrences")))


CONTACT_EMAILS_SQL = f"""
SELECT email, CAST(COUNT(*) AS BIGINT) AS occurrences FROM (
  SELECT email FROM shop_customers UNION ALL SELECT email FROM staff
  UNION ALL SELECT email FROM ({_state_sql()})) WHERE email IS NOT NULL GROUP BY email
"""


def distinct_contact_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UNION (distinct) of e-mails from shop customers, staff and current CRM customers."""
    shop = read_table(spark, tables_dir, "shop_customers").select("email")
    staff = read_table(spark, tables_dir, "staff").select("email")
    current = crm_state(crm_history(spark, tables_dir)).select("email")
    return shop.union(staff).union(current).filter(F.col("email").isNotNull()).distinct()


DISTINCT_CONTACT_EMAILS_SQL = f"""
SELECT email FROM shop_customers WHERE email IS NOT NULL
UNION SELECT email FROM staff WHERE email IS NOT NULL
UNION SELECT email FROM ({_state_sql()}) WHERE email IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Material changes

def material_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields every update really changed, beyond letter case and outer blanks."""
    history = crm_history(spark, tables_dir).dropDuplicates([KEY, "_version"])
    before = Window.partitionBy(KEY).orderBy("_version")
    plain = {c: F.lower(F.ltrim(F.rtrim(c))) for c in PAYLOAD}
    changed = history.withColumns({f"{c.removeprefix('cust_')}_changed": ~plain[c].eqNullSafe(F.lag(plain[c]).over(before))
                                   for c in PAYLOAD})
    flags = ["name_changed", "city_changed", "email_changed"]
    return changed.filter(F.col("_op") == "U").select(
        KEY, F.col("_version").alias("version"), *flags,
        F.when(F.greatest(*flags), "material").otherwise("cosmetic").alias("kind"))


MATERIAL_CHANGES_SQL = """
WITH h AS (SELECT DISTINCT cust_id, _version, _op, lower(trim(cust_name, ' ')) AS n, lower(trim(city, ' ')) AS c,
                  lower(trim(email, ' ')) AS e FROM crm_changes),
d AS (SELECT *, n IS DISTINCT FROM lag(n) OVER w AS name_changed, c IS DISTINCT FROM lag(c) OVER w AS city_changed,
             e IS DISTINCT FROM lag(e) OVER w AS email_changed
      FROM h WINDOW w AS (PARTITION BY cust_id ORDER BY _version))
SELECT cust_id, _version AS version, name_changed, city_changed, email_changed,
       CASE WHEN name_changed OR city_changed OR email_changed THEN 'material' ELSE 'cosmetic' END AS kind
FROM d WHERE _op = 'U'
"""
