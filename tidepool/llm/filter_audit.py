"""Audit of text filters that run one after another: what each removes in every possible order.

Every text is tested against all filters once and becomes a bit mask of those it fails.
Texts of one part with the same mask form a cell, so the audit works on a few counts
however many texts there are.  A recursive query then extends every order of filters by
each filter not used yet, carries the bits applied so far, and emits what becomes of each
mask at that step; the cells' counts turn this into metrics.  It visits each of the
325 prefixes of the 120 orders once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

REPEATS = "E"
# Failure conditions by letter; words are runs of characters other than white space.  E needs the whole table.
CONDITIONS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 3 * n_chars",
    "D": "has_symbols",
}
LETTERS = "".join(CONDITIONS) + REPEATS

# {bits}: array of (letter, bit); {cells}: table of part, mask, docs, good and toxic.
ORDERS_SQL = """
WITH RECURSIVE masks AS (SELECT DISTINCT mask FROM {cells}),
steps (prefix, letter, bit, applied, next_applied, mask) AS (
  SELECT '', '', 0, 0, 0, mask FROM masks
  UNION ALL
  SELECT concat(prefix, f.letter), f.letter, f.bit, next_applied, next_applied | f.bit, mask
  FROM (SELECT prefix, next_applied, mask, explode({bits}) AS f FROM steps)
  WHERE next_applied & f.bit = 0
),
metrics AS (
  SELECT part, prefix, letter,
         sum(if(mask & next_applied = 0, docs, 0)) AS kept,
         sum(if(mask & bit <> 0 AND mask & applied = 0, docs, 0)) AS removed,
         sum(if(mask & bit <> 0 AND mask & applied <> 0, docs, 0)) AS redundant,
         sum(if(mask = bit, docs, 0)) AS unique_fails,
         sum(if(mask & bit <> 0 AND mask & applied = 0, good, 0)) AS good_lost,
         sum(if(mask & bit <> 0 AND mask & applied = 0, toxic, 0)) AS toxic_lost
  FROM steps JOIN {cells} USING (mask)
  WHERE prefix <> ''
  GROUP BY part, prefix, letter
),
orders AS (
  SELECT prefix AS filter_order, explode(sequence(1, length(prefix))) AS step
  FROM (SELECT DISTINCT prefix FROM steps WHERE length(prefix) = {length})
),
audit AS (
  SELECT part, filter_order, step, letter, kept, removed, redundant, unique_fails, good_lost, toxic_lost
  FROM orders JOIN metrics ON prefix = left(filter_order, step)
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM audit
"""

# The same audit stated for each document and order, for tests on small tables.
FILTER_AUDIT_SQL = r"""
WITH words AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
failures AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, map {
      'A': len(words) < 200,
      'B': 100 * len(list_distinct(words)) < 50 * len(words),
      'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text),
      'D': regexp_matches(text, '[#$%&*|]'),
      'E': words.doc_id > min(words.doc_id) OVER (PARTITION BY text)} AS fails
  FROM words LEFT JOIN labels USING (doc_id)
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders AS (
  SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
steps AS (
  SELECT filter_order, step, filter_order[step] AS letter, string_split(left(filter_order, step - 1), '') AS earlier
  FROM orders, range(1, 6) AS r(step)
),
cells AS (SELECT part, fails, good, toxic, count(*) AS docs FROM failures GROUP BY ALL),
states AS (
  SELECT part, filter_order, step, letter, docs, good, toxic, fails[letter] AS fails_here,
         len(list_filter(earlier, lambda x: x <> '' AND fails[x])) > 0 AS gone,
         len(list_filter(map_values(fails), lambda x: x)) = 1 AS fails_once
  FROM steps, cells
),
audit AS (
  SELECT part, filter_order, step, letter,
         coalesce(sum(docs) FILTER (NOT gone AND NOT fails_here), 0)::BIGINT AS kept,
         coalesce(sum(docs) FILTER (NOT gone AND fails_here), 0)::BIGINT AS removed,
         coalesce(sum(docs) FILTER (gone AND fails_here), 0)::BIGINT AS redundant,
         coalesce(sum(docs) FILTER (fails_here AND fails_once), 0)::BIGINT AS unique_fails,
         coalesce(sum(docs) FILTER (NOT gone AND fails_here AND good), 0)::BIGINT AS good_lost,
         coalesce(sum(docs) FILTER (NOT gone AND fails_here AND toxic), 0)::BIGINT AS toxic_lost
  FROM states GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM audit
"""


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part, a digest of the text and the bit mask of the filters A to D that it fails."""
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\v\f\r"))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    measured = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
        F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"),
        F.length(text).alias("n_chars"), F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("n_capitals"),
        text.rlike(r"[#$%&*|]").alias("has_symbols"))
    bits = [F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(CONDITIONS.values())]
    return measured.select("doc_id", "part", "digest", sum(bits, F.lit(0)).alias("mask"))


def filter_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of texts, and of good and toxic ones among them, by part and bit mask of failed filters.

    Of equal texts, all but those with the smallest ``doc_id`` are repeats; a row without
    an id counts as the last.  Copies are counted before they meet, so that a text with
    any number of them stays one small group.  A document with several labels is good or
    toxic if one of them says so.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    group = ["digest", "part", "mask", "good", "toxic"]
    rows = failed_filters(docs).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    by_id = rows.groupBy(*group, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id").alias("id")).count()
    copies = by_id.groupBy(*group).agg(F.sum("count").alias("docs"), F.min(F.struct("id", "count")).alias("first"))
    first = copies.groupBy("digest").agg(F.min("first.id").alias("first_id"))
    alone = F.when(F.col("first.id") == F.col("first_id"), F.col("first.count")).otherwise(0)
    split = copies.join(first, "digest").select("part", "good", "toxic", F.explode(F.array(
        F.struct("mask", alone.alias("docs")),
        F.struct((F.col("mask") + (1 << LETTERS.index(REPEATS))).alias("mask"), (F.col("docs") - alone).alias("docs")),
    )).alias("cell"))
    return split.groupBy("part", "cell.mask").agg(
        F.sum("cell.docs").alias("docs"), F.sum(F.when(F.col("good"), F.col("cell.docs")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("cell.docs")).otherwise(0)).alias("toxic"))


def audit_orders(cells: DataFrame) -> DataFrame:
    """Metrics of every step of every order of the filters, from written cells.

    The recursion handles masks, not parts, so its size is the same for any data.
    """
    bits = ", ".join(f"struct('{letter}' AS letter, {1 << i} AS bit)" for i, letter in enumerate(LETTERS))
    sql = ORDERS_SQL.replace("{bits}", f"array({bits})").replace("{length}", str(len(LETTERS)))
    return cells.sparkSession.sql(sql, cells=cells)


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each language, order of the five filters and step: documents kept, removed, removed earlier, and lost.

    A null language is the part named by an empty text, and a null text counts as an
    empty one.  An empty table has no parts and gives no rows.
    """
    folder = new_run_dir(spark, "filter_cells")
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    filter_cells(docs, labels).write.parquet(folder)
    return audit_orders(spark.read.parquet(folder))
