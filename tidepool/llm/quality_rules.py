"""Quality rules: fixed base rules plus a decision list learned from labelled texts.

The statistics of every text come from SQL functions in one pass.  The list is
learned by sequential covering: a rule for low quality grows by the threshold
condition with the best information gain on two thirds of the labelled rows, is pruned
back on the remaining third, and the rows it covers are set aside for the next rule.
Each step takes new thresholds from the rows still inside the rule, so that rare kinds
are told apart too, and reads one small histogram that Spark aggregates over them;
learning takes any number of labelled rows.  A condition must tell more than chance would,
so learning ends where the labels follow no statistic.  The result is an ordered list of readable
conditions and becomes one Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8  # a power of two
BINS = 32
CHANCE = 1e-3  # how often labels without any pattern may pass for one, over all thresholds tried at once
# What a learned condition may look at.
FEATURES = {
    "words": "n_words",
    "characters_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "stuttered_share": "n_stuttered / n_words",
}


def text_statistics(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_stuttered and n_repeat_words, and drop the text.

    A stuttered word equals the one before it.  A null text counts as an empty one.
    """
    plain = texts.withColumn(text, F.coalesce(F.col(text), F.lit("")))
    words = plain.withColumn("_words", F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = words.withColumns({
        "_lines": lines, "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long")}).drop(text, "_words")
    windows = counted.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stuttered": F.size(F.expr("filter(_hashes, (h, i) -> h = get(_hashes, i - 1))")).cast("long"),
        "_windows": F.when(F.col("n_words") > REPEAT_WORDS, F.col("_hashes"))}).drop("_lines", "_hashes")
    # A window's hash comes from those of its halves, so its width doubles in each step.
    for half in (1 << k for k in range(REPEAT_WORDS.bit_length() - 1)):
        windows = windows.withColumn("_windows", F.expr(
            f"transform(slice(_windows, 1, size(_windows) - {half}), (h, i) -> xxhash64(h, get(_windows, i + {half})))"))
    # Only texts that repeat a window need to know where: equal windows stand side by side once sorted.
    ordered = windows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    repeated = ordered.withColumn("_places", F.expr("""sort_array(transform(filter(_sorted, (x, i) ->
        get(_sorted, i + 1).h <=> x.h or get(_sorted, i - 1).h <=> x.h), x -> x.i))""")).drop("_sorted")
    covered = f"""aggregate(_places, struct(0L as n, 0 as reach), (s, p) -> struct(
        s.n + p + {REPEAT_WORDS} - greatest(p, s.reach) as n, p + {REPEAT_WORDS} as reach), s -> s.n)"""
    return repeated.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0))).drop("_places")


@dataclass(frozen=True)
class Condition:
    """One threshold on one feature."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    """Whether all conditions of a rule hold; false where a feature has no value."""
    return F.coalesce(reduce(Column.__and__, (c.column() for c in rule)), F.lit(False))


def learn_decision_list(labelled: DataFrame, label: str = "quality", key: str = "doc_id", min_precision: float = 0.9,
                        min_rows: int = 10, max_conditions: int = 4) -> list[Rule]:
    """Learn rules for rows whose ``label`` is 0 from their statistics, most useful first.

    Rows without a label are ignored.  A rule counts only if at least
    ``min_precision`` of the held-back rows it covers are really of low quality, so
    that good texts are left alone.  The rows of one that fails are set aside as well;
    learning ends when no condition tells low quality better than chance, or too few rows
    of low quality are left.  What is left is written after every rule.
    """
    spark = labelled.sparkSession
    folder = new_run_dir(spark, "decision_list")
    values = [F.expr(e).cast("double").alias(n) for n, e in FEATURES.items()]
    left = labelled.where(F.col(label).isin(0, 1) & (F.col("n_words") > 0)).withColumn(
        "grow", F.pmod(F.xxhash64(F.lit("fold"), F.col(key)), F.lit(3)) > 0)
    rules: list[Rule] = []
    for attempt in count():
        left.write.parquet(f"{folder}/{attempt}")
        left = spark.read.parquet(f"{folder}/{attempt}")
        if left.where(~F.col("grow") & (F.col(label) == 0)).count() < min_precision * min_rows:
            return rules
        rule: Rule = ()
        while len(rule) < max_conditions:
            inside = reduce(lambda frame, c: frame.where(c.column()), rule, left.where("grow"))
            found = inside.select(*values).agg(*(F.percentile_approx(
                n, [k / BINS for k in range(1, BINS)], 10_000).alias(n) for n in FEATURES)).first()
            cuts = {n: sorted(set(found[n])) for n in FEATURES if found[n]}
            best = _best_condition(_histogram(inside, cuts, label), cuts) if cuts else None
            if best is None:
                break
            rule += (best,)
        if not rule:
            return rules
        good = _pruned(left.where("not grow"), rule, label, min_precision, min_rows)
        if good:
            rules.append(_centred(left, good))
        left = left.where(~holds(rules[-1] if good else rule))


def _histogram(rows: DataFrame, cuts: dict[str, list[float]], label: str) -> list:
    """Rows by feature, label and the number of thresholds that the feature's value exceeds."""
    bins = F.explode(F.array(*(F.struct(
        F.lit(n).alias("feature"), F.expr(f"size(filter(array({', '.join(f'{c!r}D' for c in cuts[n])}), "
                                          f"c -> {FEATURES[n]} > c))").alias("bin")) for n in cuts)))
    return rows.select(bins.alias("at"), F.col(label).alias("label")).groupBy("at.feature", "at.bin", "label").count().collect()


def _centred(rows: DataFrame, rule: Rule) -> Rule:
    """The rule with each threshold moved half-way to the next value, so that texts near either side keep theirs."""
    value = {c: F.expr(FEATURES[c.feature]).cast("double") for c in rule}
    near = rows.agg(*(f(F.when(test(value[c], c.threshold), value[c])).alias(f"{k}{side}") for k, c in enumerate(rule)
                      for side, f, test in (("low", F.max, Column.__le__), ("high", F.min, Column.__gt__)))).first()
    return tuple(replace(c, threshold=(near[f"{k}low"] + near[f"{k}high"]) / 2) for k, c in enumerate(rule))


def _best_condition(counts: list, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with the highest gain: low-quality rows kept, times the bits saved on each.

    Only conditions that chance hardly explains count, by a likelihood-ratio test
    that allows for the number of thresholds tried.
    """
    best, chosen = 1e-9, None
    surprise = 2 * math.log(2 * sum(map(len, cuts.values())) / CHANCE)
    for feature, thresholds in cuts.items():
        bad, good = [0] * (len(thresholds) + 1), [0] * (len(thresholds) + 1)
        for row in counts:
            if row["feature"] == feature:
                (good if row["label"] else bad)[row["bin"]] += row["count"]
        all_bad, all_good = sum(bad), sum(good)
        if not all_bad or not all_good:
            continue
        for k, threshold in enumerate(thresholds):
            low = sum(bad[:k + 1]), sum(good[:k + 1])
            for above, (p, n) in ((False, low), (True, (all_bad - low[0], all_good - low[1]))):
                if p:
                    gain = p * (math.log2(p / (p + n)) - math.log2(all_bad / (all_bad + all_good)))
                    if gain > best and _likelihood_ratio(p, n, all_bad, all_good) > surprise:
                        best, chosen = gain, Condition(feature, above, threshold)
    return chosen


def _likelihood_ratio(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """How far the two parts of a split differ in their share of low quality (the G statistic)."""
    parts = ((bad, good), (all_bad - bad, all_good - good))
    return 2 * sum(seen * math.log(seen * (all_bad + all_good) / (sum(part) * total))
                   for part in parts for seen, total in zip(part, (all_bad, all_good)) if seen)


def _pruned(held_back: DataFrame, rule: Rule, label: str, min_precision: float, min_rows: int) -> Rule:
    """The start of the rule that does best on rows it was not grown on; empty if none is good enough."""
    if not rule:
        return ()
    starts = [rule[:k + 1] for k in range(len(rule))]
    found = held_back.agg(*(F.count_if(holds(r) & (F.col(label) == bad)).alias(f"{k}_{bad}")
                            for k, r in enumerate(starts) for bad in (0, 1))).first()
    worth = [((p - n) / (p + n), p, -k) for k in range(len(starts))
             for p, n in [(found[f"{k}_0"], found[f"{k}_1"])] if p + n >= min_rows and p >= min_precision * (p + n)]
    return starts[-max(worth)[2]] if worth else ()


def verdict(rules: list[Rule]) -> Column:
    """The ordered list as one conditional expression: false for texts that a rule rejects."""
    decided = F.when(F.lit(False), False)
    for rule in rules:
        decided = decided.when(holds(rule), False)
    return decided.otherwise(True)


def judge_quality(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", carried: tuple[str, ...] = ()) -> DataFrame:
    """Statistics and verdict for every text, with the ``carried`` columns of its row.

    A text fails the base rules with fewer than 20 words, or if more than 30 % of its
    words stand in repeated runs of eight; others are kept unless a learned rule
    rejects them.  Null and empty texts fail.  Labels without a text and texts
    without a label do no harm; without usable labels only the base rules count.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "quality_rules")
    text_statistics(texts.select(key, text, *carried), text).withColumn(
        "base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")).write.parquet(f"{folder}/all")
    judged = spark.read.parquet(f"{folder}/all")
    judged.where("not base_failed").join(labels.select(key, label), key).write.parquet(f"{folder}/labelled")
    rules = learn_decision_list(spark.read.parquet(f"{folder}/labelled"), label, key)
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdicts of all documents."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
