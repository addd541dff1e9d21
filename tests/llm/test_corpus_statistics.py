"""Source mixtures, filter audits and collocations against brute-force versions."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.oracle import assert_matches_sql
from tidepool.llm.collocations import best_collocations, document_collocations, frequent_phrases, score_collocations
from tidepool.llm.filter_audit import FILTER_AUDIT_SQL, audit_orders, document_filter_audit, filter_cells
from tidepool.llm.mixture import (closest_subset, document_mixture, measure_documents, place_documents, source_targets,
                                  write_shards)
from tidepool.sources.tables import read_table


def counted_phrases(rows, least=30, limit=2000):
    """The strongest collocations of each language, from counts of all phrases in one process."""
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            sequence = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(sequence)
            for k in range(1, 5):
                found[lang].update(tuple(sequence[i:i + k]) for i in range(len(sequence) - k + 1))
    out = []
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inner = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= 80 * counts[p[i:i + k]]}
        scored = []
        for p in candidates.keys() - inner:
            score, k = min((2000000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -counts[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_of_documents(spark, data_root, folder):
    rows = [tuple(r) for r in read_table(spark, f"{data_root}/{folder}", "documents").select("lang", "text").collect()]
    assert sorted(tuple(r) for r in document_collocations(spark, f"{data_root}/{folder}").collect()) == counted_phrases(rows)


def test_collocations_of_odd_texts(spark, tmp_path):
    """Made up: a text of several megabytes, mixed blanks, missing values and phrases across piece ends."""
    rows = [("x", "Red  fish\tswims, red fish\nswims " * 150_000), (None, "one two. " * 40), ("y", None), ("z", ""), ("y", "?! \t")]
    frame = spark.createDataFrame(rows, "lang string, text string")
    for name, texts in [("all", frame), ("none", frame.limit(0))]:
        frequent_phrases(texts).write.parquet(f"{tmp_path}/{name}")
        got = best_collocations(score_collocations(spark.read.parquet(f"{tmp_path}/{name}"))).collect()
        assert sorted(tuple(r) for r in got) == (counted_phrases(rows) if name == "all" else [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filter_audit_of_documents(spark, data_root, folder):
    assert_matches_sql(document_filter_audit(spark, f"{data_root}/{folder}"), FILTER_AUDIT_SQL, f"{data_root}/{folder}")


def test_filter_audit_of_repeats(spark, tmp_path):
    """Made up: one text under several ids, a repeated row and a row without id; its first id stays, repeated or not."""
    docs = spark.createDataFrame([(3, "a b", "x"), (1, "a b", None), (1, "a b", None), (None, "a b", "x"), (5, None, "x")],
                                 "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 1)], "doc_id long, quality int, toxic int")
    filter_cells(docs, labels).write.parquet(f"{tmp_path}/cells")
    audit = audit_orders(spark.read.parquet(f"{tmp_path}/cells"))
    first = {r.part: r for r in audit.where("filter_order = 'EABCD' AND step = 1").collect()}
    assert (first["x"].kept, first["x"].removed, first["x"].good_lost, first["x"].toxic_lost) == (1, 2, 1, 1)
    assert (first[""].kept, first[""].removed) == (2, 0)
    filter_cells(docs.limit(0), labels).write.parquet(f"{tmp_path}/none")
    assert audit_orders(spark.read.parquet(f"{tmp_path}/none")).collect() == []


def test_targets_stop_at_three_times_the_source():
    targets = source_targets({"a": 10, "b": 100, None: 1000}, {"a": 1, "b": 1, None: 1})
    assert targets == {"a": 30, "b": 300, None: 780}
    assert source_targets({"a": 0}, {"a": 1}) == {"a": 0}


def test_closest_subset():
    sizes = [70, 3000, 410, 11, 160, 999]
    for room in (0, 5, 75, 600, 1400, 4000):
        best = min(abs(room - sum(c)) for k in range(7) for c in combinations(sizes, k))
        assert abs(room - sum(s for s, taken in zip(sizes, closest_subset(sizes, room)) if taken)) == best


def test_mixture_of_documents(spark, tables_dir):
    docs = {r.doc_id: r for r in read_table(spark, tables_dir, "documents").collect()}
    rows = document_mixture(spark, tables_dir).collect()
    taken, sizes, target = Counter(), Counter(), {}
    for row in rows:
        source = docs[row.doc_id].source
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", docs[row.doc_id].text or "")) and row.taken <= 3 * row["size"]
        taken[source], sizes[source], target[source] = taken[source] + row.taken, sizes[source] + row["size"], row.target
    assert len(rows) == len(docs) and {r.source_size for r in rows} == set(sizes.values())
    assert target == pytest.approx(source_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(sorted(sizes))}))
    assert all(abs(taken[s] - target[s]) < 0.02 * target[s] for s in target)
    assert sorted(document_mixture(spark, tables_dir).collect()) == sorted(rows)


def test_shards_hold_all_copies_and_a_share_of_every_source(spark, tmp_path):
    """Made up: 4000 short texts of two sources, an empty and a missing text, and a repeated row."""
    rows = [(i, f"text {i} " * (1 + i % 5), "large" if i % 4 else None) for i in range(4000)]
    rows += [(4000, "", "large"), (None, None, None), (1, rows[1][1], "large")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    measure_documents(docs).write.parquet(f"{tmp_path}/measured")
    placed = place_documents(spark.read.parquet(f"{tmp_path}/measured"), {"large": 1, None: 1.5}, f"{tmp_path}/blocks",
                             block_words=100, shard_blocks=20)
    mixed = write_shards(docs, placed, f"{tmp_path}/shards").collect()
    expected = Counter()
    for row in placed.collect():
        expected[row.doc_id] += len(row.places)
    assert Counter(r.doc_id for r in mixed) == +expected
    shares, per_shard = Counter((r.shard, r.source) for r in mixed), Counter(r.shard for r in mixed)
    assert len(per_shard) > 8 and all(0.2 < shares[shard, "large"] / n < 0.65 for shard, n in per_shard.items())
    measure_documents(docs.limit(0)).write.parquet(f"{tmp_path}/none")
    assert place_documents(spark.read.parquet(f"{tmp_path}/none"), {}, f"{tmp_path}/no_blocks").collect() == []
