"""Near duplicates and benchmark overlap against brute-force versions."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tidepool.llm.components import connected_components
from tidepool.llm.near_duplicates import document_near_duplicates, near_duplicates
from tidepool.llm.phrase_index import benchmark_overlap, build_index, document_contamination, search
from tidepool.sources.tables import read_table


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def linked_groups(rows):
    """Every text's shingle count and smallest linked id, comparing all texts that share a shingle."""
    sets, parent, holders = {}, {}, {}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for key, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        parent[key] = key
        common = Counter(other for shingle in sets[key] for other in holders.get(shingle, ()))
        for other, shared in common.items():
            if 100 * shared >= 75 * (len(sets[key]) + len(sets[other]) - shared):
                a, b = root(key), root(other)
                parent[max(a, b)] = min(a, b)
        for shingle in sets[key]:
            holders.setdefault(shingle, []).append(key)
    return {key: (len(sets[key]), root(key)) for key in sets}


def test_near_duplicates_of_documents(spark, tables_dir):
    rows = [tuple(r) for r in read_table(spark, tables_dir, "documents").select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in document_near_duplicates(spark, tables_dir).collect()}
    assert found == linked_groups(rows)


def test_copies_linked_only_through_their_original(spark):
    """Made up: each copy changes two words of its own, so copies differ from each other by twice as much."""
    words = [f"w{i}" for i in range(100)]
    rows = [(99, " ".join(words))]
    for k in range(60):
        copy = list(words)
        copy[(7 * k) % 93], copy[(7 * k + 40) % 93] = f"a{k}", f"b{k}"
        rows.append((k, " ".join(copy)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_groups(rows)


def test_near_misses_of_a_large_group(spark):
    """Made up: copies with one to nine edits from a few words, so many are just below the limit to the original."""
    words, rng = [f"w{i}" for i in range(120)], random.Random(5)
    rows = [(500, " ".join(words))]
    for k in range(400):
        copy = list(words)
        for _ in range(rng.randint(1, 9)):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice([[], ["x"], ["y", "z"]])
        rows.append((k, " ".join(copy)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == linked_groups(rows)


def test_odd_rows_of_near_duplicates(odd_documents):
    rows = sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles, r.kept) for r in near_duplicates(odd_documents).collect())
    assert rows == [(0, 0, 1, True), (1, 1, 0, True), (2, 2, 0, True), (3, 3, 1, True), (4, 3, 1, False), (4, 3, 1, False),
                    (5, 5, 1, True), (6, 6, 1, True), (7, 7, 0, True)]
    assert near_duplicates(odd_documents.limit(0)).collect() == []


def test_repeated_keys_of_near_duplicates(spark):
    """Made up: a table loaded twice, and two texts under one key of which each has a copy elsewhere."""
    first, second = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(1, first), (1, first), (5, first + " end"), (5, second), (7, second + " end"), (9, "alone"), (9, "alone")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [
        (1, 1, False), (1, 1, True), (5, 1, False), (5, 5, True), (7, 5, False), (9, 9, False), (9, 9, True)]


def test_components_of_chains_and_hubs(spark, tmp_path):
    """Made up: a chain in random order, hubs amid their neighbours, repeated links and a loop."""
    chain = random.Random(3).sample(range(50), 50)
    links = [*zip(chain, chain[1:]), *((130, k) for k in range(100, 160)), (200, 201), (201, 200), (300, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), f"{tmp_path}/steps").collect()
    assert sorted((r.node, r.component) for r in found) == [
        *((k, 0) for k in range(50)), *((k, 100) for k in range(100, 160)), (200, 200), (201, 200)]


def test_stars_are_settled_at_once(spark, tmp_path):
    """Links that already lead to the smallest node take no round, which keeps the number of Spark jobs low."""
    links = spark.createDataFrame([(k, k % 5) for k in range(5, 100)], "a long, b long")
    spark.sparkContext.setJobGroup("stars", "components of stars")
    try:
        found = connected_components(links, f"{tmp_path}/steps")
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("stars")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {(r.node, r.component) for r in found.collect()} == {(k, k % 5) for k in range(100)}
    assert 0 < len(jobs) <= 10


@pytest.fixture(scope="module")
def words_of():
    return lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def test_overlap_of_documents(spark, tables_dir, words_of):
    windows = {}
    for item, text in read_table(spark, tables_dir, "benchmark").select("item_id", "text").collect():
        words = words_of(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(item)
    found = {r.doc_id: tuple(r)[1:] for r in document_contamination(spark, tables_dir).collect()}
    for key, text in read_table(spark, tables_dir, "documents").select("doc_id", "text").collect():
        words, hit, items = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found_items := windows.get(tuple(words[at:at + size])):
                    hit.update(range(at, at + size))
                    items |= found_items
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        assert found[key] == (len(words), len(hit), len(items), digest, len(hit) > 0 and 20 * len(hit) >= len(words))


def test_odd_rows_of_overlap(spark, odd_documents):
    items = spark.createDataFrame([(1, "ONE two"), (2, None), (None, "three"), (3, "")], "item_id long, text string")
    rows = benchmark_overlap(odd_documents, items).collect()
    assert len(rows) == 9
    assert all(r.items == ([1] if r.n_words == 3 else []) and r.contaminated == (r.n_words == 3) for r in rows)
    assert not any(r.n_hit for r in benchmark_overlap(odd_documents, items.limit(0)).collect())
    assert benchmark_overlap(odd_documents.limit(0), items).collect() == []


def test_passages_with_words_inserted_or_moved(spark, tmp_path):
    """Made up: texts and items of a few words each, and a passage of which one word moved and one is new."""
    rng = random.Random(3)
    texts = {k: [rng.choice("abcdefgh") for _ in range(rng.randrange(40))] for k in range(60)}
    items = {k: [rng.choice("abcdefghi") for _ in range(rng.randrange(1, 7))] for k in range(12)}
    width, within = 4, 6
    expected = set()
    for key, words in texts.items():
        for item, passage in items.items():
            ranges = []
            for at in range(len(words)):
                for k in range(max(1, len(passage) - width + 1)):
                    wanted = set(passage[k:k + width])
                    end = next((e for e in range(at + 1, min(at + within, len(words)) + 1) if wanted <= set(words[at:e])), None)
                    if end and words[at] in wanted:
                        ranges.append((at, end))
            while ranges:
                start, end = ranges.pop(0)
                while ranges and ranges[0][0] < end:
                    end = max(end, ranges.pop(0)[1])
                expected.add((key, item, start, end))
    frame = spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()], "doc_id long, text string").repartition(3)
    sought = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    index = build_index(frame, f"{tmp_path}/index")
    hits = {(r.block, r.place): r.near for r in search(index, sought, f"{tmp_path}/hits", width, within=within).collect()}
    found = [(text.key, n["item"], n["from"], n["to"]) for r in index.select("block", "texts").collect()
             for place, text in enumerate(r.texts) for n in hits.get((r.block, place), [])]
    assert len(found) == len(expected) > 100 and set(found) == expected

    short = spark.createDataFrame([(1, "one two"), (2, " ".join(f"w{i}" for i in range(20)))], "item_id long, text string")
    row, = benchmark_overlap(spark.createDataFrame([(1, "w3 w1 one two w2")], "doc_id long, text string"), short).collect()
    assert (row.n_hit, row["items"]) == (2, [1])  # also beside an item of more words

    passage = [f"w{i}" for i in range(13)]
    changed = ["before", *passage[1:6], "new", passage[0], *passage[6:], "after"]
    row, = benchmark_overlap(spark.createDataFrame([(1, " ".join(changed))], "doc_id long, text string"),
                             spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string"), within=15).collect()
    assert [tuple(n) for n in row.near] == [(7, 1, 15)] and not row.contaminated and row["items"] == []
