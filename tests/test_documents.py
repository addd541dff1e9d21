import json
import os

import pandas as pd
import pytest

from tests.oracle import normalized
from tidepool.plans import documents


@pytest.fixture(scope="module")
def docs(tables_dir):
    """Documents read with Python's json module: (file, modified, number) -> value."""
    stage = pd.read_parquet(os.path.join(tables_dir, "stage_files.parquet"))
    out, invalid = {}, {}
    for row in stage[stage.file_format.isin(["json", "json_array"])].itertuples():
        key = (row.file_name, row.last_modified.to_pydatetime())
        bad = 0
        if row.file_format == "json":
            for n, line in enumerate(row.content.split("\n"), start=1):
                line = line.rstrip("\r")
                if not line:
                    continue
                try:
                    out[(*key, n)] = json.loads(line)
                except ValueError:
                    bad += 1
        elif row.content.strip():
            try:
                for n, d in enumerate(json.loads(row.content), start=1):
                    out[(*key, n)] = d
            except ValueError:
                bad += 1
        invalid[key] = bad
    return out, invalid


def items_of(d):
    items = d.get("items")
    if isinstance(items, list):
        return items
    if isinstance(items, dict):
        return [items]
    return []


def test_landing_keeps_every_valid_document(spark, tables_dir, docs):
    expected, _ = docs
    landed = documents.land_documents(spark, tables_dir)
    got = {(r.file_name, r.file_modified, r.doc_number): json.loads(r.j)
           for r in landed.selectExpr("file_name", "file_modified", "doc_number", "to_json(doc) AS j").collect()}
    assert got == expected


def test_shredded_items(spark, tables_dir, docs):
    expected, _ = docs
    want = []
    for key, d in expected.items():
        cust = d.get("customer") or {}
        for i, it in enumerate(items_of(d)):
            qty, price = it.get("qty"), it.get("price")
            want.append((*key, i, d.get("order_id"), d.get("order_date"), cust.get("id"), cust.get("email"),
                         it.get("product"), qty, price, None if qty is None or price is None else qty * price))
    got = documents.shred_documents(spark, tables_dir)
    rows = [tuple(r[:5]) + (str(r[5]) if r[5] else None,) + tuple(r[6:]) for r in got.collect()]
    assert normalized(rows) == normalized(want)


def test_parse_counts(spark, tables_dir, docs):
    expected, invalid = docs
    got = {(r.file_name, r.file_modified): (r.valid_docs, r.invalid_lines)
           for r in documents.parse_counts(spark, tables_dir).collect()}
    for key, bad in invalid.items():
        valid = sum(1 for k in expected if k[:2] == key)
        assert got[key] == (valid, bad)


def test_positions_keys_and_arrays(spark, tables_dir, docs):
    expected, _ = docs
    pos = {(r.file_name, r.file_modified, r.doc_number): r for r in documents.items_by_position(spark, tables_dir).collect()}
    desc = {(r.file_name, r.file_modified, r.doc_number): r for r in documents.describe_documents(spark, tables_dir).collect()}
    pairs = documents.aligned_pairs(spark, tables_dir).collect()
    arrays = {(r.file_name, r.file_modified, r.doc_number): r for r in documents.product_arrays(spark, tables_dir).collect()}
    n_pairs = 0
    for key, d in expected.items():
        items = d.get("items")
        arr = items if isinstance(items, list) else None
        p = pos[key]
        assert p.item_count == (len(arr) if arr is not None else None)
        assert p.first_product == (arr[0].get("product") if arr and len(arr) > 0 else None)
        assert p.sixth_price == (arr[5].get("price") if arr and len(arr) > 5 else None)
        assert desc[key].keys == sorted(d.keys())
        assert desc[key].has_note == ("note" in d)
        if arr is not None:
            n_pairs += max(len(arr) - 1, 0)
            products = [x.get("product") for x in arr]
            assert arrays[key].products == products
            assert arrays[key].with_bag == products + ["bag"]
            assert arrays[key].has_cold_brew == ("cold brew" in products)
        else:
            assert key not in arrays
    assert len(pairs) == n_pairs


def test_inferred_schema(spark, tables_dir, docs):
    expected, _ = docs
    rows = {r.column_name: r for r in documents.inferred_schema(spark, tables_dir).collect()}
    keys = {k for d in expected.values() for k in d}
    assert set(rows) == keys
    assert rows["total"].type == "bigint"
    assert rows["items"].type == "variant"
    assert rows["customer"].type == "struct"
    assert rows["customer"].expression == "$1:customer::STRUCT"
    for k in keys:
        assert rows[k].doc_count == sum(1 for d in expected.values() if k in d)


def test_web_orders_defaults(spark, tables_dir, docs):
    expected, _ = docs
    got = documents.load_web_orders(spark, tables_dir)
    assert got.columns == ["source_file", "file_modified", "doc_number", "order_id", "order_date", "customer_id",
                           "total", "item_count", "status"]
    rows = got.collect()
    assert len(rows) == len(expected)
    assert {r.status for r in rows} == {"received"}
    for r in rows:
        assert r.item_count == len(items_of(expected[(r.source_file, r.file_modified, r.doc_number)]))


def test_items_take_order_fields_without_a_broadcast(spark):
    docs = spark.sql("""SELECT name AS file_name, TIMESTAMP_NTZ '2024-01-01' AS file_modified, n AS doc_number,
        parse_json(doc) AS doc FROM VALUES
        ('a', 1, '{"order_id": 7, "items": [{"product": "tea", "qty": 2, "price": 3}, {"product": "bag"}]}'),
        ('a', 2, '{"order_id": 8, "items": {"product": "cup", "qty": 1, "price": 5}}'),
        ('b', 1, '{"order_id": 9}') AS t(name, n, doc)""")
    items = documents.order_items(docs, documents.order_header(docs))
    assert sorted((r.order_id, r.item_index, r.product, r.line_amount) for r in items.collect()) == [
        (7, 0, "tea", 6), (7, 1, "bag", None), (8, 0, "cup", 5)]
    assert "Broadcast" not in items._jdf.queryExecution().executedPlan().toString()
