"""Reports over the shop, staff, CRM and stage tables against SQL or brute force, on regular and on odd rows."""

import json
import os
import re
from collections import defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from tests.oracle import assert_matches_sql
from tests.staff_csv_reference import split_record, unquote
from tidepool.operators.layout import cluster_by_columns, skipped_share
from tidepool.plans import crm, customers, documents, hr, layout, shop, staging
from tidepool.sources.tables import read_table

CASES = [
    (shop.customer_lifetime_value, shop.CUSTOMER_LIFETIME_VALUE_SQL),
    (hr.department_payroll, hr.DEPARTMENT_PAYROLL_SQL),
    (crm.material_changes, crm.MATERIAL_CHANGES_SQL),
    (customers.contact_columns, customers.CONTACT_COLUMNS_SQL),
    (staging.stage_deliveries, staging.STAGE_DELIVERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    assert_matches_sql(job(spark, os.path.join(data_root, folder)), sql, os.path.join(data_root, folder))


def salaries(content, file_format):
    """All salary texts of one staged file in order, NULL ones left out."""
    if file_format == "xml":
        found = re.findall(r"<SAL>([^<]*)</SAL>", content)
        return [text.strip(" ") for text in found]
    rows = [split_record(line.removesuffix("\r")) for line in content.split("\n")[1:] if line.removesuffix("\r")]
    texts = [unquote(row[5][0]) for row in rows if len(row) > 5]
    return [text for text in texts if text not in ("", "NULL", "\\N")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strict_salary_totals(spark, data_root, folder):
    stage = pd.read_parquet(os.path.join(data_root, folder, "stage_files.parquet"))
    expected = {}
    for file in stage[stage.file_format.isin(["csv", "xml"])].itertuples():
        values = salaries(file.content, file.file_format)
        bad = [v for v in values if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", v)]
        total = sum(map(Decimal, values)) if values and not bad else None
        expected[file.file_name, file.last_modified.to_pydatetime()] = (
            "FAILED" if bad else "SUCCEEDED", total, f"Numeric value '{bad[0]}' is not recognized" if bad else None)
    rows = staging.strict_salary_totals(spark, os.path.join(data_root, folder)).collect()
    assert {(r.file_name, r.file_modified): (r.status, r.total_sal, r.error_message) for r in rows} == expected
    assert {status for status, _, _ in expected.values()} == {"FAILED", "SUCCEEDED"} and len(rows) == len(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staff_master_takes_the_newest_record(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    loaded = [((r.file_modified, r.file_name, r[2]), r.asDict()) for load in (staging.load_staff_csv, staging.load_staff_xml)
              for r in load(spark, tables).collect() if r.empno is not None]
    expected = {r.empno: r.asDict() | {"source_file": None} for r in read_table(spark, tables, "staff").collect()}
    for _, record in sorted(loaded, key=lambda item: item[0]):
        kept = expected.get(record["empno"], {"doe": None, "email": None})
        expected[record["empno"]] = {c: record[c] for c in staging.STAFF_FIELDS} | {
            "doe": kept["doe"], "email": kept["email"], "source_file": record["file_name"]}
    master = staging.refresh_staff_master(spark, tables)
    assert {r.empno: r.asDict() for r in master.collect()} == expected and master.count() == len(expected)
    assert master.rejects.count() > 0


def sold_products(stage):
    """Monthly sales from the newest version of every document file, in one process."""
    orders = {}
    newest = stage.sort_values("last_modified").groupby("file_name").tail(1)
    for file in newest[newest.file_format.isin(["json", "json_array"])].itertuples():
        texts = file.content.split("\n") if file.file_format == "json" else [file.content]
        docs = []
        for number, text in enumerate(texts, 1):
            try:
                parsed = json.loads(text)
            except ValueError:
                continue
            docs += enumerate(parsed, 1) if file.file_format == "json_array" else [(number, parsed)]
        for number, doc in docs:
            key = doc.get("order_id") if doc.get("order_id") is not None else doc.get("Order_ID")
            if key is not None:
                orders.setdefault(key, []).append(((file.last_modified, file.file_name, number), doc))
    sales = defaultdict(lambda: [set(), 0, Decimal(0)])
    for key, docs in orders.items():
        doc = max(docs, key=lambda d: d[0])[1]
        items = doc.get("items") or []
        for item in [items] if isinstance(items, dict) else items:
            month = doc["order_date"][:8] + "01" if doc.get("order_date") else None
            group = sales[month, item["product"].strip(" ").upper().replace(" ", "_")]
            group[0].add(key)
            group[1] += item["qty"]
            group[2] += Decimal(item["qty"] * item["price"]) / 100
    return {key: (len(ids), units, revenue) for key, (ids, units, revenue) in sales.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_product_sales(spark, data_root, folder):
    rows = documents.monthly_product_sales(spark, os.path.join(data_root, folder)).collect()
    got = {(r.month and str(r.month), r.product_code): (r.orders, r.units, r.revenue) for r in rows}
    assert got == sold_products(pd.read_parquet(os.path.join(data_root, folder, "stage_files.parquet"))) and len(got) == len(rows)


def test_customer_objects_keep_null_members(spark, data_root):
    tables = os.path.join(data_root, "odd")
    members = ["customer_id", "first_name", "last_name", "email", "phone", "city", "credit_score"]
    rows = layout.customer_objects(spark, tables).selectExpr("customer_id", "to_json(customer) AS text").collect()
    expected = [r.asDict() for r in read_table(spark, tables, "shop_customers").select(*members).collect()]
    got = [json.loads(r.text) for r in rows]
    assert sorted(got, key=str) != [] and sorted(map(lambda d: json.dumps(d, sort_keys=True), got)) == sorted(
        map(lambda d: json.dumps(d, sort_keys=True), expected))


def test_parquet_columns_come_from_all_footers(spark, tmp_path, tables_dir):
    folder = str(tmp_path / "t")
    spark.createDataFrame([], "Id long, amount decimal(7,2)").write.parquet(folder)
    spark.createDataFrame([], "Id long, amount decimal(7,2), seen timestamp_ntz, share double").write.mode("append").parquet(folder)
    rows = [(r.position, r.column_name, r.type, r.nullable, r.expression) for r in layout.parquet_columns(spark, {"t": folder}).collect()]
    assert sorted(r[1:4] for r in rows) == [("Id", "NUMBER(38, 0)", True), ("amount", "NUMBER(7, 2)", True),
                                            ("seen", "TIMESTAMP_NTZ", True), ("share", "REAL", True)]
    assert rows[0] == (1, "Id", "NUMBER(38, 0)", True, "$1:Id::NUMBER(38, 0)")
    found = layout.staged_table_columns(spark, tables_dir)
    assert found.where("table_name = 'staff' AND column_name = 'sal'").first().expression == "$1:sal::NUMBER(7, 2)"


@pytest.mark.parametrize("first,second", [
    ("id % 10", "id"), ("if(id % 10 < 9, 0, id % 91)", "hash(id)"), ("if(id % 3 = 0, NULL, id)", "date_add(DATE'2024-01-01', int(id % 12))")])
def test_clustering_by_two_columns_skips_files_for_either(spark, tmp_path, first, second):
    """Made up: few values, one value in nine tenths of the rows, and NULLs in a third."""
    rows = spark.range(20_000).selectExpr(f"CAST({first} AS int) AS a", f"{second} AS b", "id")
    written = cluster_by_columns(rows, ["a", "b"], str(tmp_path / "t"))
    assert min(skipped_share(written, "a"), skipped_share(written, "b")) > 0.5
    assert written.exceptAll(rows).isEmpty() and written.count() == 20_000


def test_orders_clustered_by_date_and_customer(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = layout.orders_clustered_by_date_and_customer(spark, tables)
    orders = read_table(spark, tables, "shop_orders")
    assert rows.drop("file_name").exceptAll(orders).isEmpty() and rows.count() == orders.count()
    assert min(skipped_share(rows.drop("file_name"), c) for c in ("order_date", "customer_id")) > 0.5
