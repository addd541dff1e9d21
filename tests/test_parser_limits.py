"""Long quoted fields, empty XML elements and layouts that merged partitions must not change."""

import json

from pyspark.sql import functions as F

from tidepool.operators.layout import one_file_per_key
from tidepool.plans import hr
from tidepool.session import new_run_dir
from tidepool.sources import stage
from tidepool.sources.tables import read_table


def test_long_quoted_field(spark):
    line = '1,"' + "a, b" * 50_000 + '""x",2'
    fields = spark.createDataFrame([(line,)], "line string").select(stage.split_fields(F.col("line")).alias("f")).first().f
    assert len(fields) == 3 and len(fields[1]) == 200_005


def test_field_of_many_doubled_quotes(spark):
    line = '1,"' + '""' * 200_000 + '",2'
    fields = spark.createDataFrame([(line,)], "line string").select(stage.split_fields(F.col("line")).alias("f"))
    assert fields.select(F.size("f"), F.length(stage.unquote(F.col("f")[1]))).first() == (3, 200_000)


def test_empty_xml_element_is_one_record(spark):
    content = '<ROWSET><ROW id="1"/><ROW id="2"><EMPNO>7</EMPNO></ROW><ROW/></ROWSET>'
    files = spark.createDataFrame([("a.xml", content)], "file_name string, content string")
    elements = [r.element for r in stage.xml_elements(files, "ROW").orderBy("row_number").collect()]
    assert elements == ['<ROW id="1"/>', '<ROW id="2"><EMPNO>7</EMPNO></ROW>', "<ROW/>"]


def test_array_elements_parse_one_by_one(spark):
    values = [json.dumps([{"a": 1}, 2]), '{"a": 1}', '[{"a": 1}, {"b"']
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        F.size(F.from_json("v", "array<variant>")).alias("n")).collect()
    assert [r.n for r in rows] == [2, None, None]


def test_one_file_per_month(spark, tables_dir):
    orders = read_table(spark, tables_dir, "shop_orders")
    month = F.date_format("_loaded_at", "yyyy-MM")
    written = one_file_per_key(orders, month, new_run_dir(spark, "layout_test"))
    assert written.columns == orders.columns
    assert written.select(F.input_file_name()).distinct().count() == orders.select(month).distinct().count()


def test_procedures_write_the_whole_staff_table(spark, tables_dir):
    staff = read_table(spark, tables_dir, "staff")
    one = hr.gratuity_payout(spark, tables_dir, empno=staff.first().empno)
    assert one.count() == 1 and one.staff_table.count() == staff.count()
    paid = hr.net_pay_and_raise(spark, tables_dir)
    assert paid.staff_table.columns == [*staff.columns, "net_sal"] and paid.count() == staff.count()
