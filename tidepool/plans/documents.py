"""Semi-structured order documents: landing, shredding and navigation.

Order documents arrive as JSON lines ('json') or as one pretty-printed outer
array ('json_array'): ``{order_id, order_date, customer: {id, name, email},
items: [{product, qty, price}], total}``.  ``items`` is sometimes a lone
object or missing, some documents spell ``Order_ID``, and some lines are cut
off.  Documents are landed unchanged as ``variant`` values and navigated
with variant paths, which are case-sensitive and zero-based.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from tidepool.operators import dml
from tidepool.operators.loading import LoadTarget, convert, copy_into
from tidepool.operators.models import write_table
from tidepool.session import new_run_dir
from tidepool.sources import stage as stg
from tidepool.sources.stage import FILE_KEY
from tidepool.sources.tables import read_table

DOC_KEY = [*FILE_KEY, "doc_number"]
DOCUMENT_FORMATS = ["json", "json_array"]


def document_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    listing = stg.spread_listing(read_table(spark, tables_dir, "stage_files"))
    return stg.file_versions(listing, DOCUMENT_FORMATS)


def order_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid documents of every JSON file version, not written anywhere."""
    docs, _ = stg.json_documents(document_files(spark, tables_dir))
    return docs.select(*DOC_KEY, "doc")


def parse_documents(files: DataFrame) -> DataFrame:
    """Documents and invalid lines as load records: an invalid line is one ``parse`` error."""
    docs, rejects = stg.json_documents(files)
    no_errors = F.array().cast("array<struct<column_name:string,error_kind:string,raw_value:string>>")
    good = docs.select(*DOC_KEY, "doc", no_errors.alias("errors"))
    bad = rejects.select(*FILE_KEY, F.col("line_number").alias("doc_number"),
                         F.lit(None).cast("variant").alias("doc"),
                         F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                                          F.lit("parse").alias("error_kind"),
                                          F.lit(None).cast("string").alias("raw_value"))).alias("errors"))
    return good.unionByName(bad)


def _landing_schema() -> StructType:
    from pyspark.sql.types import IntegerType, StringType, TimestampNTZType
    return StructType([StructField("file_name", StringType()), StructField("file_modified", TimestampNTZType()),
                       StructField("doc_number", IntegerType()), StructField("doc", VariantType())])


def land_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every valid document once per file version, with rejects and a ledger."""
    run = new_run_dir(spark, "order_landing")
    target = LoadTarget(spark, os.path.join(run, "raw_orders"), _landing_schema(), "raw_orders")
    result = copy_into(target, document_files(spark, tables_dir), parse_documents,
                       os.path.join(run, "load1"), on_error="continue", lineage=DOC_KEY)
    return result.loaded.select(*DOC_KEY, "doc")


def _item_fields(item):
    return (F.try_variant_get(item, "$.product", "string").alias("product"),
            F.try_variant_get(item, "$.qty", "int").alias("qty"),
            F.try_variant_get(item, "$.price", "int").alias("price"))


def order_header(docs: DataFrame) -> DataFrame:
    """One row per document with its order and customer fields."""
    d = F.col("doc")
    return docs.select(
        *DOC_KEY, F.try_variant_get(d, "$.order_id", "bigint").alias("order_id"),
        convert(F.try_variant_get(d, "$.order_date", "string"), "date").alias("order_date"),
        F.try_variant_get(d, "$.customer.id", "bigint").alias("customer_id"),
        F.try_variant_get(d, "$.customer.email", "string").alias("customer_email"),
        F.try_variant_get(d, "$.total", "bigint").alias("total"))


def order_items(docs: DataFrame, header: DataFrame) -> DataFrame:
    """One row per item of every document, with the order fields of its header.

    Headers number as many as documents and compress well, so their stored size does not tell
    whether they fit into memory: both sides are sorted and merged, which may spill to disk.
    """
    items = docs.select(*DOC_KEY, F.posexplode(stg.items_as_array(F.col("doc"))).alias("item_index", "item"))
    lines = items.select(*DOC_KEY, F.col("item_index").cast("int"), *_item_fields(F.col("item")))
    joined = lines.join(header.drop("total").hint("merge"), DOC_KEY)
    return joined.select(*DOC_KEY, "item_index", "order_id", "order_date", "customer_id", "customer_email",
                         "product", "qty", "price", (F.col("qty").cast("bigint") * F.col("price")).alias("line_amount"))


def shred_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents as an order header table and an order item table.

    A lone ``items`` object counts as a one-element array; a document
    without items gives no item rows.  Returns the item table.
    """
    run = new_run_dir(spark, "order_shred")
    docs = land_documents(spark, tables_dir)
    header = write_table(order_header(docs), os.path.join(run, "order_header"))
    return write_table(order_items(docs, header), os.path.join(run, "order_items"))


WEB_ORDERS_SCHEMA = ("order_id bigint, order_date date, customer_id bigint, total bigint, item_count int, "
                     "status string, source_file string, file_modified timestamp_ntz, doc_number int")


def load_web_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents loaded through a transforming select; ``status`` takes its default."""
    docs = order_documents(spark, tables_dir)
    d = F.col("doc")
    selected = docs.select(
        F.try_variant_get(d, "$.order_id", "bigint").alias("order_id"),
        convert(F.try_variant_get(d, "$.order_date", "string"), "date").alias("order_date"),
        F.try_variant_get(d, "$.customer.id", "bigint").alias("customer_id"),
        F.try_variant_get(d, "$.total", "bigint").alias("total"),
        F.coalesce(F.size(stg.items_as_array(d)), F.lit(0)).alias("item_count"),
        F.col("file_name").alias("source_file"), "file_modified", "doc_number")
    empty = spark.createDataFrame([], StructType.fromDDL(WEB_ORDERS_SCHEMA))
    loaded = dml.insert_rows(empty, selected, defaults={"status": F.lit("received")})
    written = write_table(loaded, os.path.join(new_run_dir(spark, "web_orders"), "web_orders"))
    return written.select("source_file", "file_modified", "doc_number", "order_id", "order_date",
                          "customer_id", "total", "item_count", "status")


def parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON file version: documents that parse and lines (or contents) that do not."""
    files = document_files(spark, tables_dir)
    lines = stg.file_lines(files.filter(F.col("file_format") == "json"))
    ok = F.try_parse_json("line").isNotNull()
    per_line_file = lines.groupBy(*FILE_KEY).agg(F.count_if(ok).alias("valid"), F.count_if(~ok).alias("invalid"))
    arrays = files.filter(F.col("file_format") == "json_array")
    elements = F.from_json("content", "array<variant>")
    blank = F.trim("content") == ""
    # The whole content is one unit: an outer array of documents, or invalid.
    per_array_file = arrays.select(
        *FILE_KEY, F.when(blank, 0).otherwise(F.coalesce(F.size(elements), F.lit(0))).alias("valid"),
        F.when(~blank & elements.isNull(), 1).otherwise(0).alias("invalid"))
    counts = per_line_file.unionByName(per_array_file)
    return (files.select(*FILE_KEY, "file_format").join(counts, FILE_KEY, "left")
            .select(*FILE_KEY, "file_format", F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid_docs"),
                    F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid_lines")))


def items_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items read by zero-based position; NULL past the end or when items is not an array."""
    d = F.col("doc")
    return order_documents(spark, tables_dir).select(
        *DOC_KEY, F.try_variant_get(d, "$.items[0].product", "string").alias("first_product"),
        F.try_variant_get(d, "$.items[1].qty", "int").alias("second_qty"),
        F.try_variant_get(d, "$.items[5].price", "int").alias("sixth_price"),
        F.size(F.try_variant_get(d, "$.items", "array<variant>")).cast("int").alias("item_count"))


def top_level_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per document and top-level key, with the kind of its value."""
    docs = order_documents(spark, tables_dir)
    entries = docs.select(*DOC_KEY, F.explode(stg.top_level_entries(F.col("doc"))).alias("key", "value"))
    return entries.select(*DOC_KEY, "key", stg.variant_kind(F.col("value")).alias("kind"))


def _array_items(docs: DataFrame) -> DataFrame:
    arr = F.try_variant_get(F.col("doc"), "$.items", "array<variant>")
    return docs.select(*DOC_KEY, arr.alias("items")).filter(F.col("items").isNotNull())


def aligned_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products paired with the quantities of all but the last item, by equal index.

    Pairs stop at the shorter array: n items give n - 1 rows, never n * (n - 1).
    """
    items = _array_items(order_documents(spark, tables_dir))
    products = F.transform("items", lambda x: F.try_variant_get(x, "$.product", "string"))
    qtys = F.slice(F.transform("items", lambda x: F.try_variant_get(x, "$.qty", "int")), 1,
                   F.greatest(F.size("items") - 1, F.lit(0)))
    arrays = items.select(*DOC_KEY, products.alias("products"), qtys.alias("qtys"))
    n = F.least(F.size("products"), F.size("qtys"))
    idx = arrays.select(*DOC_KEY, "products", "qtys",
                        F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1))).alias("idx"))
    return idx.select(*DOC_KEY, F.col("idx").cast("int"), F.get("products", F.col("idx")).alias("product"),
                      F.get("qtys", F.col("idx")).alias("qty"))


def describe_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted top-level keys, the kind of ``items`` and whether ``note`` is present."""
    d = F.col("doc")
    entries = stg.top_level_entries(d)
    items = F.try_variant_get(d, "$.items", "variant")
    return order_documents(spark, tables_dir).select(
        *DOC_KEY, F.array_sort(F.map_keys(entries)).alias("keys"),
        F.upper(stg.variant_kind(items)).alias("items_type"),
        F.coalesce(F.map_contains_key(entries, "note"), F.lit(False)).alias("has_note"))


def product_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Array construction, size, membership, join to text and append."""
    items = _array_items(order_documents(spark, tables_dir))
    products = F.transform("items", lambda x: F.try_variant_get(x, "$.product", "string"))
    arrays = items.select(*DOC_KEY, products.alias("products"))
    return arrays.select(*DOC_KEY, "products", F.size("products").cast("int").alias("n"),
                         F.array_contains("products", "cold brew").alias("has_cold_brew"),
                         F.array_join("products", "|").alias("product_list"),
                         F.array_append("products", F.lit("bag")).alias("with_bag"))


def inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per top-level key: widest needed type, nullability, count and extraction.

    Kinds are aggregated per key (at most a handful of distinct kinds), so
    the per-key sets stay small however many documents there are.
    """
    docs = order_documents(spark, tables_dir)
    total = docs.agg(F.count(F.lit(1))).scalar()
    entries = docs.select(F.explode(stg.top_level_entries(F.col("doc"))).alias("key", "value"))
    kinds = entries.select("key", stg.variant_kind(F.col("value")).alias("kind"))
    per_key = kinds.groupBy("key").agg(
        F.count(F.lit(1)).alias("doc_count"), F.count_if(F.col("kind") != "null").alias("non_null"),
        F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("kinds"))
    k = F.col("kinds")

    def only(*allowed):
        return F.size(F.array_except(k, F.array(*[F.lit(a) for a in allowed]))) == 0

    col_type = (F.when(F.size(k) == 0, "variant").when(only("integer"), "bigint")
                .when(only("integer", "decimal"), "double").when(only("boolean"), "boolean")
                .when(only("object"), "struct").when(only("array"), "array")
                .when(F.array_contains(k, "object") | F.array_contains(k, "array"), "variant")
                .otherwise("string"))
    typed = per_key.withColumn("type", col_type)
    return typed.select(
        F.col("key").alias("column_name"), "type",
        ((F.col("doc_count") < total) | (F.col("non_null") < F.col("doc_count"))).alias("nullable"),
        F.col("doc_count").cast("bigint"),
        F.concat(F.lit("$1:"), F.col("key"), F.lit("::"), F.upper("type")).alias("expression"))


def monthly_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per month and product from the stage's current order documents, each order counted once.

    Of several documents of one order the one delivered last counts.  Product codes ignore
    letter case and outer blanks.
    """
    files = stg.current_files(stg.spread_listing(read_table(spark, tables_dir, "stage_files")), DOCUMENT_FORMATS)
    docs, d = stg.json_documents(files)[0], F.col("doc")
    number = F.coalesce(F.try_variant_get(d, "$.order_id", "bigint"), F.try_variant_get(d, "$.Order_ID", "bigint"))
    month = F.trunc(convert(F.try_variant_get(d, "$.order_date", "string"), "date"), "month")
    orders = docs.select(*DOC_KEY, number.alias("order_id"), month.alias("month"), stg.items_as_array(d).alias("items"))
    latest = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max_by(F.struct("month", "items"), F.struct("file_modified", "file_name", "doc_number")).alias("order"))
    items = latest.select("order_id", "order.month", F.explode("order.items").alias("item")).select(
        "order_id", "month", *_item_fields(F.col("item")))
    code = F.replace(F.upper(F.trim("product")), F.lit(" "), F.lit("_"))
    per_order = items.groupBy("month", code.alias("product_code"), "order_id").agg(
        F.sum("qty").alias("units"), F.sum(F.col("qty").cast("decimal(20,0)") * F.col("price")).alias("cents"))
    return per_order.groupBy("month", "product_code").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"),
        (F.sum("cents") / 100).cast("decimal(38,2)").alias("revenue"))
