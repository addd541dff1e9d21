"""The stage: files waiting to be loaded, as a DataFrame of whole files.

A stage listing has one row per delivered file version: ``file_name`` (path
relative to the stage), ``file_format``, ``last_modified`` and ``content``.
``read_stage_folder`` builds that shape from a real folder; jobs can equally
take a table that already holds it.  A file version is identified by
(``file_name``, ``last_modified``), so a redelivered file is a new file.

Everything below splits files into records with built-in functions, so the
work runs on the executors holding each file; no record passes through the
driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.evaluation import evaluate_once
from tidepool.operators.versions import latest_per_key
from tidepool.session import bounded_broadcast

FILE_KEY = ["file_name", "file_modified"]
MAX_BROADCAST_BLOCKS = 1_000_000


def utc_wall_time(instant: Column) -> Column:
    """An instant as UTC wall time (``timestamp_ntz``), whatever the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


COMPRESSED_SUFFIX = r"(?:\.(?:gz|bz2|deflate|lz4|snappy|zst))?"


def read_stage_folder(spark: SparkSession, path: str, file_format: str | None = None,
                      path_glob: str | None = None) -> DataFrame:
    """List a folder recursively as a stage: one row per file, content as text.

    Compressed files (``.gz``, ``.bz2`` ...) are decompressed transparently.
    Empty files carry no records and are not listed.  ``file_format`` tags
    every row; without it the extension before any compression suffix
    names the format.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    files = reader.text(path, wholetext=True)
    return stage_rows(files, path, file_format)


def read_stage_lines(spark: SparkSession, path: str, path_glob: str | None = None) -> DataFrame:
    """Lines of all files in a folder, numbered within their file; a large file is read by many tasks.

    The rows can be loaded in place of whole files wherever a record is one line.  Lines are
    numbered within each block that one task reads and shifted by the counts of the blocks
    before it, so no file meets in one task.  Compressed files can't be divided.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    files = reader.text(path).select("value", "_metadata", F.monotonically_increasing_id().alias("_id"))
    lines = stage_rows(files, path, extra=["_id", F.col("_metadata.file_block_start").alias("_block")])
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines")).select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    numbered = lines.join(bounded_broadcast(blocks, MAX_BROADCAST_BLOCKS), ["file_name", "_block"])
    number = (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int")
    return numbered.select("file_name", F.col("last_modified").alias("file_modified"), "file_format",
                           number.alias("line_number"), F.regexp_replace("content", "\r$", "").alias("line"))


def stage_rows(files: DataFrame, root: str, file_format: str | None = None, extra: Iterable = ()) -> DataFrame:
    """Text rows (``value`` plus ``_metadata``) in the stage listing shape, followed by ``extra`` columns."""
    prefix = "^.*?" + re.escape(root.rstrip("/").split("://")[-1]) + "/"
    path = F.col("_metadata.file_path")
    fmt = (F.lit(file_format) if file_format
           else F.lower(F.regexp_extract(path, r"\.([^./]+)" + COMPRESSED_SUFFIX + "$", 1)))
    return files.select(F.regexp_replace(path, prefix, "").alias("file_name"), fmt.alias("file_format"),
                        utc_wall_time(F.col("_metadata.file_modification_time")).alias("last_modified"),
                        F.col("value").alias("content"), *extra)


def file_versions(stage: DataFrame, formats: Iterable[str] | None = None) -> DataFrame:
    """Every delivered version of the chosen formats, keyed by (file_name, file_modified)."""
    rows = stage if formats is None else stage.filter(F.col("file_format").isin(*formats))
    return rows.select("file_name", F.col("last_modified").alias("file_modified"), "file_format", "content")


def current_files(stage: DataFrame, formats: Iterable[str] | None = None) -> DataFrame:
    """What the stage holds now: per file_name, its latest delivered version."""
    latest = latest_per_key(stage.select("file_name", "file_format", "last_modified", "content"),
                            ["file_name"], "last_modified")
    return file_versions(latest, formats)


def matching_files(files: DataFrame, pattern: str) -> DataFrame:
    """Files whose whole name matches a regular expression (anchored, case-sensitive)."""
    return files.filter(F.col("file_name").rlike(f"^(?:{pattern})\\z"))


def spread_listing(listing: DataFrame) -> DataFrame:
    """Deal the files of a narrow listing over every core before they are parsed.

    A listing stored as a few row groups arrives as fewer partitions than
    cores, and each partition would parse its files alone.  Only a plain
    scan should be passed here: counting its partitions is planning, not a
    job.  Listings already wider than the cluster are left as they are.
    """
    cores = listing.sparkSession.sparkContext.defaultParallelism
    if listing.rdd.getNumPartitions() < cores:
        return listing.repartition(cores)
    return listing


def file_lines(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per line: ``line_number`` counts from 1; a CR before LF is not data."""
    exploded = files.select(*[c for c in files.columns if c != "content"],
                            F.posexplode(F.split(F.col("content"), "\n")).alias("_pos", "line"))
    lines = exploded.select(*[c for c in files.columns if c != "content"],
                            (F.col("_pos") + 1).cast("int").alias("line_number"),
                            F.regexp_replace("line", "\r$", "").alias("line"))
    return lines if keep_empty else lines.filter(F.col("line") != "")


# ---------------------------------------------------------------------------
# Delimited text

def _field_pattern(delimiter: str) -> str:
    d = re.escape(delimiter)
    # A field starts after the line start or a delimiter; it is either a quoted
    # token (doubled quotes inside, blanks around) or a run of non-delimiters.
    # Possessive quantifiers never step back, so any number of doubled quotes fits the stack.
    return f'(?<=^|{d})(\\s*"[^"]*+(?:""[^"]*+)*+"\\s*(?={d}|$)|[^{d}]*)'


def split_fields(line: Column, delimiter: str = ",") -> Column:
    """Raw fields of one delimited record; a delimiter inside quotes is data."""
    return F.regexp_extract_all(line, F.lit(_field_pattern(delimiter)), 1)


def unquote(field: Column, trim: bool = True) -> Column:
    """Field text without enclosing quotes; a doubled quote inside is one quote.

    With ``trim`` blanks outside the quotes (or around an unquoted value) go.
    """
    text = F.trim(field) if trim else field
    quoted = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    inner = F.replace(F.substr(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(text)


def is_quoted(field: Column, trim: bool = True) -> Column:
    text = F.trim(field) if trim else field
    return (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')


def delimited_records(files: DataFrame, skip_header: int = 1, delimiter: str = ",") -> DataFrame:
    """Non-empty data lines of whole files, or of lines already read, with their raw field array and field count."""
    lines = files.filter(F.col("line") != "") if "line" in files.columns else file_lines(files)
    lines = lines.filter(F.col("line_number") > skip_header)
    keep = [c for c in lines.columns]
    tokenized = evaluate_once(lines, keep, {"raw_fields": split_fields(F.col("line"), delimiter)})
    return tokenized.withColumn("n_fields", F.size("raw_fields"))


# ---------------------------------------------------------------------------
# XML

def xml_elements(files: DataFrame, row_tag: str) -> DataFrame:
    """One row per ``row_tag`` element of each file, numbered from 1 in file order."""
    tag = re.escape(row_tag)
    pattern = f"(?s)<{tag}(?:\\s[^>]*?)?(?:/>|(?<!/)>.*?</{tag}>)"
    return files.select(*[c for c in files.columns if c != "content"],
                        F.posexplode(F.regexp_extract_all(F.col("content"), F.lit(pattern), 0))
                        .alias("_pos", "element")).select(
        *[c for c in files.columns if c != "content"],
        (F.col("_pos") + 1).cast("int").alias("row_number"), "element")


def xml_child_text_by_path(element: Column, row_tag: str, child: str) -> Column:
    """Text of a child element through XPath; NULL when it is missing.  Exact but slow."""
    texts = F.xpath(element, F.lit(f"{row_tag}/{child}/text()"))
    present = F.xpath_boolean(element, F.lit(f"boolean({row_tag}/{child})"))
    return F.when(present, F.coalesce(F.array_join(texts, ""), F.lit("")))


# The five predefined XML entities; '&amp;' is decoded last so '&amp;lt;' stays '&lt;'.
XML_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&"))


def xml_child_text(element: Column, row_tag: str, child: str) -> Column:
    """Text of a child element of a flat record element; NULL when it is missing.

    Tags match case-sensitively.  Plain text with the predefined entities is
    read with a regular expression; a value holding a character reference,
    a CDATA section or markup falls back to an exact XPath read.
    """
    tag = re.escape(child)
    present = element.rlike(f"<{tag}(?:\\s[^>]*)?/?>")
    raw = F.regexp_extract(element, f"(?s)<{tag}(?:\\s[^>]*)?>(.*?)</{tag}>", 1)
    decoded = raw
    for entity, char in XML_ENTITIES:
        decoded = F.replace(decoded, F.lit(entity), F.lit(char))
    plain = ~raw.contains("&#") & ~raw.contains("<")
    return (F.when(~present, F.lit(None).cast("string"))
            .when(plain, decoded)
            .otherwise(xml_child_text_by_path(element, row_tag, child)))


# ---------------------------------------------------------------------------
# JSON documents

def json_documents(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents of 'json' (one per line) and 'json_array' (outer array) files.

    Returns (documents, rejects).  ``doc_number`` is the line number for
    line files and the element position for array files.  A line or array
    file that is not valid JSON becomes a reject row.
    """
    base = [c for c in files.columns if c not in ("content",)]
    lines = file_lines(files.filter(F.col("file_format") == "json"))
    parsed_lines = evaluate_once(lines, lines.columns, {"doc": F.try_parse_json("line")})
    line_docs = parsed_lines.filter(F.col("doc").isNotNull()).select(
        *base, F.col("line_number").alias("doc_number"), "doc")
    line_rejects = parsed_lines.filter(F.col("doc").isNull()).select(*base, "line_number")

    arrays = files.filter((F.col("file_format") == "json_array") & (F.trim("content") != ""))
    # Element by element: one value for the whole content would be limited in size.
    parsed = evaluate_once(arrays, arrays.columns, {"_v": F.from_json("content", "array<variant>")})
    elements = F.col("_v")
    array_docs = (parsed.filter(elements.isNotNull())
                  .select(*base, F.posexplode(elements).alias("_pos", "doc"))
                  .select(*base, (F.col("_pos") + 1).cast("int").alias("doc_number"), "doc"))
    array_rejects = parsed.filter(elements.isNull()).select(*base, F.lit(None).cast("int").alias("line_number"))
    return line_docs.unionByName(array_docs), line_rejects.unionByName(array_rejects)


# Leading word of a variant's type name -> kind reported for it.
VARIANT_KINDS = {
    "OBJECT": "object", "ARRAY": "array", "VOID": "null", "BOOLEAN": "boolean", "STRING": "string",
    "DECIMAL": "decimal", "DOUBLE": "decimal", "FLOAT": "decimal", "BIGINT": "integer", "INT": "integer",
    "SMALLINT": "integer", "TINYINT": "integer", "DATE": "date", "TIMESTAMP": "timestamp",
    "TIMESTAMP_NTZ": "timestamp", "BINARY": "binary",
}


def variant_kind(value: Column) -> Column:
    """Kind of a variant value: object, array, integer, decimal, string, boolean or null.

    The value's type name is computed once and its leading word looked up.
    """
    kinds = F.create_map(*[F.lit(x) for pair in VARIANT_KINDS.items() for x in pair])
    word = F.regexp_extract(F.schema_of_variant(value), "^[A-Z_]+", 0)
    return F.when(value.isNotNull(), F.element_at(kinds, word))


def top_level_entries(doc: Column) -> Column:
    """The (key, value) entries of a JSON object, as a map; NULL for non-objects."""
    return F.try_variant_get(doc, "$", "map<string,variant>")


def items_as_array(doc: Column, path: str = "$.items") -> Column:
    """An array value as is, a lone object as a one-element array, else NULL."""
    arr = F.try_variant_get(doc, path, "array<variant>")
    value = F.try_variant_get(doc, path, "variant")
    lone = F.when(F.schema_of_variant(value).startswith("OBJECT"), F.array(value))
    return F.coalesce(arr, lone)
