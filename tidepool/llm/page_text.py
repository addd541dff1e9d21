"""Main text of web pages, told from page furniture by a site style tree.

The pages of a host share templates.  Merging their element trees shows which
branches are furniture: their texts come back from page to page, while an article is
new on every page.  For every branch of a host this module measures the entropy of its
presentation (the sequence of child elements) and of its content (the text blocks
under it), relative to the most that its number of pages allows.  The host's article is
the deepest branch around most of its text.  Branches outside it are cut from each page
if both their entropies are clearly lower than the article's; the fewer pages show a
branch, the lower they must be.  A heading only goes with the branch around it.  Next to
these go branches whose element or class name says that they are no article.

Pages that agree in their longest run of like blocks count once, so copies of an article
do not make it look like furniture.  Counts are combined before they are shuffled, and only each host's
list of cut branches meets the pages again.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.llm.names import unused_name
from tidepool.llm.textbatches import bound_arrow_batches, extended_schema, text_slices, with_columns
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table

LOW_IMPORTANCE = 0.95  # furniture stays below this share of the article's importance, on many pages
DOUBTED_PAGES = 4  # the share falls as pages / (pages + this), since few pages prove little

INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
WHOLE_PAGE = ("", "/html", "/html/body")
RAW = frozenset("script style noscript template textarea title iframe object svg canvas".split())
CLOSED_BY_NEXT = {"p": None, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th", "tr"},
                  "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
FURNITURE_TAGS = frozenset("head nav aside form button select menu dialog".split())
OUTER_TAGS = frozenset(("header", "footer"))  # inside an article they belong to it
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice pagination popup promo promoted related share sharing "
    "sidebar social sponsor sponsored subscribe widget".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE_TAGS or tag in OUTER_TAGS and not in_article:
        return True
    return any(FURNITURE_NAMES.intersection(re.split(r"[^a-z]+", names.lower()))
               for names in _NAMES.findall(attributes)) if attributes else False


def read_blocks(html: str, cut: frozenset[str] = frozenset(), by_name: bool = True) -> Iterator[tuple[str, str, str]]:
    """Walk a page: its elements as (path, child tag, "") and text blocks outside furniture as (path, "", text).

    Tolerates missing end tags.  Branches whose path is in ``cut`` are left out, and
    with ``by_name`` also those that an element or class name tells to be furniture.
    """
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, left out
    pieces: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, str, str]]:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield stack[-1][1], "", text

    while at < len(html):
        token = _TOKEN.search(html, at)
        if not stack[-1][2]:
            pieces.append(html[at:token.start() if token else len(html)])
        if not token:
            break
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3]
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        yield from block()
        if closing:
            place = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if place:
                del stack[place:]
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if stack[-1][0] in CLOSED_BY_NEXT:
            closers = CLOSED_BY_NEXT[stack[-1][0]]
            if closers is None or tag in closers:
                stack.pop()
        if tag in VOID:
            continue
        names = _CLASS.search(attributes)
        path = f"{stack[-1][1]}/{tag}" + (f".{names[1].strip('\"\'').replace('/', '|')}" if names else "")
        yield stack[-1][1], tag, ""
        in_article = any(t in ("article", "main") for t, _, _ in stack)
        named = _is_furniture(tag, attributes, in_article) if by_name else tag == "head"
        stack.append((tag, path, stack[-1][2] or path in cut or named))
    yield from block()


def page_branches(html: str, by_name: bool = True) -> tuple[int, list[dict]]:
    """A hash of the text in the branch that holds most right inside it, and what all branches show.

    Every branch with text has one entry for its presentation, and one for each
    different text block right inside it.
    """
    children, texts = defaultdict(list), defaultdict(dict)  # a dict of texts keeps each once and in order
    for path, tag, text in read_blocks(html, by_name=by_name):
        if tag:
            children[path].append(tag)
        else:
            texts[path][text] = None
    shown = {"/".join(steps[:k]) for steps in (p.split("/") for p in texts) for k in range(1, len(steps) + 1)}
    seen = [{"path": p, "chars": None, "value": _hash(" ".join(children[p]))} for p in shown]
    seen += [{"path": p, "chars": len(t), "value": _hash(t)} for p, found in texts.items() for t in found]
    return _hash(max(("\n".join(found) for found in texts.values()), key=len, default="")), seen


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def branch_importance(pages: DataFrame, by_name: bool = True) -> DataFrame:
    """Pages, characters and importance of every branch of every host, from pages with host and html.

    Characters directly inside a branch, outside its child elements, are counted apart too.
    The importance lies between 0 (the same on every page) and 1 (never the same).
    """
    seen_type = pa.list_(pa.struct([("path", pa.string()), ("chars", pa.int64()), ("value", pa.int64())]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_slices(batches, "html"):
            found = [page_branches(page or "", by_name) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p for p, _ in found], pa.int64()), pa.array([s for _, s in found], seen_type)],
                names=["host", "page", "seen"])

    measured = pages.select("host", "html").mapInArrow(
        measure, "host string, page long, seen array<struct<path: string, chars: long, value: long>>")
    seen = measured.groupBy("host", "page").agg(F.any_value("seen").alias("seen")).select("host", F.inline("seen"))
    counts = seen.groupBy("host", "path", "chars", "value").agg(F.count("*").alias("n"))
    own = counts.groupBy("host", "path").agg(
        F.expr("sum(n) filter (where chars is null)").alias("pages"),
        F.expr("sum(n * ln(n)) filter (where chars is null)").alias("same_style"),
        F.sum(F.col("n") * F.col("chars")).alias("chars"),
        F.sum(F.expr("n * chars * ln(n)")).alias("same_text"))
    steps = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    branches = own.withColumn("branch", F.explode(above)).groupBy("host", "branch").agg(
        F.expr("max(pages) filter (where path = branch)").alias("pages"),
        F.expr("max(same_style) filter (where path = branch)").alias("same_style"),
        F.expr("coalesce(max(chars) filter (where path = branch), 0)").alias("own_chars"),
        F.sum("chars").alias("chars"), F.sum("same_text").alias("same_text"))
    return branches.selectExpr("host", "branch", "pages", "chars", "own_chars",
                               "1 - least(same_style / pages, same_text / chars) / ln(pages + 1) as importance")


def furniture_branches(branches: DataFrame) -> DataFrame:
    """Branches to cut from the pages of each host (columns host and cut), from their importance."""
    whole = branches.where("branch = ''").select("host", F.col("chars").alias("all_chars"))
    article = branches.join(whole, "host").where("2 * chars > all_chars and 2 * own_chars < chars").groupBy("host").agg(
        F.max_by(F.struct("branch", "importance"), F.length("branch")).alias("article"))
    inside = ~F.col("article.branch").isin(*WHOLE_PAGE) & F.startswith(F.concat("branch", F.lit("/")),
                                                                       F.concat("article.branch", F.lit("/")))
    around = F.startswith(F.concat("article.branch", F.lit("/")), F.concat("branch", F.lit("/")))
    needed = F.col("article.importance") * LOW_IMPORTANCE * F.col("pages") / (F.col("pages") + DOUBTED_PAGES)
    heading = F.col("branch").rlike(r"/h[1-6](\.[^/]*)?$")
    return branches.join(article, "host").where(~inside & ~around & ~heading & (F.col("importance") < needed)).groupBy(
        "host").agg(F.collect_list("branch").alias("cut"))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", by_name: bool = True) -> DataFrame:
    """Replace the ``html`` column by ``text``, the page's article.

    White space inside a block becomes one blank, and blocks are joined by line
    breaks.  A null or empty page has an empty text.  Pages without a URL count as one
    host.  Other columns stay; one named text is replaced.  Without ``by_name``, only
    the style tree tells furniture, which takes hosts of many pages.
    """
    spark = pages.sparkSession
    bound_arrow_batches(spark)
    folder = new_run_dir(spark, "page_text")
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    branch_importance(pages.select(host.alias("host"), F.col(html).alias("html")), by_name).write.parquet(f"{folder}/branches")
    furniture_branches(spark.read.parquet(f"{folder}/branches")).write.parquet(f"{folder}/cut")
    schema = extended_schema(pages, [T.StructField("text", T.StringType())], (html,))
    host_name, cut_name = unused_name(pages, "host"), unused_name(pages, "cut")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _ in text_slices(batches, html):
            column = {n: batch.column(batch.schema.get_field_index(n)).to_pylist() for n in (html, cut_name)}
            texts = ["\n".join(text for _, _, text in read_blocks(page or "", frozenset(paths or ()), by_name) if text)
                     for page, paths in zip(column[html], column[cut_name])]
            yield with_columns(batch, schema, {"text": pa.array(texts, pa.string())})

    # Spark knows the size of the written lists: it broadcasts short ones, and splits large hosts when it joins long ones.
    cut = spark.read.parquet(f"{folder}/cut").toDF(host_name, cut_name)
    return pages.withColumn(host_name, host).join(cut, host_name, "left").mapInArrow(extract, schema)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every web page."""
    texts = extract_main_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
