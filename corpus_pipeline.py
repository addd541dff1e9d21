"""From raw documents to token ids: filter, deduplicate, decontaminate, anonymise, encode.

Each stage takes all documents that the stage before it kept and returns the columns of
``documents``; the last returns token ids instead of texts.  Document ids may be missing or
repeated, so the first stage gives every row a ``row_key`` of its own, by which the stages
decide what stays; the last leaves it out.  ``run`` writes every stage
as Parquet in the shared folder and continues from the files, so a lost executor
costs at most the stage in flight.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.byte_pairs import decode_tokens, encode_texts
from tidepool.llm.near_duplicates import near_duplicates
from tidepool.llm.phrase_index import benchmark_overlap
from tidepool.llm.quality_rules import judge_quality
from tidepool.llm.surrogates import replace_personal_data, surrogate_key
from tidepool.session import new_run_dir
from tidepool.sources.tables import read_table


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row is not among the rejected ones."""
    return docs.join(rejected.select("row_key"), "row_key", "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the rows, and keep documents that pass the base rules and the decision list learned from ``labels``."""
    folder = new_run_dir(spark, "numbered_documents")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)  # a number is final once written
    docs = spark.read.parquet(folder)
    judged = judge_quality(docs, read_table(spark, sf_dir, "labels"), carried=("row_key",))
    return without(docs, judged.where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the first with the smallest id, if any has an id."""
    groups = near_duplicates(docs, key="row_key").join(docs.select("row_key", "doc_id"), "row_key")
    first = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
    return docs.join(first.select("first.row_key"), "row_key", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that take less than a twentieth of their words from ``benchmark``."""
    return without(docs, benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"), "row_key").where("contaminated"))


def replace_private_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates under the key in ``SURROGATE_KEY``, and count characters anew."""
    replaced = replace_personal_data(docs, surrogate_key())
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_tokens(encode_texts(docs, tokenizer), tokenizer)
    return decoded.select("doc_id", "lang", "source", "token_ids",
                          (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("decodes_back"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_private_values),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage_{number}")
        docs = spark.read.parquet(f"{folder}/stage_{number}")
    return docs
