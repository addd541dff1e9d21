"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (columns a, b; any order, repeats allowed).

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest node around it, which halves the depth of chains, until only
    stars remain.  Each step is written under ``folder``, so that no plan grows and
    none is computed twice.  Returns (node, component); nodes without edges don't appear.
    """
    spark = edges.sparkSession

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for turn in count():
        links = saved(links, f"links_{turn}")
        ends = links.select(F.explode(F.expr("array(struct(a as node, b as other), struct(b as node, a as other))")).alias("end"))
        nodes = saved(ends.groupBy("end.node").agg(
            F.min("end.other").alias("low"), F.max("end.other").alias("high")), f"nodes_{turn}")
        if nodes.where("low < node and low < high").isEmpty():  # each node is the smallest around it, or has one neighbour
            return nodes.select("node", F.least("node", "low").alias("component"))
        lower = saved(links.join(nodes.select(F.col("node").alias("b"), "low"), "b").select(
            "a", F.least("b", "low").alias("b")), f"lower_{turn}")
        links = lower.join(lower.groupBy("a").agg(F.min("b").alias("low")), "a").select(
            F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("low").alias("b")).distinct()
