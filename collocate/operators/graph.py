"""Connected components, of any graph and of the per-decade word graph.

Edges are re-hung until every node points at the smallest node it can reach.
Two steps alternate: each node hands its larger neighbours to its smallest
neighbour, then its smaller neighbours too.  The number of rounds grows with the
logarithm of the graph's size, also for long chains, so there is no round limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collocate.operators.joins import join_totals
from collocate.operators.ranking import rank_score
from collocate.session import materialize


def strong_edges(scores: DataFrame, threshold: float) -> DataFrame:
    """Both directions of every pair of distinct words above the threshold."""
    edges = scores.where((F.col("w1") != F.col("w2")) & (rank_score() > F.lit(float(threshold))))
    return (edges.select("decade", F.col("w1").alias("src"), F.col("w2").alias("dst"))
            .unionByName(edges.select("decade", F.col("w2").alias("src"), F.col("w1").alias("dst"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``edges`` (``src,
    dst``); the component is the smallest node reachable, itself included.
    Nodes may be of any type that Spark can order; edges of a node to itself
    count, so they can name nodes without neighbours."""
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    links, state = _stored_links(edges.where("src != dst"))
    while state[0]:
        both = links.union(links.select("dst", "src"))
        links = _rehang(both).where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        down = links.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        low = _rehang(down)
        links, after = _stored_links(low.select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                                     .union(low.select("src", "low")).where("src != dst"))
        if after == state:
            break
        state = after
    return nodes.join(links.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component"))


def _rehang(links: DataFrame) -> DataFrame:
    """``links`` with ``low``, the smallest of ``src`` and its neighbours."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("low"))
    return join_totals(links, lowest, ["src"]).withColumn("low", F.least("src", "low"))


def _stored_links(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The distinct links, computed once, and a summary that tells two sets apart."""
    links = materialize(links.distinct())
    return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(20)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``(decade, word, component)`` where component is the smallest word
    reachable from ``word`` within its decade."""
    node = lambda c: F.struct("decade", F.col(c).alias("word"))
    found = connected_components(edges.select(node("src").alias("src"), node("dst").alias("dst")))
    return found.select("node.decade", "node.word", F.col("component.word").alias("component"))


def word_graph_components(scores: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Components with their sizes (sizes aggregated, then joined back, so a
    giant component is counted by partial sums rather than in one task)."""
    comps = components(strong_edges(scores, threshold))
    sizes = comps.groupBy("decade", "component").agg(F.count(F.lit(1)).alias("size"))
    return join_totals(comps, sizes, ["decade", "component"]).select("decade", "word", "component", "size")
