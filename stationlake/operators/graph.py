"""Connected components of a large undirected graph as DataFrame rounds.

Uses the alternating large-star / small-star rounds of Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (SoCC 2014).  Each round is a grouped minimum plus a join over the
edge list; no node's neighbourhood is ever collected into one list, and the
number of rounds grows with the logarithm of the graph size, not with its
diameter.  At convergence every component is a star around its smallest node.

Each round's edges are checkpointed to the shared checkpoint folder, so a
long loop keeps a short lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _directed(edges: DataFrame) -> DataFrame:
    fwd = edges.select(F.col("SRC").alias("U"), F.col("DST").alias("V"))
    back = edges.select(F.col("DST").alias("U"), F.col("SRC").alias("V"))
    return fwd.unionByName(back).where(F.col("U") != F.col("V"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's neighbourhood minimum."""
    d = _directed(edges)
    low = d.groupBy("U").agg(F.min("V").alias("_M"))
    m = F.least(F.col("U"), F.col("_M"))
    out = d.join(low, "U").where(F.col("V") > F.col("U")).select(F.col("V").alias("SRC"), m.alias("DST"))
    return out.where(F.col("SRC") != F.col("DST")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them.

    ``edges`` point from the larger node to the smaller one.
    """
    low = edges.groupBy("SRC").agg(F.min("DST").alias("_M"))
    linked = edges.join(low, "SRC").select(F.col("DST").alias("SRC"), F.col("_M").alias("DST"))
    own = low.select("SRC", F.col("_M").alias("DST"))
    return linked.unionByName(own).where(F.col("SRC") != F.col("DST")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Number and combined hash of distinct edges; equal edge sets have equal signatures."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("SRC", "DST"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(ID, COMPONENT) for every node; COMPONENT is the smallest ID of its component.

    ``nodes`` has an ``ID`` column; ``edges`` has ``SRC`` and ``DST`` of the
    same type (orientation and repeats do not matter).  Rounds go on until one
    changes nothing.
    """
    larger, smaller = F.greatest("SRC", "DST"), F.least("SRC", "DST")
    current = edges.where(F.col("SRC") != F.col("DST")).select(larger.alias("SRC"), smaller.alias("DST")).distinct().checkpoint(eager=True)
    before = _signature(current)
    while before[0]:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        after = _signature(current)
        if after == before:
            break
        before = after
    label = current.select(F.col("SRC").alias("U"), F.col("DST").alias("COMPONENT"))
    out = nodes.select("ID").distinct().join(label, nodes["ID"] == label["U"], "left")
    return out.select("ID", F.coalesce(F.col("COMPONENT"), F.col("ID")).alias("COMPONENT"))
