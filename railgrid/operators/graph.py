"""Iterative graph operators on DataFrames: pointer jumping, closure, components and BFS.

Each round is a join of the current state with the edge table; rounds end
when an action finds nothing new. State is checkpointed every round to the
session's shared checkpoint folder (``DataFrame.checkpoint``), so lineage
stays one round long and a lost executor recomputes at most one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgrid.sources.store import shared_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, ending its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def follow_to_root(nodes: DataFrame) -> DataFrame:
    """Follow ``next`` links from every node to the end of its chain.

    ``nodes`` has columns (id, next) where ``next`` is NULL or another id.
    Returns (id, root, depth): the last node reached and the number of links
    followed, or NULL for both when the chain runs into a cycle. Pointer
    jumping doubles the links followed per round, so a chain of length d
    needs about log2(d) rounds.
    """
    n = nodes.count()
    state = nodes.select(
        "id",
        F.coalesce("next", "id").alias("ptr"),
        F.when(F.col("next").isNull(), 0).otherwise(1).alias("dist"),
        F.col("next").isNull().alias("done"),
    )
    state = cut_lineage(state)
    max_rounds = max(1, math.ceil(math.log2(max(n, 2))) + 1)
    for _ in range(max_rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        p = state.select(
            F.col("id").alias("_pid"), F.col("ptr").alias("_pptr"), F.col("dist").alias("_pdist"),
            F.col("done").alias("_pdone"),
        )
        stepped = state.join(p, F.col("ptr") == F.col("_pid"), "left").select(
            "id",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("_pptr")).alias("ptr"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("_pdist")).alias("dist"),
            (F.col("done") | F.col("_pdone")).alias("done"),
        )
        state = cut_lineage(stepped)
    return state.select(
        "id",
        F.when(F.col("done"), F.col("ptr")).alias("root"),
        F.when(F.col("done"), F.col("dist")).alias("depth"),
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (src, dst) pairs joined by a path of one or more ``edges``.

    Semi-naive evaluation: each round extends only the pairs found in the
    previous round by one edge and keeps those not seen before. The result
    holds one row per reachable pair, so its size is bounded by the square
    of the node count, not by the rows the edges came from.
    """
    base = edges.select("src", "dst").distinct()
    reach = cut_lineage(base)
    frontier = reach
    while True:
        step = (
            frontier.select(F.col("src"), F.col("dst").alias("_mid"))
            .join(base.select(F.col("src").alias("_mid"), "dst"), "_mid")
            .select("src", "dst")
            .distinct()
        )
        fresh = cut_lineage(step.join(reach, ["src", "dst"], "left_anti"))
        if fresh.limit(1).count() == 0:
            return reach
        reach = cut_lineage(reach.unionByName(fresh))
        frontier = fresh


def _highest_upstream(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` (node, label) with each node's label raised to the highest of all nodes with a path to it."""
    labels = cut_lineage(labels)
    raised = labels
    while True:
        offers = raised.join(edges, F.col("node") == F.col("src")).groupBy("dst").agg(F.max("label").alias("offer"))
        better = offers.join(labels, F.col("dst") == F.col("node")).where("offer > label")
        raised = cut_lineage(better.select("node", F.col("offer").alias("label")))
        if raised.isEmpty():
            return labels
        labels = cut_lineage(labels.unionByName(raised).groupBy("node").agg(F.max("label").alias("label")))


def strong_components(edges: DataFrame) -> DataFrame:
    """(node, component): nodes with paths to each other share a component, named after one of them.

    Nodes are numbers, best given out at random. Every node takes the highest
    number upstream of it. Nodes that share one and lead back to its owner are
    a component; the others go on among themselves, along reversed edges.
    """
    edges = cut_lineage(edges.select("src", "dst").distinct())
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    found = None
    while True:
        owned = _highest_upstream(edges, nodes.select("node", F.col("node").alias("label")))
        owners = owned.withColumnRenamed("label", "owner")
        to = owners.select(F.col("node").alias("dst"), F.col("owner").alias("same"))
        inside = edges.join(owners, F.col("src") == F.col("node")).join(to, "dst").where("owner = same")
        back = cut_lineage(inside.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        leads = _highest_upstream(back, owners.select("node", (F.col("node") == F.col("owner")).cast("int").alias("label")))
        split = cut_lineage(owners.join(leads, "node"))
        members = split.where("label = 1").select("node", F.col("owner").alias("component"))
        found = members if found is None else cut_lineage(found.unionByName(members))
        nodes = split.where("label = 0").select("node")
        if nodes.isEmpty():
            return found
        left = back.join(nodes.select(F.col("node").alias("src")), "src", "left_semi")
        edges = cut_lineage(left.join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi").select("src", "dst"))


def reachable_counts(edges: DataFrame) -> DataFrame:
    """(node, reachable): how many nodes a path of one or more ``edges`` leads to, from each node that has an edge.

    Nodes on a common cycle reach the same nodes, so paths are only followed
    between strong components. A node counts itself when it is on a cycle.
    ``edges`` join different nodes.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    shuffled = ends.orderBy(F.xxhash64("node"), "node")
    numbers = cut_lineage(shuffled.select("node", F.monotonically_increasing_id().alias("number")))
    begin = numbers.select(F.col("node").alias("src"), F.col("number").alias("_src"))
    end = numbers.select(F.col("node").alias("dst"), F.col("number").alias("_dst"))
    numbered = cut_lineage(edges.join(begin, "src").join(end, "dst").select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))

    components = strong_components(numbered)
    begin = components.select(F.col("node").alias("src"), F.col("component").alias("_src"))
    end = components.select(F.col("node").alias("dst"), F.col("component").alias("_dst"))
    between = numbered.join(begin, "src").join(end, "dst").where("_src <> _dst")
    onwards = transitive_closure(between.select(F.col("_src").alias("src"), F.col("_dst").alias("dst")))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    within = sizes.select("component", F.when(F.col("size") > 1, F.col("size")).otherwise(0).alias("reached"))
    beyond = onwards.join(sizes, F.col("dst") == F.col("component")).select(F.col("src").alias("component"), F.col("size").alias("reached"))
    totals = within.unionByName(beyond).groupBy("component").agg(F.sum("reached").alias("reachable"))
    named = components.select(F.col("node").alias("number"), "component").join(numbers, "number")
    return named.join(totals, "component").select("node", "reachable")


def bfs_levels(edges: DataFrame, origin: str) -> DataFrame:
    """(node, level): the fewest edges on a path from ``origin`` to each node it reaches.

    The origin itself appears only when a path leads back to it.
    """
    base = cut_lineage(edges.select("src", "dst").distinct())
    spark = edges.sparkSession
    frontier = spark.createDataFrame([(origin,)], "node string")
    found = spark.createDataFrame([], "node string, level int")
    level = 0
    while True:
        level += 1
        nxt = (
            frontier.join(base, frontier["node"] == base["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(found, "node", "left_anti")
        )
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            return found
        found = cut_lineage(found.unionByName(nxt.select("node", F.lit(level).alias("level"))))
        frontier = nxt
