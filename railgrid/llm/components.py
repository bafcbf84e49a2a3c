"""Connected components of a link table: union-find inside tasks, then label rounds across them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railgrid.operators.graph import cut_lineage


def local_roots(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a task's links by one from each node to the smallest node it reaches within the task."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.setdefault(top, top)) != top:
            top = up
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    for i in range(0, len(nodes), 100_000):
        part = nodes[i : i + 100_000]
        yield pd.DataFrame({"a": part, "b": [root(x) for x in part]})


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b: long, never null); a component is named by its smallest id.

    Each round takes the smallest label among neighbours, then the label of
    that label, until none changes.
    """
    forest = links.select("a", "b").mapInPandas(local_roots, "a long, b long")
    edges = cut_lineage(forest.unionByName(forest.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")))
    while True:
        seen = edges.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(seen, F.col("id") == F.col("a")).select("id", "component", F.least("component", "near").alias("near"))
        of = labels.select(F.col("id").alias("_id"), F.col("component").alias("_component"))
        jumped = nearer.join(of, F.col("near") == F.col("_id")).select(
            "id", F.col("_component").alias("component"), (F.col("_component") != F.col("component")).alias("changed")
        )
        labels = cut_lineage(jumped)
        if labels.where("changed").isEmpty():
            return labels.drop("changed")
