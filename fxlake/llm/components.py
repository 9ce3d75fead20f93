"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.storage import stage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where component is the smallest node reachable.

    Every round a node takes the smallest component among its neighbours' and its own, and then that of the
    node it points to, which halves the way to the smallest. Rounds end when nothing changes; each is written to
    shared storage.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stage(both.filter("a <> b").distinct(), "links")
    state = stage(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("component"))
                  .withColumnRenamed("a", "node"), "components")
    while True:
        near = (both.join(state.withColumnsRenamed({"node": "b", "component": "near"}), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")))
        hooked = state.join(near, "node").select("node", F.col("component").alias("old"),
                                                 F.least("component", "near").alias("component"))
        further = state.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = stage(hooked.join(further, "component").select(
            "node", F.least("component", "further").alias("component"), "old"), "components")
        state = moved.select("node", "component")
        if moved.filter("component <> old").isEmpty():
            return state
