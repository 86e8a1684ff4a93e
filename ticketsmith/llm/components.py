"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import write_stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links ``a``, ``b`` between numbers.

    Every node repeatedly takes the smallest component among its neighbours
    and then that of the node it points to, so paths shorten by half each
    time.  Each state is written to shared storage.
    """
    both = write_stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    state = write_stage(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least(F.min("b"), F.col("node")).alias("component")), "components")
    while True:
        around = (both.join(state, both["b"] == state["node"]).groupBy("a")
                  .agg(F.min("component").alias("near")))
        nearer = (state.join(around, state["node"] == around["a"])
                  .select("node", F.col("component").alias("old"), F.least("component", "near").alias("next")))
        ahead = state.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        moved = write_stage(nearer.join(ahead, "next")
                            .select("node", F.least("next", "beyond").alias("component"), "old"), "components")
        state = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return state
