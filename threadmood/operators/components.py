"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.sources.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``); root is the smallest node reachable.

    Every round takes the smallest label among the neighbours and then the
    label of that label, so chains shrink by more than half per round.
    """
    both = stored(edges.union(edges.select("b", "a")).distinct(), "component-edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "component-labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = labels.join(near, "node").select("node", "root", F.least("root", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("root").alias("further"))
        root = F.least("next", "further")
        moved = stored(lower.join(jump, "next").select("node", root.alias("root"), (root < F.col("root")).alias("moved")), "component-labels")
        labels = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return labels
