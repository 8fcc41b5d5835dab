"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorscope.llm.tables import stored


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or smaller) neighbours to the smallest node it knows.

    ``pairs`` holds (node, other); the smallest neighbour comes from a partial
    aggregation and is joined back, so no task gathers a node's neighbours: it is
    stored first, which lets Spark broadcast it or split the rows of a hub.
    """
    low = stored(
        pairs.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least")), "least-neighbours"
    )
    moved = pairs.join(low, "node")
    if larger:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("other").alias("high"), F.col("least").alias("low")).union(
            low.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where("high <> low").distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``a``, ``b``) but the roots themselves.

    The root is the smallest node of the component.  Nodes are non-null longs;
    repeated links and self-links are harmless, and no links give no rows.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links"
    )
    state = None
    while True:
        down = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
        both = down.union(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
        large = _star(both, larger=True)
        edges = stored(_star(large.select(F.col("high").alias("node"), F.col("low").alias("other")), larger=False), "stars")
        # Stars are stable: when a round changes no link, every node links to its root.
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = seen
