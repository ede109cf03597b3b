"""Connected components of a bipartite graph of nodes and shared link values.

Every node starts labelled with itself.  Each round a link value takes the
smallest label among its nodes, each node the smallest among its link values,
and then the label of the node it is labelled with.  That last step halves
the way to the smallest node, so that a chain of nodes takes about the
logarithm of its length in rounds.  Rounds end when no label changes.
Lineage is cut with ``checkpoint()`` in the session's shared checkpoint
folder so many rounds stay cheap to plan and recover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkpulse.session import checkpoint_root


def connected_components(nodes: DataFrame, links: DataFrame, node: str, link: str) -> DataFrame:
    """``node, component``: the smallest node id of each node's component.

    ``nodes`` lists every node once; ``links`` holds distinct ``(node,
    link)`` pairs, and nodes sharing a link value are connected.
    """
    checkpoint_root(nodes.sparkSession)
    labels = nodes.select(F.col(node), F.col(node).alias("label"))
    while True:
        per_link = links.join(labels, node).groupBy(link).agg(F.min("label").alias("ll"))
        offered = links.join(per_link, link).groupBy(node).agg(F.min("ll").alias("offer"))
        lowered = labels.join(offered, node, "left").select(
            F.col(node), F.col("label").alias("before"), F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        ).checkpoint()
        above = lowered.select(F.col(node).alias("at"), F.col("label").alias("above"))
        moved = lowered.where(F.col("label") < F.col("before"))
        if moved.isEmpty():
            return lowered.select(node, F.col("label").alias("component"))
        labels = lowered.join(above, lowered["label"] == above["at"]).select(node, F.col("above").alias("label")).checkpoint()
