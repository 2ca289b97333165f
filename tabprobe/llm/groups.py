"""Groups of nodes that are connected by links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprobe.session import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every end of ``links`` (a, b): group is the smallest node it can reach.

    Each step gives a node the smallest group among its own and its neighbours', and then that
    group's own group, so paths shorten by half at least. Every step is stored, which keeps the
    plan short and lets lost executors read it again.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    groups = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("group")), "groups")
    while True:
        near = both.join(groups.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        closer = groups.join(near, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        root = groups.select(F.col("node").alias("group"), F.col("group").alias("root"))
        step = stored(closer.join(root, "group", "left").select("node", "old", F.coalesce("root", "group").alias("group")), "groups")
        groups = step.select("node", "group")
        if step.where("group <> old").isEmpty():
            return groups
