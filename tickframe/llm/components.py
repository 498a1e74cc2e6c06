"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    In each round every label adopts the smallest label it is linked to,
    chains of adoptions are followed to their end, and the links are
    rewritten to the new labels. All but the smallest of the labels that are
    linked vanish in a round, so few rounds are needed and the links left
    shrink quickly. Every step is a written table.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    left = stored(pairs, "links")
    nodes = left.select(F.explode(F.array("hi", "lo")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not left.isEmpty():
        adopted = stored(left.groupBy("hi").agg(F.min("lo").alias("to")), "adopted")
        while True:  # follow chains, doubling their length each time
            further = adopted.select(F.col("hi").alias("to"), F.col("to").alias("next"))
            jumped = stored(adopted.join(further, "to", "left").select("hi", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")), "adopted")
            adopted = jumped.select("hi", "to")
            if jumped.where("moved").isEmpty():
                break
        labels = stored(_relabel(labels, "component", adopted), "labels")
        left = _relabel(_relabel(left, "hi", adopted), "lo", adopted)
        left = stored(left.where("hi <> lo").select(F.greatest("hi", "lo").alias("hi"), F.least("hi", "lo").alias("lo")).distinct(), "links")
    return labels


def _relabel(df: DataFrame, column: str, adopted: DataFrame) -> DataFrame:
    found = adopted.select(F.col("hi").alias(column), F.col("to").alias("_to"))
    return df.join(found, column, "left").withColumn(column, F.coalesce("_to", column)).select(*df.columns)
