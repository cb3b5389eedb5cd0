"""Connected components of a large link table.

Every step links the neighbours of a node to the smallest of them, first the
larger neighbours, then the others, until each node hangs on the smallest
node of its component. No step gathers a node's neighbours in one place:
their minimum is aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.llm.store import stored


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; root is the smallest node of its component.

    links has two columns of one orderable type, in any order; links of a
    node to itself, repeated links and links with a null are harmless.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    links = stored(links.where("node > root").distinct())
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        links = (
            links.select("node", F.col("root").alias("via"))
            .join(least.withColumnRenamed("node", "via"), "via")
            .select("node", F.col("least").alias("root"))
            .distinct()
        )
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        links = (
            links.join(least, "node")
            .select(F.when(F.col("root") > F.col("least"), F.col("root")).otherwise(F.col("node")).alias("node"), "least")
            .toDF("node", "root")
            .distinct()
        )
        links = stored(links)
        before, state = state, _state(links)
        if state == before:
            return links
