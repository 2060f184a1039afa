"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``node, root`` for every linked node; ``root`` is the smallest node of its component.

    ``links`` has two columns of long ids, in either direction. Each round hangs the
    larger neighbours of every node on the smallest one it sees, then its smaller
    neighbours as well, until all links point at the roots. The rounds grow with the
    logarithm of the number of nodes, and neighbours are only summed up, never
    gathered. Links with a NULL end and links of a node to itself are ignored.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b))
    links = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    seen = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != seen:
        seen = now
        both = links.union(links.select("v", "u"))
        nearest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(smaller.union(nearest).distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).union(links.select("v", "v").distinct())
