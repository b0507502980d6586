"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.llm.tables import keep


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) of every linked id but the smallest.

    Links turn into stars step by step: each id passes its smallest neighbour on to its larger
    neighbours, then to its smaller ones. Every step reduces neighbours to a minimum before the
    shuffle, so an id with very many links costs no more than others, and is written to the
    shared folder. It ends when a step changes nothing.
    """
    high, low = F.greatest(a, b).alias("id"), F.least(a, b).alias("component")
    stars = keep(links.select(high, low).where("id != component").distinct(), "links")
    seen = None
    while (state := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "component"))).first()) != seen:
        seen = state
        both = stars.unionByName(stars.select(F.col("component").alias("id"), F.col("id").alias("component")))
        least = both.groupBy("id").agg(F.least("id", F.min("component")).alias("least"))
        larger = both.where("component > id").join(least, "id").select(F.col("component").alias("id"), F.col("least").alias("component")).distinct()
        least = larger.groupBy("id").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "id").where("component != least").select(F.col("component").alias("id"), F.col("least").alias("component"))
        stars = keep(smaller.union(least).distinct(), "links")
    return stars
