"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.storage import fresh_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its least id) of every node of the edges ``a``, ``b``.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its least neighbour, then its smaller ones.  The number of
    rounds grows with the logarithm of the longest path.  Only one row per
    edge moves, so a node with very many neighbours is never gathered.  Each
    round is written to the session's shared folder.  Edges with a null end,
    loops and repeated edges change nothing; no edges give no rows.
    """
    spark = edges.sparkSession
    path, done, step = fresh_dir(spark, "components"), None, 0
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("a is not null and b is not null and u != v")
    while True:
        links.distinct().write.parquet(f"{path}/{step}")
        links = spark.read.parquet(f"{path}/{step}")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == done:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            )
        done, step = state, step + 1
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).filter("u != v")
        links = smaller.unionByName(least.select("u", F.col("least").alias("v")))
