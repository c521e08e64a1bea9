"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opticart.session import work_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Smallest id reachable from each linked id: columns ``id`` and ``component_id``.

    Each step hangs the larger neighbours of every id, then all its smaller ones, on its smallest neighbour, until
    only stars are left; the number of steps grows with the logarithm of the longest path.  Every step is stored as
    Parquet: Spark then knows how small the links have become and reads them in few tasks, without shuffling them to
    join them.  Null ids and links of an id with itself are ignored; an empty table gives an empty result.
    """
    spark, folder, steps = links.sparkSession, work_dir(links.sparkSession, "components"), count()

    def stored(edges: DataFrame) -> DataFrame:
        path = f"{folder}/{next(steps)}"
        edges.where("a != b").distinct().write.parquet(path)
        return spark.read.schema(edges.schema).parquet(path)

    edges = stored(links.where(F.col(left) != F.col(right)).select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")))
    while True:
        both = edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        ends = both.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        # In a star, an id with a smaller neighbour has no other.
        if not ends.agg(F.count_if(F.expr("m < a AND n > 1"))).first()[0]:
            break
        large = edges.join(ends.select(F.col("a").alias("b"), F.least("a", "m").alias("m")), "b").select("a", F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(large.join(least, "a").selectExpr("inline(array(struct(a, m AS b), struct(b AS a, m AS b)))"))
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return stars.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct())
