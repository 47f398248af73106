"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is the smallest node it can reach.

    ``links`` has the long columns a and b, in any order and with repeats. Rounds of large-star and
    small-star steps turn each component into a star around its smallest node, in about log(n)
    rounds. Each round is written to the session's shared folder, so a lost executor costs no more
    than the round at work.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        stars.write.parquet(f"{folder}/{step}")
        stars = spark.read.parquet(f"{folder}/{step}")
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before, step = now, step + 1
        ways = stars.union(stars.select("b", "a"))
        least = ways.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        stars = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()
