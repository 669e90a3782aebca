"""Graph operators over the co-credit graph, as iterative DataFrame jobs.

Artists connect when they are credited on the same release. Components never
build the artist pairs of a release: each release links its artists to one of
them, and alternating star steps join the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovestore.session import new_work_dir


def co_credit_pairs(edges: DataFrame, left: str = "artist_id", group: str = "release_id") -> DataFrame:
    """(artist_a < artist_b, release_count): pairs sharing at least one release."""
    e = edges.select(group, left).distinct()
    a = e.withColumnRenamed(left, "artist_a")
    b = e.withColumnRenamed(left, "artist_b")
    return (
        a.join(b, group)
        .where(F.col("artist_a") < F.col("artist_b"))
        .groupBy("artist_a", "artist_b")
        .agg(F.count(F.lit(1)).alias("release_count"))
    )


def connected_components(links: DataFrame, work_dir: str | None = None) -> DataFrame:
    """(node, component_id) of all nodes in `links` (a, b); the id is the component's smallest node.

    Alternating star steps: first every node passes its smallest neighbour to
    its larger ones, then to itself and its smaller ones. Components turn into
    stars around their smallest node in a number of rounds that grows with the
    logarithm of their size, so long chains end as surely as dense groups.
    Every round is stored in the shared folder. Null nodes and self-links are
    allowed: the former are ignored, the latter form components of their own.
    """
    spark = links.sparkSession
    work = work_dir or new_work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    given = stored(links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct(), "links")
    edges = given.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, now, rnd = None, state(edges), 0
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a")
        edges = joined.select("a", F.col("m").alias("b")).unionByName(
            joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        ).distinct()
        edges = stored(edges, f"round-{rnd}")
        before, now, rnd = now, state(edges), rnd + 1
    nodes = given.select(F.col("a").alias("node")).unionByName(given.select(F.col("b").alias("node"))).distinct()
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component_id"))


def bipartite_components(edges: DataFrame, node: str, group: str, work_dir: str | None = None) -> DataFrame:
    """Connected components of `node`s linked through shared `group`s.

    Returns (node, component_id, component_size), where component_id is the
    smallest node id of the component. Each group links its nodes to its
    smallest one, so a hub or a large group costs linear work.
    """
    e = edges.select(F.col(group).alias("g"), F.col(node).alias("a")).where(F.col("a").isNotNull())
    links = e.join(e.groupBy("g").agg(F.min("a").alias("b")), "g").select("a", "b")
    labels = connected_components(links.unionByName(e.select("a", F.col("a").alias("b"))), work_dir)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return labels.join(sizes, "component_id").select(F.col("node").alias(node), "component_id", "component_size")
