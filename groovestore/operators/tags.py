"""One spelling for each genre and style."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovestore.functions.columns import folded_tag


def elected_spellings(names: DataFrame, bridge: DataFrame, name: str) -> DataFrame:
    """(name, kept): every spelling of a tag and the one that most releases carry, ties going to the first by code point.

    `names` lists the tags, `bridge` has one row per release and tag.
    """
    carried = bridge.groupBy(name).agg(F.count("*").alias("n"))
    listed = names.select(name, F.lit(0).cast("long").alias("n"))
    spellings = carried.unionByName(listed).groupBy(name).agg(F.sum("n").alias("n"))
    kept = spellings.groupBy(folded_tag(F.col(name)).alias("tag")).agg(
        F.min(F.struct(-F.col("n"), name)).alias("first"), F.collect_list(name).alias("names")
    )
    return kept.select(F.explode("names").alias(name), F.col(f"first.{name}").alias("kept"))


def unified(rows: DataFrame, spellings: DataFrame, name: str) -> DataFrame:
    """`rows`, each of them once, with the kept spelling of every tag."""
    return rows.join(spellings, name).withColumn(name, F.col("kept")).select(rows.columns).distinct()
