"""Approximate aggregates for very large stores: distinct counts with
HyperLogLog++ sketches, quantiles with Greenwald-Khanna summaries, and heavy
hitters. Sketches merge map-side, so a hot genre or artist is summarised on
many tasks before its final merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.sources.store import read_shelf_store

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_artists_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    s = read_shelf_store(spark, folder)
    return (
        s["release_genre"].join(s["release_artist"].select("release_id", "artist_id"), "release_id")
        .groupBy("genre_name")
        .agg(F.approx_count_distinct("artist_id", DISTINCT_RSD).cast("double").alias("approx_artists"))
    )


def approx_year_quantiles_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    s = read_shelf_store(spark, folder)
    years = (
        s["release_genre"].select("release_id", "genre_name").distinct()
        .join(s["release"].where(F.col("year") > 0).select("release_id", "year"), "release_id")
    )
    q = F.percentile_approx("year", [0.5, 0.9], QUANTILE_ACCURACY)
    return years.groupBy("genre_name").agg(q.alias("q")).select(
        "genre_name", F.col("q")[0].cast("int").alias("p50_year"), F.col("q")[1].cast("int").alias("p90_year")
    )


def approx_top_artists(spark: SparkSession, folder: str, share: float = 0.005) -> DataFrame:
    """Artists holding at least `share` of all credit rows, with their counts.

    One scan: per-artist counts combine map-side (so the hot artist arrives
    as one partial count per task), and the total comes from the same
    aggregated rows. Counts are exact, which meets any error bound.
    """
    credits = read_shelf_store(spark, folder)["release_artist"]
    per = credits.groupBy("artist_id").agg(F.count(F.lit(1)).alias("approx_credits"))
    total = per.agg(F.sum("approx_credits").alias("_n"))
    joined = per.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k")
    return joined.where(F.col("approx_credits") >= F.lit(share) * F.col("_n")).select(
        "artist_id", F.col("approx_credits").cast("bigint")
    )
