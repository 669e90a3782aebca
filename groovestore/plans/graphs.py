"""Co-credit analyses: collaborating artist pairs and artist communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groovestore.operators.graph import bipartite_components, co_credit_pairs
from groovestore.sources.store import read_shelf_store

ARTIST_COLLABORATIONS_SQL = """
WITH e AS (SELECT DISTINCT release_id, artist_id FROM shelf_credit)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, CAST(count(*) AS BIGINT) AS release_count
FROM e a JOIN e b ON a.release_id = b.release_id AND a.artist_id < b.artist_id
GROUP BY 1, 2
"""


def artist_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    """Artist pairs credited together, with the number of shared releases.

    The output is the pair list itself; pairs are formed within a release,
    whose credit list is short, never across a hub artist's releases.
    """
    return co_credit_pairs(read_shelf_store(spark, folder)["release_artist"])


def artist_collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    credits = read_shelf_store(spark, folder)["release_artist"]
    return bipartite_components(credits, node="artist_id", group="release_id")
