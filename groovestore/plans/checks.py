"""Check jobs over a shelf store folder: constraints, load sanity, profiles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from groovestore.operators import checks as ck
from groovestore.plans.ingest import stored
from groovestore.schemas import STORE_TABLES
from groovestore.session import new_work_dir
from groovestore.sources.store import read_shelf_store

CHECK_LOAD_SQL = """
SELECT 'rows:release' AS "check", CAST(count(*) AS BIGINT) AS count FROM shelf_release
UNION ALL SELECT 'rows:collection_item', count(*) FROM shelf_item
UNION ALL SELECT 'rows:artist', count(*) FROM shelf_artist
UNION ALL SELECT 'rows:release_artist', count(*) FROM shelf_credit
UNION ALL SELECT 'rows:genre', count(*) FROM shelf_genre
UNION ALL SELECT 'rows:style', count(*) FROM shelf_style
UNION ALL SELECT 'rows:release_genre', count(*) FROM shelf_release_genre
UNION ALL SELECT 'rows:release_style', count(*) FROM shelf_release_style
UNION ALL SELECT 'orphan:item_release', count(*) FROM shelf_item c
  WHERE NOT EXISTS (SELECT 1 FROM shelf_release p WHERE p.release_id = c.release_id)
UNION ALL SELECT 'orphan:credit_release', count(*) FROM shelf_credit c
  WHERE NOT EXISTS (SELECT 1 FROM shelf_release p WHERE p.release_id = c.release_id)
UNION ALL SELECT 'orphan:credit_artist', count(*) FROM shelf_credit c
  WHERE NOT EXISTS (SELECT 1 FROM shelf_artist p WHERE p.artist_id = c.artist_id)
UNION ALL SELECT 'orphan:genre_release', count(*) FROM shelf_release_genre c
  WHERE NOT EXISTS (SELECT 1 FROM shelf_release p WHERE p.release_id = c.release_id)
UNION ALL SELECT 'orphan:genre_name', count(*) FROM shelf_release_genre c
  WHERE NOT EXISTS (SELECT 1 FROM shelf_genre p WHERE p.genre_name = c.genre_name)
UNION ALL SELECT 'orphan:style_release', count(*) FROM shelf_release_style c
  WHERE NOT EXISTS (SELECT 1 FROM shelf_release p WHERE p.release_id = c.release_id)
UNION ALL SELECT 'orphan:style_name', count(*) FROM shelf_release_style c
  WHERE NOT EXISTS (SELECT 1 FROM shelf_style p WHERE p.style_name = c.style_name)
"""


def constraint_report(store: dict[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame]:
    """Violation counts per table and check, and the offending rows, which are written below `folder`."""

    def one(t: str) -> DataFrame:
        repeated = stored(ck.repeated_keys(store[t], t), f"{folder}/repeated_keys/{t}")
        return stored(ck.offending_rows(store[t], repeated, t), f"{folder}/offending_rows/{t}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = reduce(DataFrame.unionByName, pool.map(one, STORE_TABLES))
    return ck.violation_counts(rows), rows


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts per table and check; the view `constraint_violations` has the offending rows as JSON."""
    counts, rows = constraint_report(read_shelf_store(spark, folder), new_work_dir(spark, "constraints"))
    rows.createOrReplaceTempView("constraint_violations")
    return counts


def check_load(spark: SparkSession, folder: str) -> DataFrame:
    return ck.check_load(read_shelf_store(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ck.column_profile(read_shelf_store(spark, folder))
