"""Jobs over landed pages: page scans, run health, the item feed and the
per-table merges, each as a (spark, folder) entry point.

`folder` holds `landed_pages.parquet` and the shelf store tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.operators import feed as fd
from groovestore.operators import merge as mg
from groovestore.operators.chain import page_chain
from groovestore.plans.ingest import DEFAULT_RUN_TS, prepare
from groovestore.session import new_work_dir
from groovestore.sources import landed as ld
from groovestore.sources.store import read_shelf_store, read_table, conform

RELEASE_ATTRS = ["title", "year", "country", "released", "thumb_url", "cover_url", "resource_url"]


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return ld.read_landed(spark, f"{folder}/landed_pages.parquet")


def scan_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return ld.scan_landed_pages(_landed(spark, folder))


def fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    return ld.fetch_health(_landed(spark, folder))


def page_chains(spark: SparkSession, folder: str) -> DataFrame:
    landed = _landed(spark, folder)
    return page_chain(landed, ld.latest_pages(ld.valid_landings(landed)))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(_landed(spark, folder)).feed


def staged(spark: SparkSession, folder: str):
    """The decoded load input, staged once in the shared folder so that every
    later action reads typed Parquet instead of parsing JSON again."""
    return prepare(_landed(spark, folder))


def unnest_items(spark: SparkSession, folder: str) -> DataFrame:
    return fd.unnest_items(_feed(spark, folder))


def project_release(spark: SparkSession, folder: str) -> DataFrame:
    return fd.project_release(_feed(spark, folder))


def project_collection_item(spark: SparkSession, folder: str) -> DataFrame:
    return fd.project_collection_item(_feed(spark, folder))


def explode_artist_credits(spark: SparkSession, folder: str) -> DataFrame:
    return fd.explode_artist_credits(_feed(spark, folder))


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    return fd.explode_genres(_feed(spark, folder))


def explode_styles(spark: SparkSession, folder: str) -> DataFrame:
    return fd.explode_styles(_feed(spark, folder))


def quarantine_bad_items(spark: SparkSession, folder: str) -> DataFrame:
    """Fed items that would break a store constraint, with the first rule
    failed; the list is also written to a quarantine folder."""
    bad = fd.quarantined(staged(spark, folder).feed)
    out = new_work_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return fd.feed_repeats(_feed(spark, folder))


def last_write_wins(spark: SparkSession, folder: str) -> DataFrame:
    """One release row per release id, whole from its last arrival."""
    return _release_winners(staged(spark, folder).applied)


def _release_winners(applied: DataFrame) -> DataFrame:
    return mg.last_write_wins(fd.project_release(applied), ["release_id"], fd.SEQ, RELEASE_ATTRS)


def release_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored releases the applied feed would change, and which columns."""
    won = last_write_wins(spark, folder)
    stored = read_table(spark, f"{folder}/shelf_release.parquet", "release")
    s = stored.select("release_id", *[F.col(c).alias(f"s_{c}") for c in RELEASE_ATTRS])
    joined = won.join(s, "release_id")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in RELEASE_ATTRS])
    )
    return joined.select("release_id", changed.alias("changed_columns")).where(F.size("changed_columns") > 0)


def stale_release_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tags that a release's latest fed version no longer carries."""
    applied = staged(spark, folder).applied
    won = _release_winners(applied).select("release_id", *fd.SEQ)
    store = read_shelf_store(spark, folder)
    parts = []
    for kind, explode, bridge, col in (
        ("genre", fd.explode_genres, "release_genre", "genre_name"),
        ("style", fd.explode_styles, "release_style", "style_name"),
    ):
        current = explode(applied).join(won, ["release_id", *fd.SEQ], "left_semi").select("release_id", col)
        stale = (
            store[bridge]
            .join(won.select("release_id"), "release_id", "left_semi")
            .join(current, ["release_id", col], "left_anti")
        )
        parts.append(stale.select(F.lit(kind).alias("kind"), "release_id", F.col(col).alias("name")))
    return parts[0].unionByName(parts[1])


# --- per-table merges: the merged table is written, then returned read back -------


def _merge_one(spark: SparkSession, folder: str, table: str) -> DataFrame:
    target = read_shelf_store(spark, folder)[table]
    merged = mg.merge_table(target, staged(spark, folder).applied, table, DEFAULT_RUN_TS)
    out = new_work_dir(spark, f"merged-{table}")
    conform(merged, table).write.mode("overwrite").parquet(out)
    return read_table(spark, out, table)


def merge_release(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_one(spark, folder, "release")


def merge_collection_item(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_one(spark, folder, "collection_item")


def merge_artist(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_one(spark, folder, "artist")


def merge_release_artist(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_one(spark, folder, "release_artist")


def merge_genre_values(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_one(spark, folder, "genre")


def merge_style_values(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_one(spark, folder, "style")


def merge_release_genre(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_one(spark, folder, "release_genre")


def merge_release_style(spark: SparkSession, folder: str) -> DataFrame:
    return _merge_one(spark, folder, "release_style")
