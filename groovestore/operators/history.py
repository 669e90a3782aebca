"""What fetch runs did to releases and items over time.

All functions take the feed of the applied runs. Each run is first reduced to
the last row it has for a key, so that what follows grows with the number of
runs per key and not with repeated items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groovestore.operators import feed as fd
from groovestore.operators.merge import last_write_wins

RELEASE_ATTRS = ["title", "year", "country", "released", "thumb_url", "cover_url", "resource_url"]


def changed_columns(new: Column, old: Column, columns: list[str]) -> Column:
    """The names of the columns in which two structs differ; null counts as a value."""
    return F.array_compact(F.array(*[F.when(~new[c].eqNullSafe(old[c]), F.lit(c)) for c in columns]))


def _per_run(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The last row of each run for each key."""
    return last_write_wins(rows, [key, "batch_id"], ["page", "pos"], values).drop("page", "pos")


def release_history(applied: DataFrame, stored: DataFrame) -> DataFrame:
    """What each run wrote for each release, and which columns that changed.

    `stored` has the releases from before the runs. `changed_columns` is null for a release that was new.
    """
    rows = _per_run(fd.project_release(applied), "release_id", RELEASE_ATTRS)
    before = stored.select("release_id", F.struct(*RELEASE_ATTRS).alias("stored"))
    now, by_run = F.struct(*RELEASE_ATTRS), Window.partitionBy("release_id").orderBy("batch_id")
    return (
        rows.join(before, "release_id", "left")
        .withColumn("old", F.coalesce(F.lag(now).over(by_run), F.col("stored")))
        .select(
            "release_id", "batch_id", *RELEASE_ATTRS,
            F.when(F.col("old").isNotNull(), changed_columns(now, F.col("old"), RELEASE_ATTRS)).alias("changed_columns"),
        )
    )


def folder_moves(applied: DataFrame, stored: DataFrame) -> DataFrame:
    """Items that a run has in another folder than the last one known.

    A run without a folder for an item says nothing about it. `stored` has the items from before the runs.
    """
    key = "collection_instance_id"
    known = _per_run(fd.project_collection_item(applied), key, ["folder_id"]).where("folder_id IS NOT NULL")
    before = stored.select(key, F.col("folder_id").alias("stored"))
    by_run = Window.partitionBy(key).orderBy("batch_id")
    return (
        known.join(before, key, "left")
        .withColumn("from_folder", F.coalesce(F.lag("folder_id").over(by_run), "stored"))
        .where("from_folder <> folder_id")
        .select("batch_id", key, "from_folder", F.col("folder_id").alias("to_folder"))
    )


def departed_items(applied: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of the loaded `items` that the latest run lacks, with the last run that had them in `last_batch`.

    Each run asks for the whole collection, so what is missing has left it. Without runs, nothing has.
    """
    key = "collection_instance_id"
    seen = applied.groupBy(key).agg(F.max("batch_id").alias("last_batch"))
    latest = applied.agg(F.max("batch_id")).first()[0]
    return items.join(seen, key, "left").where(F.coalesce("last_batch", F.lit(-(2**63))) < F.lit(latest).cast("long"))


def _known(c: str) -> Column:
    return F.col(c) > 0 if c == "year" else F.col(c) != ""


def recovered_releases(applied: DataFrame, stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """The loaded releases with unknown values replaced by the last known ones.

    A value is unknown if it is null, empty or a year below 1. Every column
    takes its value from the latest item that knows it, else from `stored`, the
    releases from before the runs. `recovered` lists the replaced columns.
    """
    seq = F.struct(*fd.SEQ)
    fed = fd.project_release(applied).groupBy("release_id").agg(
        # max_by leaves out rows whose order is null.
        F.struct(*[F.max_by(c, F.when(_known(c), seq)).alias(c) for c in RELEASE_ATTRS]).alias("fed")
    )
    first = stored.select("release_id", F.struct(*[F.when(_known(c), F.col(c)).alias(c) for c in RELEASE_ATTRS]).alias("first"))
    last = {c: F.coalesce(F.col(f"fed.{c}"), F.col(f"first.{c}")) for c in RELEASE_ATTRS}
    lost = {c: ~F.coalesce(_known(c), F.lit(False)) & last[c].isNotNull() for c in RELEASE_ATTRS}
    return loaded.join(fed, "release_id", "left").join(first, "release_id", "left").select(
        "release_id",
        *[F.when(lost[c], last[c]).otherwise(F.col(c)).alias(c) for c in RELEASE_ATTRS],
        F.array_compact(F.array(*[F.when(lost[c], F.lit(c)) for c in RELEASE_ATTRS])).alias("recovered"),
    )


def release_formats(applied: DataFrame) -> DataFrame:
    """The formats of each release, all from its last item."""
    last = last_write_wins(applied, ["release_id"], fd.SEQ, ["formats"])
    return fd.explode_formats(last).drop(*fd.SEQ)
