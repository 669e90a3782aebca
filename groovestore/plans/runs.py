"""Jobs about single fetch runs: what they changed, and runs that came late, were wrong or were refused.

Each job is a (spark, folder) entry point. `folder` holds the landed pages of
the earlier and the later runs, and the store from before them. Results that
outlive the job are written below the shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.operators import feed as fd
from groovestore.operators import history as hs
from groovestore.operators import merge as mg
from groovestore.operators.chain import page_chain
from groovestore.operators.json_types import field_types
from groovestore.operators.tags import elected_spellings, unified
from groovestore.plans.ingest import (
    DEFAULT_RUN_TS,
    decode,
    ingest,
    kept_feed,
    load_changes,
    prepare,
    prepare_items,
    stored,
    undo_run,
)
from groovestore.schemas import STORE_KEYS, STORE_TABLES, store_column_names
from groovestore.session import new_work_dir
from groovestore.sources.landed import latest_pages, read_all_landed, valid_landings
from groovestore.sources.store import VersionedStore, conform, read_shelf_store, read_tables, row_counts, write_tables


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _counts(table: str, rows: DataFrame, **conditions: str) -> DataFrame:
    """One row: the name of a table and how many of its `rows` meet each condition."""
    return rows.agg(*[F.count_if(F.expr(c)).alias(name) for name, c in conditions.items()]).withColumn("table_name", F.lit(table))


def _with_sizes(tables: dict[str, DataFrame], counts: list[DataFrame]) -> DataFrame:
    """Table sizes beside other counts per table."""
    others = [c for c in counts[0].columns if c != "table_name"]
    return row_counts(tables).join(F.broadcast(_union(counts)), "table_name").select("table_name", "row_count", *others)


def _values(table: str) -> list[str]:
    return [c for c in store_column_names(table) if c not in (*STORE_KEYS[table], "last_updated_utc")]


def _compared(new: DataFrame, old: DataFrame, table: str) -> DataFrame:
    """`new` with `change`: 'insert' where `old` lacks the key, 'update' where other values differ, else null."""
    key, values = STORE_KEYS[table], _values(table)
    before = old.select(*key, F.struct(F.lit(True), *values).alias("_old"))
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_old.{c}")) for c in values], F.lit(False))
    change = F.when(F.col("_old").isNull(), "insert").when(differs, "update")
    return new.join(before, key, "left").withColumn("change", change).drop("_old")


def store_history(spark: SparkSession, folder: str) -> DataFrame:
    """What every applied run wrote for each release, kept as a table, and which columns it changed."""
    applied = prepare(read_all_landed(spark, folder)).applied
    history = hs.release_history(applied, read_shelf_store(spark, folder)["release"])
    return stored(history, new_work_dir(spark, "release-history"))


def folder_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Items that the collector moved to another folder, per run."""
    applied = prepare(read_all_landed(spark, folder)).applied
    return hs.folder_moves(applied, read_shelf_store(spark, folder)["collection_item"])


def _departed(applied: DataFrame, items: DataFrame, releases: DataFrame) -> DataFrame:
    gone = hs.departed_items(applied, items).select("collection_instance_id", "release_id", "last_batch")
    return gone.join(releases.select("release_id", "title"), "release_id", "left").select(
        "collection_instance_id", "release_id", "title", "last_batch"
    )


def departed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Stored items that the latest run no longer has, such as records sold since."""
    applied, store = prepare(read_all_landed(spark, folder)).applied, read_shelf_store(spark, folder)
    items, releases = (mg.merge_table(store[t], applied, t, DEFAULT_RUN_TS) for t in ("collection_item", "release"))
    return _departed(applied, items, releases)


def archive_departed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Move items that left the collection to an archive, with the releases, credits, artists and tags only they used."""
    vs = ingest(read_all_landed(spark, folder), read_shelf_store(spark, folder), new_work_dir(spark, "store"))
    loaded = vs.tables()
    gone = stored(
        hs.departed_items(kept_feed(spark, vs.root, vs.runs()), loaded["collection_item"]).select("collection_instance_id", "release_id"),
        new_work_dir(spark, "departed-items"),
    )
    archive = new_work_dir(spark, "archive")
    left = archived_tables(loaded, gone)
    write_tables({t: loaded[t].join(keys, keys.columns, "left_semi") for t, keys in left.items()}, archive)
    rest = {t: loaded[t].join(keys, keys.columns, "left_anti") for t, keys in left.items()}
    version = vs.next_version()
    vs.runs().write.mode("overwrite").parquet(vs.runs_folder(version))
    vs.commit(rest, version, vs.last_commit()["last_batch_id"], DEFAULT_RUN_TS)
    moved = row_counts(read_tables(spark, archive)).withColumnRenamed("row_count", "archived")
    return row_counts(vs.tables()).withColumnRenamed("row_count", "kept").join(F.broadcast(moved), "table_name")


def archived_tables(store: dict[str, DataFrame], gone: DataFrame) -> dict[str, DataFrame]:
    """Per table, the keys of the rows that only the items `gone` (collection_instance_id, release_id) use.

    Lists of ids are small as files but not in memory, so joins with them sort both sides instead of broadcasting one.
    """
    item, release = "collection_instance_id", "release_id"
    items = gone.select(item).hint("merge")
    stays = store["collection_item"].join(items, item, "left_anti").select(release)
    releases = gone.select(release).distinct().join(stays.hint("merge"), release, "left_anti").hint("merge")

    def only_used_there(bridge: str, name: str) -> DataFrame:
        named = store[bridge].join(releases, release, "left_semi").select(name).distinct()
        others = store[bridge].join(releases, release, "left_anti").select(name).distinct()
        return named.join(others.hint("merge"), name, "left_anti").hint("merge")

    return {
        "release": releases,
        "collection_item": items,
        "artist": only_used_there("release_artist", "artist_id"),
        "release_artist": releases,
        "genre": only_used_there("release_genre", "genre_name"),
        "style": only_used_there("release_style", "style_name"),
        "release_genre": releases,
        "release_style": releases,
    }


def undo_latest_run(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Take a run, by default the latest applied one, out of a loaded store; sizes, and rows removed and restored, per table."""
    base = read_shelf_store(spark, folder)
    vs = ingest(read_all_landed(spark, folder), base, new_work_dir(spark, "store"))
    before = vs.tables()
    if batch_id is None:
        batch_id = vs.last_commit()["last_batch_id"]
    if batch_id is None:
        touched = {t: conform(before[t], t).limit(0).withColumn("_back", F.lit(True)) for t in STORE_TABLES}
    else:
        touched = undo_run(vs, base, batch_id)
    counts = [
        _counts(t, _compared(touched[t], before[t], t), removed="NOT _back", restored="_back AND change = 'update'")
        for t in STORE_TABLES
    ]
    return _with_sizes(vs.tables(), counts)


def backfill_run(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame:
    """Load all runs but one, by default the first applied one, and then that run.

    Returns per table the size, the rows that the late run added and changed, and its rows that newer runs outdate.
    """
    landed, base = read_all_landed(spark, folder), read_shelf_store(spark, folder)
    work = new_work_dir(spark, "decoded")
    decode(landed, work)
    items = spark.read.parquet(f"{work}/items")
    if batch_id is None:
        batch_id = prepare_items(items, landed, work).runs.agg(F.min("batch_id")).first()[0]
    late = F.col("batch_id").eqNullSafe(F.lit(batch_id))
    vs = ingest(landed.where(~late), base, new_work_dir(spark, "store"), decoded=items)
    before = vs.tables()
    load_changes(landed, base, vs.root, decoded=items)
    after = vs.tables()
    feed = kept_feed(spark, vs.root, vs.runs())
    counts = []
    for t in STORE_TABLES:
        key = STORE_KEYS[t]
        rows = mg.source_rows(feed, t).select("batch_id", *key)
        named = rows.where(late).select(*key).distinct()
        last = rows.join(named, key, "left_semi").groupBy(*key).agg((F.max("batch_id") > F.lit(batch_id)).alias("outdated"))
        compared = _compared(after[t].join(last, key), before[t], t)
        counts.append(_counts(t, compared, added="change = 'insert'", changed="change = 'update'", outdated="outdated"))
    return _with_sizes(after, counts)


def salvage_rejected_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load complete runs without their invalid items, which are written aside; sizes, and what the refused runs added."""
    base, root = read_shelf_store(spark, folder), new_work_dir(spark, "store")
    vs = ingest(read_all_landed(spark, folder), base, root, salvage=True)
    feed = kept_feed(spark, root, vs.runs())
    refused = spark.read.parquet(f"{root}/quarantine/v=1").select("batch_id").distinct()
    counts = []
    for t in STORE_TABLES:
        key = STORE_KEYS[t]
        rows = mg.source_rows(feed, t)
        gained = rows.join(refused, "batch_id", "left_semi").select(*key).distinct()
        for known in (rows.join(refused, "batch_id", "left_anti"), base[t]):
            gained = gained.join(known.select(*key), key, "left_anti")
        counts.append(_counts(t, gained, gained="true"))
    return _with_sizes(vs.tables(), counts)


def export_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows that a load adds or changes, one output per table, and list their keys."""
    applied, store = prepare(read_all_landed(spark, folder)).applied, read_shelf_store(spark, folder)
    out, parts = new_work_dir(spark, "store-changes"), []
    for t in STORE_TABLES:
        # Only keys of the feed can change, so the new store itself is not needed.
        latest = mg.latest_rows(mg.source_rows(applied, t), t, DEFAULT_RUN_TS).select(*store_column_names(t))
        changes = stored(_compared(latest, store[t], t).where("change IS NOT NULL"), f"{out}/{t}")
        key = F.array(*[F.col(k).cast("string") for k in STORE_KEYS[t]])
        parts.append(changes.select(F.lit(t).alias("table_name"), key.alias("row_key"), "change"))
    return _union(parts)


def load_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Load the runs with a table of each release's formats, such as vinyl or CD, beside the store tables."""
    vs = ingest(read_all_landed(spark, folder), read_shelf_store(spark, folder), new_work_dir(spark, "store"))
    formats = hs.release_formats(kept_feed(spark, vs.root, vs.runs()))
    return stored(formats, f"{vs.data_folder(1)}/release_format")


def recover_release_details(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded release table with values that a load erased brought back."""
    applied, releases = prepare(read_all_landed(spark, folder)).applied, read_shelf_store(spark, folder)["release"]
    loaded = mg.merge_table(releases, applied, "release", DEFAULT_RUN_TS)
    return stored(hs.recovered_releases(applied, releases, loaded), new_work_dir(spark, "completed-releases"))


def unify_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Give each genre and style of the loaded store one spelling, and write the four cleaned tables."""
    applied, store = prepare(read_all_landed(spark, folder)).applied, read_shelf_store(spark, folder)
    out, parts = new_work_dir(spark, "unified-tags"), []
    for kind in ("genre", "style"):
        name, bridge = f"{kind}_name", f"release_{kind}"
        loaded = {t: stored(mg.merge_table(store[t], applied, t, DEFAULT_RUN_TS), f"{out}/loaded/{t}") for t in (kind, bridge)}
        spellings = stored(elected_spellings(loaded[kind], loaded[bridge], name), f"{out}/{kind}_spellings")
        clean = {t: stored(unified(df, spellings, name), f"{out}/{t}") for t, df in loaded.items()}
        parts.append(clean[bridge].select(F.lit(kind).alias("kind"), "release_id", F.col(name).alias("name")))
    return _union(parts)


def feed_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Members and JSON types of the items that each run delivered."""
    landed = read_all_landed(spark, folder)
    pages = stored(latest_pages(valid_landings(landed)), new_work_dir(spark, "pages"))
    fed = pages.join(fd.fed_pages(pages, page_chain(landed, pages)), ["part", "landing"], "left_semi")
    # Written down, the list of pages is small enough for Spark to send it to the bodies instead of shuffling those.
    listed = stored(fed.select("batch_id", "page", "fetch_id", "list_name"), new_work_dir(spark, "fed-pages"))
    return field_types(landed, listed)
