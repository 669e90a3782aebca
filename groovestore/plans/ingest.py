"""The load: landed pages -> validated runs -> keyed merges -> a new store version.

A load decodes every landed page once, writes the typed items to the shared
folder and reads them from there in all later steps. The page chain of each
fetch run comes from the small columns that describe a landing. Runs that are
incomplete or carry an item that would break a store constraint are rejected
whole, listed with a reason and change nothing. The remaining runs merge in
ascending batch_id. All eight merged tables are written as a new store
version, which becomes visible to readers only when its commit record is written.

A store keeps the typed items of its runs and a list of them. `load_changes`
decodes only runs with new landings, wherever they belong in the order, and
`undo_run` takes a run out again.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.operators import feed as fd
from groovestore.operators import merge as mg
from groovestore.operators.chain import page_chain
from groovestore.schemas import STORE_TABLES
from groovestore.sources.landed import latest_pages, read_landed, valid_landings
from groovestore.sources.store import VersionedStore, path_exists, read_shelf_store, row_counts, write_tables
from groovestore.session import new_work_dir

# Run time used when a caller does not pass one: the end of the fetch window.
DEFAULT_RUN_TS = dt.datetime(2026, 9, 1, 0, 0, 0)
# Pages of about 100 items each that one task decodes in a large load.
PAGES_PER_TASK = 200


@dataclass
class PreparedLoad:
    """Decoded and validated input of one load: the page chain of every run,
    the items of complete runs, and the runs to apply."""

    chain: DataFrame
    feed: DataFrame
    runs: DataFrame

    @property
    def applied(self) -> DataFrame:
        """Feed rows of the applied runs."""
        return fd.applied_feed(self.feed, self.runs)


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to a folder of this load and read it back. Spark then knows its size and broadcasts it if it is small."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread(landed: DataFrame) -> DataFrame:
    """Deal the landings to tasks anew. The pages of a run lie together in few files, and decoding them takes long."""
    tasks = max(landed.sparkSession.sparkContext.defaultParallelism, landed.count() // PAGES_PER_TASK)
    return landed.repartition(tasks, "fetch_id", "page")


def decode(landed: DataFrame, folder: str, part: int = 0) -> None:
    """Write the typed items of all valid landings below `folder`, as one part that a repeated call replaces."""
    fd.typed_items(valid_landings(spread(landed))).drop("part").write.mode("overwrite").parquet(f"{folder}/items/part={part}")


def prepare(landed: DataFrame, folder: str | None = None, part: int = 0, decoded: DataFrame | None = None) -> PreparedLoad:
    """Decode pages, chain runs and build the item feed, all kept below `folder`.

    `decoded` has the typed items of these runs, and perhaps of others, if their pages were decoded before.
    """
    folder = folder or new_work_dir(landed.sparkSession, "staged")
    if decoded is None:
        decode(landed, folder, part)
    else:
        runs = landed.select("batch_id").distinct()
        decoded.join(F.broadcast(runs), "batch_id", "left_semi").drop("part").write.mode("overwrite").parquet(f"{folder}/items/part={part}")
    items = landed.sparkSession.read.parquet(f"{folder}/items").where(F.col("part") == part)
    return prepare_items(items, landed, folder, part)


def prepare_items(items: DataFrame, requests: DataFrame, folder: str, part: int = 0) -> PreparedLoad:
    """`prepare` for items that are decoded already; `requests` has the batch_id and page of every landing."""
    pages = stored(latest_pages(fd.landings_of(items)), f"{folder}/pages/part={part}")
    chain = stored(page_chain(requests.select("batch_id", "page"), pages), f"{folder}/chain/part={part}")
    fed = stored(fd.fed_pages(pages, chain).withColumnRenamed("part", "decoded_in"), f"{folder}/fed/part={part}")
    feed = fd.item_feed(items, fed.withColumnRenamed("decoded_in", "part"))
    runs = stored(fd.applied_runs(chain, feed), f"{folder}/applied/part={part}")
    return PreparedLoad(chain=chain, feed=feed, runs=runs)


def rejected_batches(prep: PreparedLoad) -> DataFrame:
    """Runs the load refuses: 'broken_chain' or 'invalid_item', with the
    number of quarantined items (0 for a broken chain)."""
    bad = fd.quarantined(prep.feed).groupBy("batch_id").agg(F.count(F.lit(1)).alias("bad"))
    return (
        prep.chain.select("batch_id", "complete")
        .join(prep.runs.withColumn("_applied", F.lit(True)), "batch_id", "left")
        .where(F.col("_applied").isNull())
        .join(bad, "batch_id", "left")
        .select(
            "batch_id",
            F.when(~F.col("complete"), F.lit("broken_chain")).otherwise(F.lit("invalid_item")).alias("reason"),
            F.when(~F.col("complete"), F.lit(0)).otherwise(F.coalesce("bad", F.lit(0))).cast("bigint").alias("bad_items"),
        )
    )


def ingest_count(prep: PreparedLoad) -> DataFrame:
    """Items each applied run processed (repeats included) and distinct items."""
    return prep.applied.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("collection_instance_id").alias("distinct_items"),
    )


def run_landings(landed: DataFrame) -> DataFrame:
    """(batch_id, digest): a value per run that changes when it gets another landing."""
    return landed.select("batch_id", "fetch_id").distinct().groupBy("batch_id").agg(
        F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64("fetch_id")))).alias("digest")
    )


def kept_feed(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    """The items of the applied runs in `runs`, a store's list of runs, as they were decoded."""
    items = spark.read.parquet(f"{root}/landings/items")
    fed = spark.read.parquet(f"{root}/landings/fed").select("landing", F.col("decoded_in").alias("part"))
    # A run that was decoded again counts as it was the last time.
    current = runs.where("applied").select("batch_id", "part")
    return fd.valid_items(fd.item_feed(items.join(current, ["batch_id", "part"], "left_semi"), fed))


def _without(landed: DataFrame, excluded: list[int]) -> DataFrame:
    return landed.where(~F.col("batch_id").isin(excluded)) if excluded else landed


def _write_version(
    vs: VersionedStore,
    tables: dict[str, DataFrame],
    runs: DataFrame,
    version: int,
    run_ts: dt.datetime,
    listings: dict[str, DataFrame] | None = None,
) -> None:
    """Write the tables, the list of runs and other listings of a version, then the record that makes it visible."""
    # The listings and the tables are independent writes.
    side = {vs.runs_folder(version): runs} | (listings or {})
    with ThreadPoolExecutor(max_workers=4) as pool:
        pending = [pool.submit(df.write.mode("overwrite").parquet, path) for path, df in side.items()]
        write_tables(tables, vs.data_folder(version))
        for f in pending:
            f.result()
    vs.record(version, vs.runs(version).where("applied").agg(F.max("batch_id")).first()[0], run_ts)


def ingest(
    landed: DataFrame,
    store: dict[str, DataFrame],
    out_root: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    salvage: bool = False,
    decoded: DataFrame | None = None,
) -> VersionedStore:
    """Merge every applied run into `store` and commit the result as the next
    version of the versioned store at `out_root`.

    Rejected runs, the quarantined items that caused them and per-run item
    counts are written beside the version. Runs that were undone stay out.
    With `salvage`, complete runs with invalid items are applied without those items.
    `decoded` is as for `prepare`.
    """
    vs = VersionedStore(landed.sparkSession, out_root)
    version = vs.next_version()
    excluded = vs.excluded_runs()
    landed = _without(landed, excluded)
    prep = prepare(landed, f"{out_root}/landings", version, decoded)
    quarantined = fd.quarantined(prep.feed)
    if salvage:
        prep = replace(prep, feed=fd.valid_items(prep.feed), runs=fd.complete_runs(prep.chain).select("batch_id"))
    applied = prep.runs.withColumn("applied", F.lit(True))
    runs = run_landings(landed).join(applied, "batch_id", "left").select(
        "batch_id", "digest", F.lit(version).alias("part"), F.coalesce("applied", F.lit(False)).alias("applied"), F.lit(False).alias("excluded")
    )
    if excluded:
        runs = runs.unionByName(vs.runs().where("excluded"))
    listings = {
        f"{out_root}/rejected/v={version}": rejected_batches(prep),
        f"{out_root}/quarantine/v={version}": quarantined,
        f"{out_root}/ingest_count/v={version}": ingest_count(prep),
    }
    _write_version(vs, mg.merge_store(store, prep.applied, run_ts), runs, version, run_ts, listings)
    return vs


def load_changes(
    landed: DataFrame,
    base: dict[str, DataFrame],
    out_root: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    decoded: DataFrame | None = None,
) -> VersionedStore:
    """Load the runs that are new to the store at `out_root` or have new landings; the others are not decoded again.

    A run may come late: keys that a later run wrote keep their rows. A run
    that was applied before and changed is taken out first. `base` is the
    store before all runs. Nothing new commits no version. `decoded` is as for `prepare`.
    """
    spark = landed.sparkSession
    vs = VersionedStore(spark, out_root)
    if vs.last_commit() is None:
        return ingest(landed, base, out_root, run_ts, decoded=decoded)
    version, before = vs.next_version(), vs.runs()
    known = before.where("NOT excluded").select("batch_id", "digest")
    now = run_landings(_without(landed, vs.excluded_runs()))
    changed = stored(now.join(known, ["batch_id", "digest"], "left_anti"), f"{out_root}/changed/v={version}")
    # Run ids are small metadata, one number per fetch run; as a list they reach the scan.
    ids = [r["batch_id"] for r in changed.collect()]
    if not ids:
        return vs
    prep = prepare(landed.where(F.col("batch_id").isin(ids)), f"{out_root}/landings", version, decoded)
    applied = prep.runs.withColumn("applied", F.lit(True))
    fresh = changed.join(applied, "batch_id", "left").select(
        "batch_id", "digest", F.lit(version).alias("part"), F.coalesce("applied", F.lit(False)).alias("applied"), F.lit(False).alias("excluded")
    )
    runs = before.join(changed, "batch_id", "left_anti").unionByName(fresh)
    tables = vs.tables()
    gone = before.where("applied").join(changed, "batch_id", "left_semi").select("batch_id")
    if not gone.isEmpty():
        tables = mg.without_runs(tables, _touched(spark, base, kept_feed(spark, out_root, before), gone, run_ts))
    around = kept_feed(spark, out_root, runs).where(F.col("batch_id") >= min(ids))
    _write_version(vs, mg.merge_store(tables, around, run_ts, only=prep.runs, unique=True), runs, version, run_ts)
    return vs


def _touched(spark: SparkSession, base: dict[str, DataFrame], feed: DataFrame, gone: DataFrame, run_ts: dt.datetime) -> dict[str, DataFrame]:
    work = new_work_dir(spark, "touched-rows")

    def one(t: str) -> DataFrame:
        rows = stored(mg.rows_of_same_keys(feed, gone, t), f"{work}/rows/{t}")
        return stored(mg.touched_rows(base[t], rows, gone, t, run_ts), f"{work}/{t}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(zip(STORE_TABLES, pool.map(one, STORE_TABLES), strict=True))


def undo_run(
    vs: VersionedStore, base: dict[str, DataFrame], batch_id: int, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> dict[str, DataFrame]:
    """Take a run out of a store and keep later loads from applying it; returns the rows that changed, per table.

    The new version is as if the run had never been applied. `base` is the
    store before all runs. Each returned table has the columns of the store
    table, with the values after the undo, and `_back`, false for rows that are gone.
    """
    spark, version, before = vs.spark, vs.next_version(), vs.runs()
    undone = F.col("batch_id") == batch_id
    gone = before.where(undone & F.col("applied")).select("batch_id")
    touched = _touched(spark, base, kept_feed(spark, vs.root, before), gone, run_ts)
    mark = before.where(undone).agg(F.max("digest").alias("digest"), F.max("part").alias("part")).select(
        F.lit(batch_id).cast("long").alias("batch_id"), "digest", "part", F.lit(False).alias("applied"), F.lit(True).alias("excluded")
    )
    _write_version(vs, mg.without_runs(vs.tables(), touched), before.where(~undone).unionByName(mark), version, run_ts)
    return touched


def ingest_resumable(
    landed: DataFrame,
    base_store: dict[str, DataFrame],
    out_root: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    stop_after_runs: int | None = None,
) -> VersionedStore:
    """A load that decodes and validates runs one at a time and continues where it was stopped.

    The items of each run are written as a part of their own, followed by a
    record of the run. A restarted load skips recorded runs, whatever their
    number, unless they got more landings since. When all runs are recorded,
    they are merged in one write, so readers never see part of a load.
    `stop_after_runs` bounds how many runs this call takes.
    """
    spark = landed.sparkSession
    vs = VersionedStore(spark, out_root)
    landed = _without(landed, vs.excluded_runs())
    records = f"{out_root}/recorded_runs"
    now = run_landings(landed)
    if path_exists(spark, records):
        now = now.join(spark.read.parquet(records).select("batch_id", "digest"), ["batch_id", "digest"], "left_anti")
    # Run ids are small metadata (one number per fetch run).
    todo = now.orderBy("batch_id").collect()
    for run in todo[:stop_after_runs]:
        part = run["batch_id"]
        prep = prepare(landed.where(F.col("batch_id") == part), f"{out_root}/landings", part)
        record = spark.createDataFrame([(part, run["digest"], part)], "batch_id long, digest string, part long")
        record.select("*", F.lit(not prep.runs.isEmpty()).alias("applied"), F.lit(False).alias("excluded")).write.mode(
            "overwrite"
        ).parquet(f"{records}/run={part}")
    if len(todo[:stop_after_runs]) == len(todo) and (todo or vs.last_commit() is None):
        runs = spark.read.parquet(records).drop("run") if path_exists(spark, records) else vs.runs()
        feed = kept_feed(spark, out_root, runs) if path_exists(spark, records) else None
        tables = mg.merge_store(base_store, feed, run_ts) if feed is not None else base_store
        _write_version(vs, tables, runs, vs.next_version(), run_ts)
    return vs


def normalize(landed: DataFrame, store: dict[str, DataFrame], out_folder: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """Fan the applied feed out to the eight tables (merged into `store`),
    write them to `out_folder` and return them read back."""
    spark = landed.sparkSession
    prep = prepare(landed)
    merged = mg.merge_store(store, prep.applied, run_ts)
    write_tables(merged, out_folder)
    from groovestore.sources.store import read_tables

    return read_tables(spark, out_folder)


# --- query entry points: (spark, folder) -> DataFrame ----------------------------------


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, f"{folder}/landed_pages.parquet")


def run_ingest_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed runs of `folder` into its shelf store; table sizes after."""
    vs = ingest(_landed(spark, folder), read_shelf_store(spark, folder), new_work_dir(spark, "store"))
    return row_counts(vs.tables())


def run_resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a load after its first run, restart it, and report the finished store's table sizes."""
    root = new_work_dir(spark, "store")
    landed = _landed(spark, folder)
    base = read_shelf_store(spark, folder)
    ingest_resumable(landed, base, root, stop_after_runs=1)
    vs = ingest_resumable(landed, base, root)
    return row_counts(vs.tables())


def run_normalize_collection(spark: SparkSession, folder: str) -> DataFrame:
    """The eight tables built from the applied feed alone, with their sizes."""
    from groovestore.sources.store import empty_store

    tables = normalize(_landed(spark, folder), empty_store(spark), new_work_dir(spark, "normalized"))
    return row_counts(tables)


def _staged(spark: SparkSession, folder: str) -> PreparedLoad:
    return prepare(_landed(spark, folder))


def run_load_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    prep = _staged(spark, folder)
    return mg.change_summary(read_shelf_store(spark, folder), prep.applied, prep.runs)


def run_rejected_batches(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_batches(_staged(spark, folder))


def run_ingest_count(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_count(prepare(_landed(spark, folder)))


def run_refresh_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Load new runs, check the new store, and expose the reporting views over
    it; returns the load checks of the new store."""
    from groovestore.operators.checks import check_load
    from groovestore.plans.reports import register_views

    vs = ingest(_landed(spark, folder), read_shelf_store(spark, folder), new_work_dir(spark, "store"))
    tables = vs.tables()
    register_views(tables)
    return check_load(tables)


def run_init_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create any missing store table in `folder`; table sizes after."""
    from groovestore.sources.store import init_store

    return row_counts(init_store(spark, folder))


def run_store_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store tables to a new folder and read them back with their
    declared schemas; read-back sizes."""
    from groovestore.sources.store import read_tables

    out = new_work_dir(spark, "roundtrip")
    write_tables(read_shelf_store(spark, folder), out)
    return row_counts(read_tables(spark, out))
