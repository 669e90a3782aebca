"""Keyed merges of the applied feed into the store; nothing is ever deleted.

Two set-based forms cover every table:

* `upsert`: the reduced source replaces matched target rows whole and adds
  new keys (release, collection_item, artist, release_artist).
* `insert_missing`: source keys the target lacks are added (genre, style and
  the two bridges).

Repeated keys in the feed resolve to their last arrival with `max_by` over
the arrival sequence, which Spark reduces map-side before the shuffle, so a
hot key (one artist credited on a tenth of all entries) never gathers its
rows in one task.

Runs may also come late or be taken back. `merge_store` then takes the feed of
the runs around them too, so that only what is latest is written, and
`without_runs` gives each row of a run taken back the value it would have had.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groovestore.operators import feed as fd
from groovestore.schemas import STORE_KEYS, STORE_TABLES, store_column_names

# Tables whose rows have values besides their key: the last arrival overwrites them.
UPSERTED = ["release", "collection_item", "artist", "release_artist"]


def last_write_wins(rows: DataFrame, key: list[str], seq: list[str], values: list[str]) -> DataFrame:
    """One row per key, taken whole from its greatest `seq`: a later null
    beats an earlier value; values are never combined across occurrences."""
    payload = F.struct(*[F.col(c) for c in seq + values])
    won = rows.groupBy(*key).agg(F.max_by(payload, F.struct(*seq)).alias("_w"))
    return won.select(*key, *[F.col(f"_w.{c}").alias(c) for c in seq + values])


def upsert(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Replace target rows whose key is in `source` (already one row per key) and add the new keys."""
    kept = target.join(source.select(*key), key, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def insert_missing(target: DataFrame, source: DataFrame, key: list[str], unique: bool = True) -> DataFrame:
    """Add the distinct source keys the target lacks.

    The stored keys that the source names are looked up first, so a small source is
    broadcast to a large target instead of the target being shuffled. A target
    that may hold a row twice (not `unique`) is shuffled once to keep one of each.
    """
    if not unique:
        return target.unionByName(source.select(*target.columns)).distinct()
    new = source.select(*key).distinct()
    known = target.select(*key).join(new, key, "left_semi")
    return target.unionByName(new.join(known, key, "left_anti").select(*target.columns))


def insert_missing_folded(
    target: DataFrame, tags: DataFrame, name: str, others: list[str], collation: str
) -> DataFrame:
    """Insert tag values under a collation (such as `UTF8_LCASE_RTRIM`, which
    ignores case and trailing spaces): a value already stored in any spelling
    is not added again, and a new value keeps its first spelling in arrival
    order. `tags` carries the arrival sequence columns."""
    seq = F.struct(*[c for c in ["batch_id", "page", "pos", "tag_pos"] if c in tags.columns])
    folded = F.collate(F.col(name), collation).alias("_k")
    first = tags.groupBy(*others, folded).agg(F.min_by(name, seq).alias(name))
    stored = target.select(*others, F.collate(F.col(name), collation).alias("_k")).distinct()
    new = first.join(stored, [*others, "_k"], "left_anti")
    return target.unionByName(new.select(*target.columns))


# --- what the feed says about each table -----------------------------------------------


def source_rows(feed: DataFrame, table: str) -> DataFrame:
    """The feed's rows for a store table, one per occurrence, with their arrival sequence."""
    if table == "release":
        return fd.project_release(feed)
    if table == "collection_item":
        return fd.project_collection_item(feed)
    if table in ("artist", "release_artist"):
        return fd.explode_artist_credits(feed)
    return fd.explode_genres(feed) if "genre" in table else fd.explode_styles(feed)


def latest_rows(rows: DataFrame, table: str, run_ts: dt.datetime) -> DataFrame:
    """The last of `source_rows` for each key, with its batch_id and the columns of the table."""
    key = STORE_KEYS[table]
    if table not in UPSERTED:
        return rows.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    seq = [c for c in [*fd.SEQ, "art_pos"] if c in rows.columns]
    values = [c for c in store_column_names(table) if c not in (*key, "last_updated_utc")]
    won = last_write_wins(rows, key, seq, values)
    return won.withColumn("last_updated_utc", F.lit(run_ts).cast("timestamp_ntz"))


def merge_table(
    target: DataFrame, feed: DataFrame, table: str, run_ts: dt.datetime, only: DataFrame | None = None, unique: bool = False
) -> DataFrame:
    """One merged table. `unique` promises that the target holds no row twice. With `only` (batch_id), the rows of those runs are merged where no later run of `feed` has their key."""
    key = STORE_KEYS[table]
    rows = source_rows(feed, table)
    if only is None:
        return upsert(target, latest_rows(rows, table, run_ts), key) if table in UPSERTED else insert_missing(target, rows, key, unique)
    named = rows.join(only, "batch_id", "left_semi").select(*key).distinct()
    if table not in UPSERTED:
        return insert_missing(target, named, key, unique)
    latest = latest_rows(rows.join(named, key, "left_semi"), table, run_ts)
    return upsert(target, latest.join(only, "batch_id", "left_semi"), key)


def merge_store(
    store: dict[str, DataFrame],
    applied: DataFrame,
    run_ts: dt.datetime,
    only: DataFrame | None = None,
    unique: bool = False,
    tag_collation: str | None = None,
) -> dict[str, DataFrame]:
    """All eight merged tables for one load of the applied feed.

    `only` (batch_id) names the runs to merge when `applied` holds others too,
    which the store has already: a late run then overwrites nothing newer.
    `unique` promises that no table holds a row twice, as in stores written here.
    `tag_collation` compares genre and style names under that collation
    instead of exactly.
    """
    out = {t: merge_table(store[t], applied, t, run_ts, only, unique) for t in STORE_TABLES}
    if tag_collation:
        for table in ("genre", "style", "release_genre", "release_style"):
            *others, name = STORE_KEYS[table]
            out[table] = insert_missing_folded(store[table], source_rows(applied, table), name, others, tag_collation)
    return out


def rows_of_same_keys(feed: DataFrame, gone: DataFrame, table: str) -> DataFrame:
    """The feed's rows, of all runs, for the keys that the runs `gone` (batch_id) have."""
    key, rows = STORE_KEYS[table], source_rows(feed, table)
    return rows.join(rows.join(gone, "batch_id", "left_semi").select(*key).distinct(), key, "left_semi")


def touched_rows(base: DataFrame, rows: DataFrame, gone: DataFrame, table: str, run_ts: dt.datetime) -> DataFrame:
    """The keys that change when the runs `gone` (batch_id) are taken back, and what their rows become.

    `rows` are those that `rows_of_same_keys` gave. `_back` is false where no other
    run and no row of `base`, the store before all runs, has the key.
    """
    key, columns = STORE_KEYS[table], store_column_names(table)
    # A row that a later run wrote stays as it is.
    lost = latest_rows(rows, table, run_ts).join(gone, "batch_id", "left_semi").select(*key)
    earlier = latest_rows(rows.join(gone, "batch_id", "left_anti").join(lost, key, "left_semi"), table, run_ts).select(*columns)
    first = base.select(*columns).join(lost, key, "left_semi").join(earlier.select(*key), key, "left_anti").distinct()
    back = earlier.unionByName(first).withColumn("_back", F.lit(True))
    return lost.join(back, key, "left").select(*columns, F.coalesce("_back", F.lit(False)).alias("_back"))


def without_runs(store: dict[str, DataFrame], touched: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The store after the changes that `touched_rows` gave for each table."""
    out = {}
    for t, df in store.items():
        kept = df.join(touched[t].select(*STORE_KEYS[t]), STORE_KEYS[t], "left_anti").select(*df.columns)
        out[t] = kept.unionByName(touched[t].where("_back").select(*df.columns))
    return out


def change_summary(store: dict[str, DataFrame], applied: DataFrame, runs: DataFrame) -> DataFrame:
    """Per applied run and table: keys inserted (absent from the store and
    from earlier runs) and keys matched (already present)."""
    parts = []
    for table in STORE_TABLES:
        key = STORE_KEYS[table]
        per_key = source_rows(applied, table).select("batch_id", *key).distinct()
        in_store = store[table].select(*key).distinct().withColumn("_in_store", F.lit(True))
        first = per_key.groupBy(*key).agg(F.min("batch_id").alias("_first"))
        flagged = (
            per_key.join(first, key)
            .join(in_store, key, "left")
            .select(
                "batch_id",
                (F.col("_in_store").isNull() & (F.col("batch_id") == F.col("_first"))).alias("_new"),
            )
        )
        counts = flagged.groupBy("batch_id").agg(
            F.count_if("_new").alias("inserted"), F.count_if(~F.col("_new")).alias("matched")
        )
        parts.append(
            runs.select("batch_id")
            .join(counts, "batch_id", "left")
            .select(
                "batch_id",
                F.lit(table).alias("table_name"),
                F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
                F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
