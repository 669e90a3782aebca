"""The store folder: reading, initialising and writing versioned table sets.

Two layouts are read:

* a *shelf* folder, holding one Parquet dataset per table under the names in
  `SHELF_FILES` (the store as earlier loads left it);
* a *versioned* store written by this library: `data/v=<n>/<table>/` holds
  complete table sets and `_commits/v=<n>/` records each finished version.
  A version becomes visible only once its commit record exists, so readers
  never see half-written tables, and a stopped load can resume after the
  last committed run.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from groovestore.schemas import SHELF_FILES, STORE_TABLES, store_schema

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("last_batch_id", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)

RUN_SCHEMA = "batch_id long, digest string, part long, applied boolean, excluded boolean"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast and order columns to the declared schema of `table`."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in store_schema(table).fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` holds a readable Parquet dataset."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def shelf_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{SHELF_FILES[table]}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(store_schema(table)).parquet(path)


def read_shelf_store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eight tables of a shelf folder, conformed to the declared schemas."""
    return {t: conform(spark.read.parquet(shelf_path(root, t)), t) for t in STORE_TABLES}


def empty_store(spark: SparkSession) -> dict[str, DataFrame]:
    return {t: spark.createDataFrame([], store_schema(t)) for t in STORE_TABLES}


def init_store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Create each missing table of a shelf folder empty, with its declared
    schema; existing tables and their rows are left untouched."""
    for t in STORE_TABLES:
        path = shelf_path(root, t)
        if not path_exists(spark, path):
            spark.createDataFrame([], store_schema(t)).write.mode("ignore").parquet(path)
    return read_shelf_store(spark, root)


def write_tables(tables: dict[str, DataFrame], folder: str, parallel: int = 4) -> None:
    """Write each table to `folder/<table>/`, replacing an unfinished earlier attempt.

    The independent table writes are submitted as concurrent Spark jobs so
    small tables do not leave the cluster idle while one large table writes.
    """

    def one(item):
        t, df = item
        conform(df, t).write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{t}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(one, tables.items()))


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, f"{folder.rstrip('/')}/{t}", t) for t in STORE_TABLES}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count (in declared table order)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class VersionedStore:
    """A store folder holding committed table-set versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def data_folder(self, version: int) -> str:
        return f"{self.root}/data/v={version}"

    def commits(self) -> DataFrame:
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path)

    def last_commit(self) -> dict | None:
        """The newest commit record (one small row), or None for a new store."""
        rows = self.commits().orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def next_version(self) -> int:
        last = self.last_commit()
        return 1 if last is None else last["version"] + 1

    def runs_folder(self, version: int) -> str:
        return f"{self.root}/runs/v={version}"

    def runs(self, version: int | None = None) -> DataFrame:
        """The fetch runs that a version knows: batch_id, a digest of their landings, the part that holds
        their items, whether they are applied, and whether they are excluded for good."""
        version = version or self.next_version() - 1
        if not version or not path_exists(self.spark, self.runs_folder(version)):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(self.runs_folder(version))

    def excluded_runs(self) -> list[int]:
        """The runs that were undone, one number for each."""
        return [r["batch_id"] for r in self.runs().where("excluded").select("batch_id").collect()]

    def tables(self, version: int | None = None) -> dict[str, DataFrame]:
        if version is None:
            last = self.last_commit()
            if last is None:
                raise FileNotFoundError(f"no committed version in {self.root}")
            version = last["version"]
        return read_tables(self.spark, self.data_folder(version))

    def commit(self, tables: dict[str, DataFrame], version: int, last_batch_id: int | None, run_ts: dt.datetime) -> None:
        """Write a complete table set, then its commit record.

        A stop before the record is written leaves the version invisible; a
        retry overwrites the unfinished folder.
        """
        write_tables(tables, self.data_folder(version))
        self.record(version, last_batch_id, run_ts)

    def record(self, version: int, last_batch_id: int | None, run_ts: dt.datetime) -> None:
        """Write the commit record that makes a fully written version visible."""
        rec = self.spark.createDataFrame(
            [(version, last_batch_id, run_ts, dt.datetime.now(dt.UTC).replace(tzinfo=None))], COMMIT_SCHEMA
        )
        rec.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_commits/v={version}")
