"""Landed API responses: decoding, de-duplication and fetch-run health.

Each fetch run (batch) requests pages 1..n of a collection. Every HTTP
response lands as one row; failed attempts, cut-off bodies and repeated
landings are part of the data. A *landing* is a status-200 row whose body is
valid JSON. Per (batch_id, page) the latest landing wins, ties broken by the
larger fetch_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.schemas import LANDED_PAGES, PAGE_DOCUMENT


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed responses with their declared column types."""
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDED_PAGES.fields])


def read_all_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The landings of a folder: those of the earlier and of the later fetch runs."""
    return read_landed(spark, f"{folder}/landed_pages.parquet").unionByName(read_landed(spark, f"{folder}/later_pages.parquet"))


def read_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Read landed responses kept as files, one response per file, under
    `root/batch=<n>/page=<n>/`.

    Each file becomes one landing with status 200: the whole file text is the
    body, the landing time is the file's modification time, and the fetch id
    is a 64-bit hash of the file path. The batch and page numbers come from
    the folder names, since the page requested is what the chain follows.
    """
    files = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", False)
        .text(root)
        .select(
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("mtime"),
            F.col("batch").cast("bigint").alias("batch_id"),
            F.col("page").cast("int").alias("page"),
        )
    )
    return files.select(
        F.xxhash64("path").alias("fetch_id"),
        "batch_id",
        "page",
        F.col("mtime").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("status"),
        "body",
    )


def json_document(body: Column) -> Column:
    """A text column as VARIANT; null unless the whole text is one JSON value.

    Spark's parser stops at the end of the first value and ignores what
    follows. The text is therefore parsed as the first element of a list whose
    second is the text's own hash: trailing text hides or moves the hash, which
    `is_json_document` looks for. An object may repeat a member; the last counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]")))


def is_json_document(document: Column, body: Column) -> Column:
    """True where `document`, as `json_document` gave it, holds all of `body`."""
    return F.coalesce(F.try_variant_get(document, "$[1]", "bigint") == F.xxhash64(body), F.lit(False))


def valid_landings(landed: DataFrame, part: int = 0) -> DataFrame:
    """Every landing with its pagination and items; failed and unparsable rows are dropped.

    Columns: part, landing (together the key of a row), batch_id, page,
    fetched_at, fetch_id, pages, list_name, item_count, items (array<variant>,
    null when the page carries none). `part` tells apart landings that are
    decoded at different times and kept together.
    """
    # The row number keeps the filter above the projection, so that a body is parsed once.
    parsed = landed.where(F.col("status") == 200).select(
        F.monotonically_increasing_id().alias("landing"),
        "batch_id", "page", "fetched_at", "fetch_id", "body", json_document(F.col("body")).alias("json"),
    )
    doc = parsed.where(is_json_document(F.col("json"), F.col("body"))).select(
        "landing", "batch_id", "page", "fetched_at", "fetch_id", F.try_variant_get("json", "$[0]", PAGE_DOCUMENT).alias("doc")
    )
    releases, results = F.col("doc.releases"), F.col("doc.results")
    name = F.when(F.size(releases) > 0, "releases").when(F.size(results) > 0, "results")
    return doc.select(
        F.lit(part).alias("part"), "landing", "batch_id", "page", "fetched_at", "fetch_id",
        F.try_variant_get("doc.pagination.pages", "$", "int").alias("pages"),
        name.alias("list_name"),
        F.when(name == "releases", releases).when(name == "results", results).alias("items"),
    ).withColumn("item_count", F.coalesce(F.size("items"), F.lit(0)).cast("int"))


def latest_pages(landings: DataFrame) -> DataFrame:
    """The latest landing of each (batch_id, page), without its items: only these few values are shuffled."""
    values = ["pages", "list_name", "item_count", "fetched_at", "fetch_id", "part", "landing"]
    latest = F.max_by(F.struct(*values), F.struct("fetched_at", "fetch_id", "part", "landing"))
    return landings.groupBy("batch_id", "page").agg(latest.alias("w")).select("batch_id", "page", "w.*")


def scan_landed_pages(landed: DataFrame) -> DataFrame:
    """One row per usable page: its pagination, the item list used and its size."""
    return latest_pages(valid_landings(landed)).select(
        "batch_id", "page", "pages", "list_name", "item_count", "fetched_at"
    )


def with_validity(landed: DataFrame) -> DataFrame:
    """Landed rows without their bodies; `valid` marks those with status 200 and a JSON document."""
    body = F.when(F.col("status") == 200, F.col("body"))
    return landed.select(
        "batch_id", "fetch_id", "page", "status", "fetched_at", is_json_document(json_document(body), body).alias("valid")
    )


def fetch_health(landed: DataFrame) -> DataFrame:
    """Per fetch run: attempts, repeats, failures, cut-off bodies, usable pages
    and the first and last landing time.

    Copies of one landing share a fetch_id, so rows are first reduced per
    (batch_id, fetch_id); a hot batch spreads over its many fetch ids.
    """
    per_landing = (
        with_validity(landed)
        .groupBy("batch_id", "fetch_id", "page", "status")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            F.max("valid").alias("valid"),
        )
    )
    return per_landing.groupBy("batch_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.count_if(F.col("status") != 200).cast("bigint").alias("failed"),
        F.count_if((F.col("status") == 200) & ~F.col("valid")).cast("bigint").alias("unparsable"),
        F.count_distinct(F.when(F.col("valid"), F.col("page"))).cast("bigint").alias("usable_pages"),
        F.min("first_at").alias("first_landed"),
        F.max("last_at").alias("last_landed"),
    )
