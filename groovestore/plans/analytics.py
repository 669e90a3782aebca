"""Analyses of the store: artists, roles, years, months, folders, ratings,
countries, tag distributions and co-occurrence, release dates and notes.

Distinct counts aggregate first on (group, id) pairs, so a hot group (one
artist credited on a tenth of all entries) is reduced on many tasks before
its final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovestore.functions.columns import folded_tag, written_date
from groovestore.plans.reports import credit_names
from groovestore.sources.landed import is_json_document, json_document
from groovestore.sources.store import read_shelf_store


def _store(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_shelf_store(spark, folder)


def _with_total(counts: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row total to every row through a broadcast equi-join."""
    return counts.withColumn("_k", F.lit(1)).join(F.broadcast(total.withColumn("_k", F.lit(1))), "_k").drop("_k")


ARTISTS_PER_YEAR_SQL = """
SELECT r.year, CAST(count(DISTINCT c.artist_id) AS BIGINT) AS artist_count
FROM shelf_credit c JOIN shelf_release r ON c.release_id = r.release_id
GROUP BY r.year
"""


def artists_per_year(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return (
        s["release_artist"].select("release_id", "artist_id")
        .join(s["release"].select("release_id", "year"), "release_id")
        .groupBy("year")
        .agg(F.count_distinct("artist_id").alias("artist_count"))
    )


ARTIST_ROLES_SQL = """
SELECT a.name AS artist, c.role, CAST(count(DISTINCT c.release_id) AS BIGINT) AS release_count
FROM shelf_credit c JOIN shelf_artist a ON c.artist_id = a.artist_id
GROUP BY a.name, c.role
"""


def artist_roles(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return (
        s["release_artist"].select("release_id", "artist_id", "role")
        .join(s["artist"].select("artist_id", "name"), "artist_id")
        .groupBy(F.col("name").alias("artist"), "role")
        .agg(F.count_distinct("release_id").alias("release_count"))
    )


ACQUISITION_TREND_SQL = """
SELECT CAST(date_trunc('month', TRY_CAST(substr(date_added, 1, 10) AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS item_count
FROM shelf_item GROUP BY 1
"""


def acquisition_trend(spark: SparkSession, folder: str) -> DataFrame:
    items = _store(spark, folder)["collection_item"]
    return items.groupBy(F.trunc(written_date(F.col("date_added")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("item_count")
    )


GENRE_DISTRIBUTION_SQL = """
SELECT genre_name, CAST(count(DISTINCT release_id) AS BIGINT) AS release_count,
       count(DISTINCT release_id) / (SELECT count(DISTINCT release_id) FROM shelf_release_genre) AS share
FROM shelf_release_genre GROUP BY genre_name
"""

STYLE_DISTRIBUTION_SQL = """
SELECT style_name, CAST(count(DISTINCT release_id) AS BIGINT) AS release_count,
       count(DISTINCT release_id) / (SELECT count(DISTINCT release_id) FROM shelf_release_style) AS share
FROM shelf_release_style GROUP BY style_name
"""


def tag_distribution(bridge: DataFrame, col: str) -> DataFrame:
    """Release count per tag and its share of all releases with any tag."""
    counts = bridge.groupBy(col).agg(F.count_distinct("release_id").alias("release_count"))
    total = bridge.agg(F.count_distinct("release_id").alias("_total"))
    return _with_total(counts, total).select(
        col, "release_count", (F.col("release_count") / F.col("_total")).cast("double").alias("share")
    )


def genre_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return tag_distribution(_store(spark, folder)["release_genre"], "genre_name")


def style_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return tag_distribution(_store(spark, folder)["release_style"], "style_name")


DUPLICATE_COPIES_SQL = """
SELECT i.release_id, r.title, CAST(count(*) AS BIGINT) AS copies
FROM shelf_item i LEFT JOIN shelf_release r ON i.release_id = r.release_id
GROUP BY i.release_id, r.title HAVING count(*) >= 2
"""


def duplicate_copies(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    copies = (
        s["collection_item"].groupBy("release_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )
    return copies.join(s["release"].select("release_id", "title"), "release_id", "left").select(
        "release_id", "title", "copies"
    )


NAMESAKE_ARTISTS_SQL = """
SELECT name, CAST(count(*) AS BIGINT) AS artist_count, list_sort(list(artist_id)) AS artist_ids
FROM shelf_artist WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
"""


def namesake_artists(spark: SparkSession, folder: str) -> DataFrame:
    artists = _store(spark, folder)["artist"]
    return (
        artists.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("artist_count"), F.array_sort(F.collect_list("artist_id")).alias("artist_ids"))
        .where(F.col("artist_count") >= 2)
    )


ARTIST_NAME_VARIATIONS_SQL = """
SELECT artist_id, anv, CAST(count(DISTINCT release_id) AS BIGINT) AS release_count
FROM shelf_credit WHERE anv <> '' GROUP BY artist_id, anv
"""


def artist_name_variations(spark: SparkSession, folder: str) -> DataFrame:
    credits = _store(spark, folder)["release_artist"]
    return (
        credits.where(F.col("anv") != "")
        .groupBy("artist_id", "anv")
        .agg(F.count_distinct("release_id").alias("release_count"))
    )


FOLDER_SUMMARY_SQL = """
SELECT folder_id, CAST(count(*) AS BIGINT) AS item_count,
       CAST(count(DISTINCT release_id) AS BIGINT) AS release_count
FROM shelf_item GROUP BY folder_id
"""


def folder_summary(spark: SparkSession, folder: str) -> DataFrame:
    items = _store(spark, folder)["collection_item"]
    return items.groupBy("folder_id").agg(
        F.count(F.lit(1)).alias("item_count"), F.count_distinct("release_id").alias("release_count")
    )


RATING_DISTRIBUTION_SQL = """
SELECT rg.genre_name, i.rating, CAST(count(DISTINCT i.collection_instance_id) AS BIGINT) AS item_count
FROM shelf_item i JOIN shelf_release_genre rg ON i.release_id = rg.release_id
GROUP BY rg.genre_name, i.rating
"""


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return (
        s["collection_item"].select("collection_instance_id", "release_id", "rating")
        .join(s["release_genre"], "release_id")
        .groupBy("genre_name", "rating")
        .agg(F.count_distinct("collection_instance_id").alias("item_count"))
    )


RELEASES_PER_DECADE_SQL = """
SELECT CAST(CASE WHEN year > 0 THEN year // 10 * 10 END AS INTEGER) AS decade,
       CAST(count(*) AS BIGINT) AS release_count
FROM shelf_release GROUP BY 1
"""


def releases_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    rel = _store(spark, folder)["release"]
    decade = F.when(F.col("year") > 0, F.floor(F.col("year") / 10) * 10).cast("int")
    return rel.groupBy(decade.alias("decade")).agg(F.count(F.lit(1)).alias("release_count"))


COUNTRY_RELEASE_COUNTS_SQL = """
SELECT country, CAST(count(*) AS BIGINT) AS release_count
FROM shelf_release GROUP BY country
ORDER BY release_count DESC, country ASC NULLS LAST
"""


def country_release_counts(spark: SparkSession, folder: str) -> DataFrame:
    rel = _store(spark, folder)["release"]
    return (
        rel.groupBy("country")
        .agg(F.count(F.lit(1)).alias("release_count"))
        .orderBy(F.col("release_count").desc(), F.col("country").asc_nulls_last())
    )


RELEASED_DATE_PARTS_SQL = """
WITH p AS (
  SELECT release_id,
         CASE WHEN regexp_full_match(released, '[0-9]{4}') OR regexp_full_match(released, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(substr(released, 1, 4) AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(released, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(substr(released, 6, 2) AS INTEGER) END AS m,
         CASE WHEN regexp_full_match(released, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(substr(released, 9, 2) AS INTEGER) END AS d
  FROM shelf_release)
SELECT release_id,
       CASE WHEN y > 0 THEN y END AS released_year,
       CASE WHEN m BETWEEN 1 AND 12 THEN m END AS released_month,
       CASE WHEN d BETWEEN 1 AND 31 THEN d END AS released_day
FROM p
"""


def released_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day of the free-text release date; zero parts are unknown."""
    rel = _store(spark, folder)["release"]
    r = F.col("released")
    year_only = r.rlike(r"\A[0-9]{4}\z")
    full = r.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    y = F.when(year_only | full, F.substring(r, 1, 4).cast("int"))
    m = F.when(full, F.substring(r, 6, 2).cast("int"))
    d = F.when(full, F.substring(r, 9, 2).cast("int"))
    return rel.select(
        "release_id",
        F.when(y > 0, y).alias("released_year"),
        F.when(m.between(1, 12), m).alias("released_month"),
        F.when(d.between(1, 31), d).alias("released_day"),
    )


def notes_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One row per object element of each item's notes array."""
    items = _store(spark, folder)["collection_item"]
    notes = F.col("notes")
    whole = items.select("collection_instance_id", "notes", json_document(notes).alias("v")).where(is_json_document(F.col("v"), notes))
    arrays = whole.select("collection_instance_id", F.try_variant_get("v", "$[0]", "variant").alias("v")).where(
        F.schema_of_variant("v").startswith("ARRAY")
    )
    elems = arrays.select(
        "collection_instance_id",
        F.posexplode(F.try_variant_get("v", "$", "array<variant>")).alias("position", "e"),
    ).where(F.schema_of_variant("e").startswith("OBJECT"))
    fid = F.try_variant_get("e", "$.field_id", "variant")
    val = F.try_variant_get("e", "$.value", "variant")
    return elems.select(
        "collection_instance_id",
        F.col("position").cast("int").alias("position"),
        F.when(F.schema_of_variant(fid) == "BIGINT", F.try_variant_get(fid, "$", "int")).alias("field_id"),
        F.when(F.schema_of_variant(val) == "STRING", F.try_variant_get(val, "$", "string"))
        .when(val.isNotNull() & ~F.is_variant_null(val), F.to_json(val))
        .alias("value"),
    )


COLLECTION_GROWTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', TRY_CAST(substr(date_added, 1, 10) AS DATE)) AS DATE) AS month, count(*) AS n
  FROM shelf_item WHERE date_added IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT r.month, CAST(coalesce(m.n, 0) AS BIGINT) AS items_added,
       CAST(sum(coalesce(m.n, 0)) OVER (ORDER BY r.month) AS BIGINT) AS cumulative_items
FROM r LEFT JOIN m USING (month)
"""


def collection_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly additions and running total, with empty months filled in.

    The month calendar spans the earliest to the latest addition, so its size
    depends on the time span, not on the number of items.
    """
    items = _store(spark, folder)["collection_item"].where(F.col("date_added").isNotNull())
    monthly = items.groupBy(F.trunc(written_date(F.col("date_added")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(monthly, "month", "left")
        .select("month", F.coalesce("n", F.lit(0)).cast("bigint").alias("items_added"))
        .withColumn("cumulative_items", F.sum("items_added").over(w).cast("bigint"))
    )


TOP_ARTISTS_PER_GENRE_SQL = """
WITH c AS (
  SELECT rg.genre_name, a.name AS artist, count(DISTINCT c.release_id) AS release_count
  FROM shelf_credit c JOIN shelf_artist a ON c.artist_id = a.artist_id
  JOIN shelf_release_genre rg ON rg.release_id = c.release_id
  GROUP BY rg.genre_name, a.name),
r AS (SELECT *, row_number() OVER (PARTITION BY genre_name ORDER BY release_count DESC, artist ASC NULLS LAST) AS rank FROM c)
SELECT genre_name, CAST(rank AS INTEGER) AS rank, artist, CAST(release_count AS BIGINT) AS release_count
FROM r WHERE rank <= 10
"""


def top_artists_per_genre(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k artist names with most releases per genre (ties by name)."""
    s = _store(spark, folder)
    genre_rel = s["release_genre"].select("release_id", "genre_name").distinct()
    counts = (
        credit_names(s)
        .join(genre_rel, "release_id")
        .groupBy("genre_name", F.col("name").alias("artist"))
        .agg(F.count_distinct("release_id").alias("release_count"))
    )
    w = Window.partitionBy("genre_name").orderBy(F.col("release_count").desc(), F.col("artist").asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("genre_name", F.col("rank").cast("int").alias("rank"), "artist", "release_count")
    )


GENRE_STYLE_COOCCURRENCE_SQL = """
SELECT g.genre_name, s.style_name, CAST(count(DISTINCT g.release_id) AS BIGINT) AS release_count
FROM shelf_release_genre g JOIN shelf_release_style s ON g.release_id = s.release_id
GROUP BY g.genre_name, s.style_name
"""


def genre_style_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    return (
        s["release_genre"].distinct()
        .join(s["release_style"].distinct(), "release_id")
        .groupBy("genre_name", "style_name")
        .agg(F.count(F.lit(1)).alias("release_count"))
    )


ARTIST_FIRST_LAST_ADDED_SQL = """
WITH x AS (
  SELECT c.artist_id, i.collection_instance_id, TRY_CAST(substr(i.date_added, 1, 10) AS DATE) AS d
  FROM shelf_item i JOIN shelf_credit c ON i.release_id = c.release_id
  WHERE i.date_added IS NOT NULL)
SELECT x.artist_id, a.name, min(d) AS first_added, max(d) AS last_added,
       CAST(count(DISTINCT collection_instance_id) AS BIGINT) AS item_count
FROM x LEFT JOIN shelf_artist a ON a.artist_id = x.artist_id
GROUP BY x.artist_id, a.name
"""


def artist_first_last_added(spark: SparkSession, folder: str) -> DataFrame:
    s = _store(spark, folder)
    items = s["collection_item"].where(F.col("date_added").isNotNull()).select(
        "collection_instance_id", "release_id", written_date(F.col("date_added")).alias("d")
    )
    per_artist = (
        items.join(s["release_artist"].select("release_id", "artist_id"), "release_id")
        .groupBy("artist_id")
        .agg(
            F.min("d").alias("first_added"),
            F.max("d").alias("last_added"),
            F.count_distinct("collection_instance_id").alias("item_count"),
        )
    )
    return per_artist.join(s["artist"].select("artist_id", "name"), "artist_id", "left").select(
        "artist_id", "name", "first_added", "last_added", "item_count"
    )


TAG_SPELLING_VARIANTS_SQL = """
WITH n AS (
  SELECT 'genre' AS kind, genre_name AS name FROM shelf_genre
  UNION ALL SELECT 'style', style_name FROM shelf_style),
f AS (SELECT kind, lower(trim(name, ' ')) AS folded, list_sort(list(DISTINCT name)) AS spellings
      FROM n GROUP BY 1, 2 HAVING count(DISTINCT name) >= 2),
b AS (
  SELECT 'genre' AS kind, release_id, lower(trim(genre_name, ' ')) AS folded FROM shelf_release_genre
  UNION ALL SELECT 'style', release_id, lower(trim(style_name, ' ')) FROM shelf_release_style)
SELECT f.kind, f.folded, f.spellings,
       CAST(count(DISTINCT b.release_id) AS BIGINT) AS release_count
FROM f LEFT JOIN b ON b.kind = f.kind AND b.folded = f.folded
GROUP BY f.kind, f.folded, f.spellings
"""


def tag_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Tag names that only differ in case or surrounding spaces."""
    s, fold = _store(spark, folder), folded_tag
    names = s["genre"].select(F.lit("genre").alias("kind"), F.col("genre_name").alias("name")).unionByName(
        s["style"].select(F.lit("style").alias("kind"), F.col("style_name").alias("name"))
    )
    groups = (
        names.groupBy("kind", fold(F.col("name")).alias("folded"))
        .agg(F.array_sort(F.collect_set("name")).alias("spellings"))
        .where(F.size("spellings") >= 2)
    )
    bridges = s["release_genre"].select(
        F.lit("genre").alias("kind"), "release_id", fold(F.col("genre_name")).alias("folded")
    ).unionByName(
        s["release_style"].select(F.lit("style").alias("kind"), "release_id", fold(F.col("style_name")).alias("folded"))
    )
    counts = (
        bridges.join(groups.select("kind", "folded"), ["kind", "folded"], "left_semi")
        .groupBy("kind", "folded")
        .agg(F.count_distinct("release_id").alias("release_count"))
    )
    return groups.join(counts, ["kind", "folded"], "left").select(
        "kind", "folded", "spellings", F.coalesce("release_count", F.lit(0)).cast("bigint").alias("release_count")
    )


RATING_BY_DECADE_SQL = """
SELECT CAST(CASE WHEN r.year > 0 THEN r.year // 10 * 10 END AS INTEGER) AS decade,
       CAST(count(*) AS BIGINT) AS rated_items,
       avg(i.rating) AS avg_rating
FROM shelf_item i JOIN shelf_release r ON i.release_id = r.release_id
WHERE i.rating BETWEEN 1 AND 5
GROUP BY 1
"""


def rating_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """How the collector rates records of each release decade: rated items
    (ratings 1-5; 0 means unrated) and their average rating. Releases with an
    unknown or non-positive year form the null decade."""
    s = _store(spark, folder)
    rated = s["collection_item"].where(F.col("rating").between(1, 5)).select("release_id", "rating")
    decade = F.when(F.col("year") > 0, F.floor(F.col("year") / 10) * 10).cast("int")
    return (
        rated.join(s["release"].select("release_id", decade.alias("decade")), "release_id")
        .groupBy("decade")
        .agg(F.count(F.lit(1)).alias("rated_items"), F.avg("rating").alias("avg_rating"))
    )
