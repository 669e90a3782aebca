"""Reports over the store: the flattened collection, recent additions, counts
by artist, genre and style, per-release tag lists and the export.

Per-release lists are aggregated before they meet the items, so no join fans
out. Top-k reports pick their rows first and only then build lists for the
few releases they show.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groovestore.functions.columns import written_date
from groovestore.session import cut_lineage, new_work_dir
from groovestore.sources.store import read_shelf_store

# --- list builders -----------------------------------------------------------------


def sorted_list(values, distinct: bool = False):
    """Values sorted by code point and joined with ', '; null when there are none."""
    arr = F.collect_set(values) if distinct else F.collect_list(values)
    arr = F.array_sort(arr)
    return F.when(F.size(arr) > 0, F.array_join(arr, ", "))


def credit_names(store: dict[str, DataFrame]) -> DataFrame:
    """(release_id, name) for every credit that has an artist row."""
    return store["release_artist"].select("release_id", "artist_id").join(
        store["artist"].select("artist_id", "name"), "artist_id"
    ).select("release_id", "name")


def release_lists(store: dict[str, DataFrame], releases: DataFrame | None = None) -> dict[str, DataFrame]:
    """Per-release artist, genre and style lists (one row per release each).

    With `releases` (a small set of release ids), only those are built.
    """
    credits = credit_names(store)
    genres = store["release_genre"]
    styles = store["release_style"]
    if releases is not None:
        credits = credits.join(releases, "release_id", "left_semi")
        genres = genres.join(releases, "release_id", "left_semi")
        styles = styles.join(releases, "release_id", "left_semi")
    return {
        "artists": credits.groupBy("release_id").agg(sorted_list(F.col("name")).alias("artists")),
        "genres": genres.groupBy("release_id").agg(sorted_list(F.col("genre_name")).alias("genres")),
        "styles": styles.groupBy("release_id").agg(sorted_list(F.col("style_name")).alias("styles")),
    }


# --- collection_flat ---------------------------------------------------------------

COLLECTION_FLAT_SQL = """
WITH a AS (
  SELECT c.release_id, string_agg(a.name, ', ' ORDER BY a.name) AS artists
  FROM shelf_credit c JOIN shelf_artist a ON c.artist_id = a.artist_id
  GROUP BY c.release_id),
g AS (
  SELECT release_id, string_agg(genre_name, ', ' ORDER BY genre_name) AS genres
  FROM shelf_release_genre GROUP BY release_id)
SELECT r.title, r.year, a.artists, g.genres,
       TRY_CAST(substr(i.date_added, 1, 10) AS DATE) AS date_added
FROM shelf_item i
JOIN shelf_release r ON i.release_id = r.release_id
LEFT JOIN a ON a.release_id = r.release_id
LEFT JOIN g ON g.release_id = r.release_id
ORDER BY date_added DESC NULLS LAST, i.collection_instance_id
LIMIT 100
"""


def collection_flat_from(store: dict[str, DataFrame], n: int = 100) -> DataFrame:
    """The n most recently added items with title, year, artist and genre lists."""
    items = store["collection_item"].join(store["release"].select("release_id"), "release_id", "left_semi")
    top = (
        items.select("collection_instance_id", "release_id", written_date(F.col("date_added")).alias("date_added"))
        .orderBy(F.col("date_added").desc_nulls_last(), F.col("collection_instance_id").asc())
        .limit(n)
    )
    # The n chosen rows are materialized once; every list join reuses them.
    top = F.broadcast(cut_lineage(top))
    rel_ids = top.select("release_id").distinct()
    lists = release_lists(store, rel_ids)
    rel = store["release"].join(rel_ids, "release_id", "left_semi").select("release_id", "title", "year")
    out = (
        top.join(rel, "release_id")
        .join(lists["artists"], "release_id", "left")
        .join(lists["genres"], "release_id", "left")
    )
    return out.orderBy(F.col("date_added").desc_nulls_last(), F.col("collection_instance_id").asc()).select(
        "title", "year", "artists", "genres", "date_added"
    )


def collection_flat(spark: SparkSession, folder: str) -> DataFrame:
    return collection_flat_from(read_shelf_store(spark, folder))


# --- recent_additions --------------------------------------------------------------

RECENT_ADDITIONS_SQL = """
WITH g AS (
  SELECT r.title, r.year, i.date_added, r.release_id
  FROM shelf_item i JOIN shelf_release r ON i.release_id = r.release_id),
k AS (SELECT DISTINCT title, year, date_added FROM g),
top AS (
  SELECT * FROM k
  ORDER BY TRY_CAST(substr(date_added, 1, 10) AS DATE) DESC NULLS LAST,
           date_added DESC NULLS LAST, title NULLS LAST, year NULLS LAST
  LIMIT 50),
m AS (
  SELECT DISTINCT t.title, t.year, t.date_added, g.release_id
  FROM top t JOIN g ON t.title IS NOT DISTINCT FROM g.title
    AND t.year IS NOT DISTINCT FROM g.year AND t.date_added IS NOT DISTINCT FROM g.date_added),
an AS (
  SELECT m.title, m.year, m.date_added, string_agg(DISTINCT a.name, ', ' ORDER BY a.name) AS artists
  FROM m JOIN shelf_credit c ON c.release_id = m.release_id JOIN shelf_artist a ON a.artist_id = c.artist_id
  GROUP BY ALL),
gn AS (
  SELECT m.title, m.year, m.date_added, string_agg(DISTINCT rg.genre_name, ', ' ORDER BY rg.genre_name) AS genres
  FROM m JOIN shelf_release_genre rg ON rg.release_id = m.release_id
  GROUP BY ALL)
SELECT t.title, t.year, an.artists, gn.genres, TRY_CAST(substr(t.date_added, 1, 10) AS DATE) AS date_added
FROM top t
LEFT JOIN an ON t.title IS NOT DISTINCT FROM an.title AND t.year IS NOT DISTINCT FROM an.year
  AND t.date_added IS NOT DISTINCT FROM an.date_added
LEFT JOIN gn ON t.title IS NOT DISTINCT FROM gn.title AND t.year IS NOT DISTINCT FROM gn.year
  AND t.date_added IS NOT DISTINCT FROM gn.date_added
ORDER BY TRY_CAST(substr(t.date_added, 1, 10) AS DATE) DESC NULLS LAST,
         t.date_added DESC NULLS LAST, t.title NULLS LAST, t.year NULLS LAST
"""

_GROUP = ["title", "year", "date_added"]


# Null-safe match of a group key against its `_`-prefixed copy: null groups with null.
def _keys_match():
    return F.expr("title <=> _title AND year <=> _year AND date_added <=> _date_added")


def recent_additions_from(store: dict[str, DataFrame], n: int = 50) -> DataFrame:
    """The n most recent (title, year, raw added text) groups with distinct
    artist and genre lists. Groups are ranked on their keys alone, then lists
    are built only for the releases of the chosen groups."""
    g = store["collection_item"].select("release_id", "date_added").join(
        store["release"].select("release_id", "title", "year"), "release_id"
    )
    order = [
        written_date(F.col("date_added")).desc_nulls_last(),
        F.col("date_added").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
    ]
    top = F.broadcast(cut_lineage(g.select(*_GROUP).distinct().orderBy(*order).limit(n)))
    members = (
        g.join(top.withColumnsRenamed({c: f"_{c}" for c in _GROUP}), _keys_match())
        .select(F.col("_title").alias("title"), F.col("_year").alias("year"),
                F.col("_date_added").alias("date_added"), "release_id")
        .distinct()
    )
    rel_ids = members.select("release_id").distinct()
    names = credit_names(store).join(rel_ids, "release_id", "left_semi")
    genres = store["release_genre"].join(rel_ids, "release_id", "left_semi").select("release_id", "genre_name")
    key_grp = [F.col(c) for c in _GROUP]
    artists = members.join(names, "release_id").groupBy(*key_grp).agg(
        sorted_list(F.col("name"), distinct=True).alias("artists")
    )
    genre_l = members.join(genres, "release_id").groupBy(*key_grp).agg(
        sorted_list(F.col("genre_name"), distinct=True).alias("genres")
    )

    def attach(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.withColumnsRenamed({c: f"_{c}" for c in _GROUP})
        return left.join(r, _keys_match(), "left").drop(*[f"_{c}" for c in _GROUP])

    out = attach(attach(top, artists), genre_l)
    return out.orderBy(*order).select(
        "title", "year", "artists", "genres", written_date(F.col("date_added")).alias("date_added")
    )


def recent_additions(spark: SparkSession, folder: str) -> DataFrame:
    return recent_additions_from(read_shelf_store(spark, folder))


# --- counts --------------------------------------------------------------------------

ARTIST_RELEASE_COUNTS_SQL = """
SELECT a.name AS artist, CAST(count(DISTINCT c.release_id) AS BIGINT) AS release_count
FROM shelf_credit c JOIN shelf_artist a ON c.artist_id = a.artist_id
GROUP BY a.name
ORDER BY release_count DESC, artist NULLS LAST
"""


def artist_release_counts(spark: SparkSession, folder: str) -> DataFrame:
    store = read_shelf_store(spark, folder)
    return (
        credit_names(store)
        .groupBy(F.col("name").alias("artist"))
        .agg(F.count_distinct("release_id").alias("release_count"))
        .orderBy(F.col("release_count").desc(), F.col("artist").asc_nulls_last())
    )


GENRE_RELEASE_COUNTS_SQL = """
SELECT genre_name, CAST(count(DISTINCT release_id) AS BIGINT) AS release_count
FROM shelf_release_genre GROUP BY genre_name
ORDER BY release_count DESC, genre_name
"""

STYLE_RELEASE_COUNTS_SQL = """
SELECT style_name, CAST(count(DISTINCT release_id) AS BIGINT) AS release_count
FROM shelf_release_style GROUP BY style_name
ORDER BY release_count DESC, style_name
"""


def _tag_counts(bridge: DataFrame, col: str) -> DataFrame:
    return (
        bridge.groupBy(col)
        .agg(F.count_distinct("release_id").alias("release_count"))
        .orderBy(F.col("release_count").desc(), F.col(col).asc())
    )


def genre_release_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _tag_counts(read_shelf_store(spark, folder)["release_genre"], "genre_name")


def style_release_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _tag_counts(read_shelf_store(spark, folder)["release_style"], "style_name")


# --- per-release lists and the export ---------------------------------------------------

RELEASE_TAG_LISTS_SQL = """
WITH a AS (
  SELECT c.release_id, string_agg(a.name, ', ' ORDER BY a.name) AS artists
  FROM shelf_credit c JOIN shelf_artist a ON c.artist_id = a.artist_id GROUP BY c.release_id),
g AS (SELECT release_id, string_agg(genre_name, ', ' ORDER BY genre_name) AS genres
      FROM shelf_release_genre GROUP BY release_id),
s AS (SELECT release_id, string_agg(style_name, ', ' ORDER BY style_name) AS styles
      FROM shelf_release_style GROUP BY release_id),
n AS (SELECT release_id, count(*) AS credit_count FROM shelf_credit GROUP BY release_id)
SELECT r.release_id, a.artists, g.genres, s.styles, CAST(coalesce(n.credit_count, 0) AS BIGINT) AS credit_count
FROM shelf_release r
LEFT JOIN a USING (release_id) LEFT JOIN g USING (release_id)
LEFT JOIN s USING (release_id) LEFT JOIN n USING (release_id)
"""


def release_tag_lists_from(store: dict[str, DataFrame]) -> DataFrame:
    """One row per release with its artist, genre and style lists and credit count."""
    lists = release_lists(store)
    credit_count = store["release_artist"].groupBy("release_id").agg(F.count(F.lit(1)).alias("credit_count"))
    return (
        store["release"].select("release_id")
        .join(lists["artists"], "release_id", "left")
        .join(lists["genres"], "release_id", "left")
        .join(lists["styles"], "release_id", "left")
        .join(credit_count, "release_id", "left")
        .select(
            "release_id", "artists", "genres", "styles",
            F.coalesce("credit_count", F.lit(0)).cast("bigint").alias("credit_count"),
        )
    )


def release_tag_lists(spark: SparkSession, folder: str) -> DataFrame:
    return release_tag_lists_from(read_shelf_store(spark, folder))


COLLECTION_DENORMALIZED_SQL = """
WITH a AS (
  SELECT c.release_id, string_agg(a.name, ', ' ORDER BY a.name) AS artists
  FROM shelf_credit c JOIN shelf_artist a ON c.artist_id = a.artist_id GROUP BY c.release_id),
g AS (SELECT release_id, string_agg(genre_name, ', ' ORDER BY genre_name) AS genres
      FROM shelf_release_genre GROUP BY release_id),
s AS (SELECT release_id, string_agg(style_name, ', ' ORDER BY style_name) AS styles
      FROM shelf_release_style GROUP BY release_id)
SELECT i.collection_instance_id, i.release_id, i.folder_id, i.rating, r.title, r.year, r.country,
       a.artists, g.genres, s.styles, TRY_CAST(substr(i.date_added, 1, 10) AS DATE) AS added_on
FROM shelf_item i JOIN shelf_release r ON i.release_id = r.release_id
LEFT JOIN a ON a.release_id = r.release_id LEFT JOIN g ON g.release_id = r.release_id
LEFT JOIN s ON s.release_id = r.release_id
"""


def collection_denormalized_from(store: dict[str, DataFrame]) -> DataFrame:
    lists = release_lists(store)
    rel = store["release"].select("release_id", "title", "year", "country")
    return (
        store["collection_item"]
        .join(rel, "release_id")
        .join(lists["artists"], "release_id", "left")
        .join(lists["genres"], "release_id", "left")
        .join(lists["styles"], "release_id", "left")
        .select(
            "collection_instance_id", "release_id", "folder_id", "rating", "title", "year", "country",
            "artists", "genres", "styles", written_date(F.col("date_added")).alias("added_on"),
        )
    )


def collection_denormalized(spark: SparkSession, folder: str) -> DataFrame:
    """Every item with release attributes and lists, written to an export folder."""
    out = new_work_dir(spark, "export")
    collection_denormalized_from(read_shelf_store(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- reporting views ---------------------------------------------------------------------

VIEW_NAMES = {
    "release": "release",
    "collection_item": "collection_item",
    "artist": "artist",
    "release_artist": "release_artist",
    "genre": "genre",
    "style": "style",
    "release_genre": "release_genre",
    "release_style": "release_style",
}


def register_views(store: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Register the store tables and the derived reporting views as temporary
    views for ad hoc SQL and dashboards; returns the view names."""
    names = []
    for t, df in store.items():
        name = f"{prefix}{VIEW_NAMES[t]}"
        df.createOrReplaceTempView(name)
        names.append(name)
    derived = {
        "collection_flat": collection_denormalized_from(store),
        "release_lists": release_tag_lists_from(store),
    }
    for t, df in derived.items():
        df.createOrReplaceTempView(f"{prefix}{t}")
        names.append(f"{prefix}{t}")
    return names


def reporting_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the views and list them with their row counts, counted through SQL."""
    names = register_views(read_shelf_store(spark, folder), prefix="rv_")
    sql = " UNION ALL ".join(
        f"SELECT '{n}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}" for n in names
    )
    return spark.sql(sql)
