"""The collection feed: one typed row per item occurrence of a complete run.

Items of complete fetch runs are exploded in arrival order
(batch_id, page, pos). Every field the store needs is extracted once from the
item's VARIANT value and coerced with the column functions, so later steps
work on plain typed columns. Artist entries and genre/style tags stay as
arrays of structs that remember their original positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groovestore.schemas import ARTIST_DOCUMENT, ITEM_DOCUMENT
from groovestore.functions.columns import (
    clean_year,
    coerce_id,
    notes_json,
    over_utf16_limit,
    present,
    text_or_empty,
)

# Text limits (UTF-16 code units) checked on fed items before they may load.
ITEM_TEXT_LIMITS = {
    "title": 512,
    "country": 128,
    "released": 64,
    "thumb_url": 1024,
    "cover_url": 1024,
    "resource_url": 1024,
    "date_added": 64,
}
ARTIST_TEXT_LIMITS = {"name": 512, "role": 256, "join_text": 64, "anv": 512}
TAG_TEXT_LIMIT = 128

SEQ = ["batch_id", "page", "pos"]

# What is known of the landing that an item came with.
LANDING = ["part", "landing", "batch_id", "page", "fetched_at", "fetch_id", "pages", "list_name", "item_count"]


def _artist_entries(item: Column) -> Column:
    """Artist entries with a present id, as structs keeping their list position."""
    declared = F.transform(
        item["basic_information"]["artists"], lambda a: F.try_variant_get(a, "$", ARTIST_DOCUMENT)
    )
    typed = F.transform(
        declared,
        lambda a, i: F.struct(
            i.alias("art_pos"),
            F.coalesce(present(a["id"]), F.lit(False)).alias("has_id"),
            coerce_id(a["id"]).alias("artist_id"),
            text_or_empty(a["name"]).alias("name"),
            text_or_empty(a["role"]).alias("role"),
            text_or_empty(a["join"]).alias("join_text"),
            text_or_empty(a["anv"]).alias("anv"),
        ),
    )
    return F.filter(typed, lambda e: e["has_id"])


def _tags(item: Column, field: str) -> Column:
    """Tags that are neither null nor empty, with their original positions."""
    raw = item["basic_information"][field]
    typed = F.transform(raw, lambda t, i: F.struct(i.alias("tag_pos"), t.alias("name")))
    return F.filter(typed, lambda e: e["name"].isNotNull() & (e["name"] != F.lit("")))


def _any_true(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _any_over(arr: Column, limits: dict[str, int]) -> Column:
    return F.exists(arr, lambda e: _any_true([over_utf16_limit(e[c], n) for c, n in limits.items()]))


def complete_runs(chain: DataFrame) -> DataFrame:
    return chain.where(F.col("complete")).select("batch_id", "last_page")


def typed_items(landings: DataFrame) -> DataFrame:
    """The items of decoded landings as typed columns, with the first broken
    store constraint (if any) in `bad_reason`.

    Each row repeats the values of its landing. A landing without items has one row with a null `pos`.
    """
    exploded = landings.select(*LANDING, F.posexplode_outer("items").alias("pos", "it")).select(
        *LANDING, "pos", F.try_variant_get("it", "$", ITEM_DOCUMENT).alias("item")
    )
    it = F.col("item")
    bi = it["basic_information"]
    folder_v = it["folder_id"]
    rating_v = it["rating"]
    fields = exploded.select(
        *LANDING,
        F.col("pos").cast("int").alias("pos"),
        coerce_id(it["id"]).alias("collection_instance_id"),
        coerce_id(bi["id"]).alias("release_id"),
        bi["title"].alias("title"),
        clean_year(bi["year"]).alias("year"),
        bi["country"].alias("country"),
        bi["released"].alias("released"),
        bi["thumb"].alias("thumb_url"),
        bi["cover_image"].alias("cover_url"),
        bi["resource_url"].alias("resource_url"),
        coerce_id(folder_v).alias("folder_id"),
        (present(folder_v) & coerce_id(folder_v).isNull()).alias("folder_bad"),
        coerce_id(rating_v).try_cast("int").alias("rating"),
        (present(rating_v) & coerce_id(rating_v).try_cast("int").isNull()).alias("rating_bad"),
        it["date_added"].alias("date_added"),
        notes_json(it["notes"]).alias("notes"),
        _artist_entries(it).alias("artists"),
        _tags(it, "genres").alias("genres"),
        _tags(it, "styles").alias("styles"),
        bi["formats"].alias("formats"),
    )
    too_long = _any_true(
        [over_utf16_limit(F.col(c), n) for c, n in ITEM_TEXT_LIMITS.items()]
        + [
            F.coalesce(_any_over(F.col("artists"), ARTIST_TEXT_LIMITS), F.lit(False)),
            F.coalesce(_any_over(F.col("genres"), {"name": TAG_TEXT_LIMIT}), F.lit(False)),
            F.coalesce(_any_over(F.col("styles"), {"name": TAG_TEXT_LIMIT}), F.lit(False)),
        ]
    )
    bad_artist = F.coalesce(F.exists("artists", lambda e: e["artist_id"].isNull()), F.lit(False))
    reason = (
        F.when(F.col("collection_instance_id").isNull(), F.lit("item_id"))
        .when(F.col("release_id").isNull(), F.lit("release_id"))
        .when(bad_artist, F.lit("artist_id"))
        .when(F.col("folder_bad"), F.lit("folder_id"))
        .when(F.col("rating_bad"), F.lit("rating"))
        .when(too_long, F.lit("too_long"))
    )
    return fields.withColumn("bad_reason", reason).drop("folder_bad", "rating_bad")


def landings_of(items: DataFrame) -> DataFrame:
    """One row per landing of `typed_items`."""
    return items.where("pos IS NULL OR pos = 0").select(*LANDING)


def fed_pages(pages: DataFrame, chain: DataFrame) -> DataFrame:
    """(part, landing) of the pages that make up complete runs."""
    on_chain = (F.col("page") >= 1) & (F.col("page") <= F.col("last_page"))
    return pages.join(complete_runs(chain), "batch_id").where(on_chain).select("part", "landing")


def item_feed(items: DataFrame, fed: DataFrame) -> DataFrame:
    """The items of the fed pages."""
    kept = [c for c in items.columns if c not in LANDING or c in SEQ]
    return items.where("pos IS NOT NULL").join(fed, ["part", "landing"], "left_semi").select(*kept)


def quarantined(feed: DataFrame) -> DataFrame:
    """Item occurrences that would break a store constraint, with the first rule failed."""
    return feed.where(F.col("bad_reason").isNotNull()).select(*SEQ, F.col("bad_reason").alias("reason"))


def valid_items(feed: DataFrame) -> DataFrame:
    """Item occurrences that break no store constraint."""
    return feed.where(F.col("bad_reason").isNull())


def applied_runs(chain: DataFrame, feed: DataFrame) -> DataFrame:
    """Runs the load applies: complete chain and no quarantined item."""
    bad = feed.where(F.col("bad_reason").isNotNull()).select("batch_id").distinct()
    return complete_runs(chain).select("batch_id").join(bad, "batch_id", "left_anti")


def applied_feed(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Feed rows of the applied runs only."""
    return feed.join(runs, "batch_id", "left_semi")


def unnest_items(feed: DataFrame) -> DataFrame:
    return feed.select(*SEQ, "collection_instance_id", "release_id", "title")


def project_release(feed: DataFrame) -> DataFrame:
    return feed.select(
        *SEQ,
        "release_id",
        "title",
        "year",
        "country",
        "released",
        "thumb_url",
        "cover_url",
        "resource_url",
    )


def project_collection_item(feed: DataFrame) -> DataFrame:
    return feed.select(
        *SEQ,
        "collection_instance_id",
        "folder_id",
        "release_id",
        "date_added",
        "rating",
        "notes",
    )


def explode_artist_credits(feed: DataFrame) -> DataFrame:
    return feed.select(*SEQ, "release_id", F.inline("artists")).select(
        *SEQ,
        F.col("art_pos").cast("int").alias("art_pos"),
        "release_id",
        "artist_id",
        "name",
        "role",
        "join_text",
        "anv",
    )


def _explode_tags(feed: DataFrame, field: str, name_col: str) -> DataFrame:
    return feed.select(*SEQ, "release_id", F.inline(field)).select(
        *SEQ,
        F.col("tag_pos").cast("int").alias("tag_pos"),
        "release_id",
        F.col("name").alias(name_col),
    )


def explode_genres(feed: DataFrame) -> DataFrame:
    return _explode_tags(feed, "genres", "genre_name")


def explode_styles(feed: DataFrame) -> DataFrame:
    return _explode_tags(feed, "styles", "style_name")


def explode_formats(feed: DataFrame) -> DataFrame:
    """One row per format object of each fed item: its place in the list, name, quantity and descriptions.

    A member of another type than expected is null; texts are kept as sent.
    """

    def text(v):
        return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))

    entry = F.col("entry")
    listed = F.try_variant_get(F.try_variant_get(entry, "$.descriptions", "variant"), "$", "array<variant>")
    return (
        feed.select(*SEQ, "release_id", F.posexplode(F.try_variant_get("formats", "$", "array<variant>")).alias("position", "entry"))
        .where(F.schema_of_variant("entry").startswith("OBJECT"))
        .select(
            *SEQ,
            "release_id",
            "position",
            text(F.try_variant_get(entry, "$.name", "variant")).alias("format_name"),
            coerce_id(F.try_variant_get(entry, "$.qty", "variant")).alias("quantity"),
            F.filter(F.transform(listed, text), lambda d: d.isNotNull()).alias("descriptions"),
        )
    )


def feed_repeats(feed: DataFrame) -> DataFrame:
    """Items delivered more than once within one run."""
    return (
        feed.where(F.col("collection_instance_id").isNotNull())
        .groupBy("batch_id", "collection_instance_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .where(F.col("occurrences") > 1)
    )
