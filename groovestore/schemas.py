"""Declared schemas, keys and text limits of the collection store.

The store keeps eight tables. Each table has a fixed schema, a key that the
loads merge on, and maximum text lengths measured in UTF-16 code units.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Store table name -> columns in declared order (name, Spark type).
STORE_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "release": [
        ("release_id", T.LongType()),
        ("title", T.StringType()),
        ("year", T.IntegerType()),
        ("country", T.StringType()),
        ("released", T.StringType()),
        ("thumb_url", T.StringType()),
        ("cover_url", T.StringType()),
        ("resource_url", T.StringType()),
        ("last_updated_utc", T.TimestampNTZType()),
    ],
    "collection_item": [
        ("collection_instance_id", T.LongType()),
        ("folder_id", T.LongType()),
        ("release_id", T.LongType()),
        ("date_added", T.StringType()),
        ("rating", T.IntegerType()),
        ("notes", T.StringType()),
        ("last_updated_utc", T.TimestampNTZType()),
    ],
    "artist": [
        ("artist_id", T.LongType()),
        ("name", T.StringType()),
    ],
    "release_artist": [
        ("release_id", T.LongType()),
        ("artist_id", T.LongType()),
        ("role", T.StringType()),
        ("join_text", T.StringType()),
        ("anv", T.StringType()),
    ],
    "genre": [("genre_name", T.StringType())],
    "style": [("style_name", T.StringType())],
    "release_genre": [
        ("release_id", T.LongType()),
        ("genre_name", T.StringType()),
    ],
    "release_style": [
        ("release_id", T.LongType()),
        ("style_name", T.StringType()),
    ],
}

STORE_TABLES: list[str] = list(STORE_COLUMNS)

# Key columns each merge matches on.
STORE_KEYS: dict[str, list[str]] = {
    "release": ["release_id"],
    "collection_item": ["collection_instance_id"],
    "artist": ["artist_id"],
    "release_artist": ["release_id", "artist_id", "role", "anv"],
    "genre": ["genre_name"],
    "style": ["style_name"],
    "release_genre": ["release_id", "genre_name"],
    "release_style": ["release_id", "style_name"],
}

# Columns that may never be null.
STORE_NOT_NULL: dict[str, list[str]] = {
    "release": ["release_id", "last_updated_utc"],
    "collection_item": ["collection_instance_id", "release_id", "last_updated_utc"],
    "artist": ["artist_id"],
    "release_artist": ["release_id", "artist_id", "role", "anv"],
    "genre": ["genre_name"],
    "style": ["style_name"],
    "release_genre": ["release_id", "genre_name"],
    "release_style": ["release_id", "style_name"],
}

# Maximum text lengths in UTF-16 code units, per store column.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "release": {
        "title": 512,
        "country": 128,
        "released": 64,
        "thumb_url": 1024,
        "cover_url": 1024,
        "resource_url": 1024,
    },
    "collection_item": {"date_added": 64},
    "artist": {"name": 512},
    "release_artist": {"role": 256, "join_text": 64, "anv": 512},
    "genre": {"genre_name": 128},
    "style": {"style_name": 128},
    "release_genre": {"genre_name": 128},
    "release_style": {"style_name": 128},
}

# The file names under which an existing store folder keeps each table.
SHELF_FILES: dict[str, str] = {
    "release": "shelf_release",
    "collection_item": "shelf_item",
    "artist": "shelf_artist",
    "release_artist": "shelf_credit",
    "genre": "shelf_genre",
    "style": "shelf_style",
    "release_genre": "shelf_release_genre",
    "release_style": "shelf_release_style",
}

# Raw landed API responses, one row per landing.
LANDED_PAGES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def store_schema(table: str) -> T.StructType:
    """The declared schema of one store table."""
    return T.StructType([T.StructField(n, t) for n, t in STORE_COLUMNS[table]])


def store_column_names(table: str) -> list[str]:
    return [n for n, _ in STORE_COLUMNS[table]]


# Declared shape of a landed page document. Loosely typed values are VARIANT
# and are coerced column by column; a member of another JSON type than
# declared reads as null without affecting its siblings.
PAGE_DOCUMENT = (
    "struct<pagination: struct<pages: variant>, releases: array<variant>, results: array<variant>>"
)

# Declared shape of one collection item of a page.
ITEM_DOCUMENT = (
    "struct<id: variant, folder_id: variant, date_added: string, rating: variant, notes: variant, "
    "basic_information: struct<id: variant, title: string, year: variant, country: string, "
    "released: string, thumb: string, cover_image: string, resource_url: string, "
    "artists: array<variant>, genres: array<string>, styles: array<string>, formats: variant>>"
)

# Declared shape of one artist credit inside an item.
ARTIST_DOCUMENT = "struct<id: variant, name: string, role: string, join: string, anv: string>"
