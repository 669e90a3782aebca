"""Declared constraints of the store: counts and the offending rows."""

import json

from groovestore.plans.checks import constraint_report
from groovestore.schemas import store_schema
from groovestore.sources.store import empty_store


def test_every_failed_check_of_a_row_is_listed(spark, scratch):
    # Made-up rows: null keys, a repeated key with one overlong name, text at and over its limit.
    artists = [(1, "a" * 513), (1, "b"), (2, "c" * 512), (None, "d"), (3, "\N{GUITAR}" * 257)]
    pairs = [(7, "Rock"), (7, "Rock"), (7, "rock"), (None, None), (None, None)]
    store = empty_store(spark) | {
        "artist": spark.createDataFrame(artists, store_schema("artist")),
        "release_genre": spark.createDataFrame(pairs, store_schema("release_genre")),
    }
    counts, rows = constraint_report(store, scratch)
    found = {(r["table_name"], r["check_name"]): r["violations"] for r in counts.collect()}
    assert len(found) == 39 and {k: n for k, n in found.items() if n} == {
        ("artist", "not_null:artist_id"): 1, ("artist", "max_length:name"): 2, ("artist", "unique_key"): 2,
        ("release_genre", "not_null:release_id"): 2, ("release_genre", "not_null:genre_name"): 2,
        ("release_genre", "unique_key"): 4}
    listed = [(r["check_name"], json.loads(r["row_json"])) for r in rows.where("table_name = 'artist'").collect()]
    assert ("not_null:artist_id", {"artist_id": None, "name": "d"}) in listed
    assert ("unique_key", {"artist_id": 1, "name": "b"}) in listed and len(listed) == 5
