"""A small hand-written collection of two landed pages and the store it must produce.

The rows are made up for the tests; they exercise last-write-wins, null
overwrites, empty lists falling through to `results`, loosely typed numbers,
skipped artist entries and tags, and never-deleted bridge rows.
"""

import datetime as dt
import json

PAGE_1 = {
    "pagination": {"pages": 2},
    "releases": [
        {"id": 101, "folder_id": 1, "date_added": "2024-03-01T20:30:00-08:00", "rating": 5,
         "notes": [{"value": "Très bon", "field_id": 1}],
         "basic_information": {"id": 10, "title": "Blue Hour", "year": 1999, "country": "UK",
                               "released": "1999-00-00",
                               "artists": [{"id": 1, "name": "Ada", "join": "&"},
                                           {"id": 2, "name": "Bo", "role": "Remix"},
                                           {"id": 2, "name": "Bo", "role": "Producer"}],
                               "genres": ["Rock", "Jazz"], "styles": ["Modal"]}},
        {"id": 102, "folder_id": None, "date_added": "2024-03-02T09:00:00-08:00", "rating": 0, "notes": [],
         "basic_information": {"id": 20, "title": "Untitled", "year": "2005",
                               "artists": [{"id": None, "name": "Ghost"}, {"id": 3, "name": None}],
                               "genres": ["", None, "Rock"], "styles": None}},
    ],
}

PAGE_2 = {
    "pagination": {"pages": 2},
    "releases": [],
    "results": [
        {"id": "103", "folder_id": "2", "date_added": "2024-03-03T10:00:00-08:00", "notes": None,
         "basic_information": {"id": 10, "title": "Blue Hour (RM)", "year": 1999,
                               "artists": [{"id": 1, "name": "Ada L.", "join": ","}], "genres": ["Rock"]}},
        {"id": 104, "basic_information": {"id": 30, "title": "Silence", "year": "n/a", "artists": []}},
        {"id": 105, "folder_id": 1, "date_added": "2024-02-10T12:00:00-08:00", "rating": 3, "notes": "gift",
         "basic_information": {"id": 40, "title": "Echo", "year": 0, "thumb": "t", "cover_image": "c",
                               "resource_url": "u", "artists": [{"id": 4, "name": "Bo", "anv": "B."}],
                               "genres": ["Jazz"], "styles": ["Modal", "Dub"]}},
    ],
}

T0 = dt.datetime(2024, 3, 4, 12, 0, 0)


def landed(batch_id=1, pages=(PAGE_1, PAGE_2), extra=()):
    rows = []
    fid = batch_id * 100
    for i, doc in enumerate(pages, start=1):
        rows.append((fid + i, batch_id, i, T0 + dt.timedelta(seconds=i), 200, json.dumps(doc, ensure_ascii=False)))
    rows.extend(extra)
    return rows


EXPECTED = {
    "release": {
        (10, "Blue Hour (RM)", 1999, None, None, None, None, None),
        (20, "Untitled", 2005, None, None, None, None, None),
        (30, "Silence", None, None, None, None, None, None),
        (40, "Echo", 0, None, None, "t", "c", "u"),
    },
    "collection_item": {
        (101, 1, 10, "2024-03-01T20:30:00-08:00", 5, '[{"field_id":1,"value":"Très bon"}]'),
        (102, None, 20, "2024-03-02T09:00:00-08:00", 0, "[]"),
        (103, 2, 10, "2024-03-03T10:00:00-08:00", None, None),
        (104, None, 30, None, None, None),
        (105, 1, 40, "2024-02-10T12:00:00-08:00", 3, '"gift"'),
    },
    "artist": {(1, "Ada L."), (2, "Bo"), (3, ""), (4, "Bo")},
    "release_artist": {
        (10, 1, "", ",", ""), (10, 2, "Producer", "", ""), (10, 2, "Remix", "", ""),
        (20, 3, "", "", ""), (40, 4, "", "", "B."),
    },
    "genre": {("Jazz",), ("Rock",)},
    "style": {("Dub",), ("Modal",)},
    "release_genre": {(10, "Jazz"), (10, "Rock"), (20, "Rock"), (40, "Jazz")},
    "release_style": {(10, "Modal"), (40, "Dub"), (40, "Modal")},
}
