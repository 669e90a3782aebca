"""Jobs about single runs against a plain-Python replay that applies items one at a time."""

import datetime as dt
import json
from collections import Counter

import pytest

import bruteforce as bf
from groovestore.operators.json_types import count_types
from groovestore.operators.tags import elected_spellings, unified
from groovestore.plans import ingest, runs
from groovestore.schemas import STORE_KEYS, STORE_TABLES, store_column_names
from groovestore.sources.landed import read_all_landed
from groovestore.sources.store import read_shelf_store

RUN = dt.datetime(2026, 9, 1)
ATTRS = ["title", "year", "country", "released", "thumb_url", "cover_url", "resource_url"]


class Case:
    """The decoded feed of a folder and the stores that replays of its runs give."""

    def __init__(self, spark, folder):
        self.folder = folder
        self.chains, self.items = bf.feed(bf.landed_rows(folder, ("landed_pages", "later_pages")))[1:]
        self.items.sort(key=lambda r: (r["batch_id"], r["page"], r["pos"]))
        self.applied = bf.applied_batches(self.chains, self.items)
        shelf = read_shelf_store(spark, folder)
        self.base = {}
        for t in STORE_TABLES:
            at = [store_column_names(t).index(k) for k in STORE_KEYS[t]]
            self.base[t] = {tuple(r[i] for i in at): tuple(r) for r in shelf[t].collect()}

    def fed(self, batches=None):
        kept = self.applied if batches is None else batches
        return [r for r in self.items if r["batch_id"] in kept]

    def store(self, items):
        return bf.replay({t: dict(rows) for t, rows in self.base.items()}, items, RUN)


@pytest.fixture(scope="module")
def case(spark, data_dir):
    return Case(spark, f"{data_dir}/odd")


def collected(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def ordered(rows):
    return sorted(rows, key=repr)


def without_stamp(table, row):
    return row[:-1] if table in ("release", "collection_item") else row


def compared(new, old):
    """Per table: keys only in `new`, and keys in both with other values."""
    return {t: ({k for k in new[t] if k not in old[t]},
                {k for k in new[t] if k in old[t] and without_stamp(t, new[t][k]) != without_stamp(t, old[t][k])})
            for t in STORE_TABLES}


def test_store_history(spark, case):
    state = {k[0]: r[1:-1] for k, r in case.base["release"].items()}
    want = []
    for b in case.applied:
        last = {r["release_id"]: tuple(r[c] for c in ATTRS) for r in case.fed([b])}
        for rid, now in last.items():
            old = state.get(rid)
            want.append((rid, b, *now, None if old is None else tuple(c for c, x, y in zip(ATTRS, now, old) if x != y)))
        state |= last
    assert collected(runs.store_history(spark, case.folder)) == ordered(want)


def test_folder_moves(spark, case):
    known, want = {k[0]: r[1] for k, r in case.base["collection_item"].items()}, []
    for b in case.applied:
        for item, now in {r["collection_instance_id"]: r["folder_id"] for r in case.fed([b])}.items():
            if now is not None:
                if known.get(item) not in (None, now):
                    want.append((b, item, known[item], now))
                known[item] = now
    assert want and collected(runs.folder_moves(spark, case.folder)) == ordered(want)


def departed(case, store):
    seen = {r["collection_instance_id"]: r["batch_id"] for r in case.fed()}
    return {i[0]: seen.get(i[0]) for i in store["collection_item"] if seen.get(i[0]) != case.applied[-1]}


def test_departed_items(spark, case):
    store = case.store(case.fed())
    want = []
    for item, last in departed(case, store).items():
        release = store["collection_item"][(item,)][2]
        want.append((item, release, store["release"].get((release,), (None, None))[1], last))
    assert want and collected(runs.departed_items(spark, case.folder)) == ordered(want)


def test_archive_departed_items(spark, case):
    store = case.store(case.fed())
    gone = departed(case, store)
    stay = {r[2] for i, r in store["collection_item"].items() if i[0] not in gone}
    releases = {store["collection_item"][(i,)][2] for i in gone} - stay
    archived = {"collection_item": len(gone), "release": sum(k[0] in releases for k in store["release"])}
    for bridge, table, at in (("release_artist", "artist", 1), ("release_genre", "genre", 1), ("release_style", "style", 1)):
        inside = {k[at] for k in store[bridge] if k[0] in releases}
        outside = {k[at] for k in store[bridge] if k[0] not in releases}
        archived[bridge] = sum(k[0] in releases for k in store[bridge])
        archived[table] = sum(k[0] in inside - outside for k in store[table])
    want = [(t, len(store[t]) - archived[t], archived[t]) for t in STORE_TABLES]
    assert collected(runs.archive_departed_items(spark, case.folder)) == ordered(want)


def test_archived_keys_are_not_broadcast(spark, case):
    store = read_shelf_store(spark, case.folder)
    for table, keys in runs.archived_tables(store, store["collection_item"].limit(5)).items():
        rest = store[table].join(keys, keys.columns, "left_anti")
        assert "Broadcast" not in rest._jdf.queryExecution().executedPlan().toString()


def test_undo_run(spark, case):
    full, rest = case.store(case.fed()), case.store(case.fed(case.applied[:-1]))
    changes = compared(rest, full)
    want = [(t, len(rest[t]), len(full[t]) - len(rest[t]), len(changes[t][1])) for t in STORE_TABLES]
    assert collected(runs.undo_latest_run(spark, case.folder)) == ordered(want)


def test_backfill_run(spark, case):
    full, before = case.store(case.fed()), case.store(case.fed(case.applied[1:]))
    empty = {t: {} for t in STORE_TABLES}
    late, newer = (bf.replay({t: {} for t in empty}, case.fed(b), RUN) for b in (case.applied[:1], case.applied[1:]))
    changes = compared(full, before)
    want = [(t, len(full[t]), len(changes[t][0]), len(changes[t][1]), len(late[t].keys() & newer[t].keys())) for t in STORE_TABLES]
    assert collected(runs.backfill_run(spark, case.folder)) == ordered(want)


def test_backfill_run_decodes_each_page_once(spark, case, monkeypatch):
    decoded, decode = [], ingest.valid_landings
    monkeypatch.setattr(ingest, "valid_landings", lambda landed: decoded.append(landed.count()) or decode(landed))
    runs.backfill_run(spark, case.folder)
    assert sum(decoded) == read_all_landed(spark, case.folder).count()


def test_salvage_rejected_runs(spark, case):
    complete = [b for b, c in case.chains.items() if c["complete"]]
    full = case.store(case.fed())
    saved = case.store([r for r in case.fed(complete) if not r["bad_reason"]])
    want = [(t, len(saved[t]), len(saved[t].keys() - full[t].keys())) for t in STORE_TABLES]
    assert sum(w[2] for w in want) and collected(runs.salvage_rejected_runs(spark, case.folder)) == ordered(want)


def test_export_store_changes(spark, case):
    changes = compared(case.store(case.fed()), case.base)
    want = [(t, tuple(map(str, k)), name) for t in STORE_TABLES for name, keys in zip(("insert", "update"), changes[t]) for k in keys]
    assert collected(runs.export_store_changes(spark, case.folder)) == ordered(want)


def test_load_formats(spark, case):
    want = []
    for rid, formats in {r["release_id"]: r["formats"] for r in case.fed()}.items():
        for i, f in enumerate(formats if isinstance(formats, list) else []):
            if isinstance(f, dict):
                texts = f.get("descriptions")
                want.append((rid, i, f.get("name") if isinstance(f.get("name"), str) else None, bf.coerce_id(f.get("qty")),
                             tuple(d for d in texts if isinstance(d, str)) if isinstance(texts, list) else None))
    assert want and collected(runs.load_formats(spark, case.folder)) == ordered(want)


def test_recover_release_details(spark, case):
    def known(c, v):
        return v is not None and (v > 0 if c == "year" else v != "")

    last = {k[0]: {c: v for c, v in zip(ATTRS, r[1:-1]) if known(c, v)} for k, r in case.base["release"].items()}
    for r in case.fed():
        last.setdefault(r["release_id"], {}).update({c: r[c] for c in ATTRS if known(c, r[c])})
    want = []
    for (rid,), row in case.store(case.fed())["release"].items():
        lost = [c for c, v in zip(ATTRS, row[1:-1]) if not known(c, v) and c in last.get(rid, {})]
        want.append((rid, *(last[rid][c] if c in lost else v for c, v in zip(ATTRS, row[1:-1])), tuple(lost)))
    assert collected(runs.recover_release_details(spark, case.folder)) == ordered(want)


def test_unify_tags(spark, case):
    store, want = case.store(case.fed()), set()
    for kind in ("genre", "style"):
        carried = Counter(name for _, name in store[f"release_{kind}"])
        kept = {}
        for name in {*carried, *(k[0] for k in store[kind])}:
            tag = name.strip(" ").lower()
            kept[tag] = min(kept.get(tag, name), name, key=lambda n: (-carried[n], n))
        want |= {(kind, rid, kept[name.strip(" ").lower()]) for rid, name in store[f"release_{kind}"]}
    assert collected(runs.unify_tags(spark, case.folder)) == ordered(want)


def test_unified_tags_stay_as_they_are(spark):
    names = spark.createDataFrame([("rock",), ("Rock",), (" ROCK ",), ("Dub",), ("dub",)], "name string")
    bridge = spark.createDataFrame([(1, "rock"), (1, "Rock"), (2, "Rock"), (3, "rock")], "release_id long, name string")
    spellings = elected_spellings(names, bridge, "name")
    tags, pairs = unified(names, spellings, "name"), unified(bridge, spellings, "name")
    assert collected(tags) == [("Dub",), ("Rock",)]
    assert collected(pairs) == [(1, "Rock"), (2, "Rock"), (3, "Rock")]
    again = elected_spellings(tags, pairs, "name")
    assert collected(again.where("name <> kept")) == []


def test_feed_field_types(spark, case):
    values, holders = Counter(), Counter()
    kinds = {dict: "object", list: "array", str: "string", int: "integer", float: "float", bool: "boolean", type(None): "null"}

    def below(path, value):
        for name, v in value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []:
            p = path + name if name == "[]" or not path else f"{path}.{name}"
            yield p, kinds[type(v)]
            yield from below(p, v)

    for r in case.items:
        found = Counter((r["batch_id"], *k) for k in below("", r["raw"]))
        values += found
        holders.update(found.keys())
    want = [(*k, n, holders[k]) for k, n in values.items()]
    assert collected(runs.feed_field_types(spark, case.folder)) == ordered(want)


def test_types_of_nested_and_repeated_members():
    # Made-up items: a float that equals an integer, arrays in arrays, a repeated member.
    items = json.loads('[{"a": 7.0, "b": [[1], [], [2, null]]}, {"a": "x", "a": 7, "c": {"d": true}}]')
    assert count_types(items) == {
        ("a", "float"): (1, 1), ("a", "integer"): (1, 1), ("b", "array"): (1, 1), ("b[]", "array"): (3, 1),
        ("b[][]", "integer"): (2, 1), ("b[][]", "null"): (1, 1), ("c", "object"): (1, 1), ("c.d", "boolean"): (1, 1)}
