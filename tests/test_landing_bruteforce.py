"""Landed-page jobs against a plain-Python replay of the same rules."""

import datetime as dt

import pytest

import bruteforce as bf
from groovestore.operators import feed as fd
from groovestore.operators import merge as mg
from groovestore.plans import ingest, landing
from groovestore.schemas import STORE_KEYS, STORE_TABLES
from groovestore.sources.store import read_shelf_store

FOLDERS = ["sf0.001", "odd"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def srt(xs):
    return sorted(xs, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    raw = bf.landed_rows(folder)
    pages, chains, items = bf.feed(raw)
    return folder, raw, pages, chains, items


def test_scan_landed_pages(spark, case):
    folder, _, pages, _, _ = case
    want = srt([(v["batch_id"], v["page"], v["pages"], v["list_name"], v["item_count"], v["fetched_at"])
                for v in pages.values()])
    assert rows(landing.scan_landed_pages(spark, folder)) == want


def test_fetch_health(spark, case):
    folder, raw, _, _, _ = case
    want = []
    for b in {r["batch_id"] for r in raw}:
        mine = [r for r in raw if r["batch_id"] == b]
        distinct = {tuple(sorted(r.items())) for r in mine}
        drows = [dict(d) for d in distinct]
        valid = [r for r in drows if r["status"] == 200 and bf.parse(r["body"]) is not None]
        want.append((b, len(mine), len(mine) - len(drows), sum(r["status"] != 200 for r in drows),
                     sum(r["status"] == 200 and bf.parse(r["body"]) is None for r in drows),
                     len({r["page"] for r in valid}), min(r["fetched_at"] for r in mine),
                     max(r["fetched_at"] for r in mine)))
    assert rows(landing.fetch_health(spark, folder)) == srt(want)


def test_page_chain(spark, case):
    folder, _, _, chains, _ = case
    want = srt([(b, c["last_page"], c["complete"], c["missing_pages"]) for b, c in chains.items()])
    assert rows(landing.page_chains(spark, folder)) == want


def test_feed_projections(spark, case):
    folder, _, _, _, items = case
    got = rows(landing.project_release(spark, folder))
    want = srt([(r["batch_id"], r["page"], r["pos"], r["release_id"], r["title"], r["year"], r["country"],
                 r["released"], r["thumb_url"], r["cover_url"], r["resource_url"]) for r in items])
    assert got == want
    got = rows(landing.project_collection_item(spark, folder))
    want = srt([(r["batch_id"], r["page"], r["pos"], r["collection_instance_id"], r["folder_id"],
                 r["release_id"], r["date_added"], r["rating"], r["notes"]) for r in items])
    assert got == want


def test_explodes(spark, case):
    folder, _, _, _, items = case
    want = srt([(r["batch_id"], r["page"], r["pos"], a["art_pos"], r["release_id"], a["artist_id"], a["name"],
                 a["role"], a["join_text"], a["anv"]) for r in items for a in r["artists"]])
    assert rows(landing.explode_artist_credits(spark, folder)) == want
    want = srt([(r["batch_id"], r["page"], r["pos"], i, r["release_id"], g) for r in items for i, g in r["genres"]])
    assert rows(landing.explode_genres(spark, folder)) == want
    want = srt([(r["batch_id"], r["page"], r["pos"], i, r["release_id"], g) for r in items for i, g in r["styles"]])
    assert rows(landing.explode_styles(spark, folder)) == want


def test_quarantine(spark, case):
    folder, _, _, _, items = case
    want = srt([(r["batch_id"], r["page"], r["pos"], r["bad_reason"]) for r in items if r["bad_reason"]])
    assert rows(landing.quarantine_bad_items(spark, folder)) == want


def test_merges_equal_sequential_replay(spark, case):
    folder, _, _, chains, items = case
    run_ts = dt.datetime(2026, 9, 1)
    applied = set(bf.applied_batches(chains, items))
    store = read_shelf_store(spark, folder)
    expected = {}
    for t in STORE_TABLES:
        key = STORE_KEYS[t]
        cols = store[t].columns
        idx = [cols.index(k) for k in key]
        expected[t] = {tuple(r[i] for i in idx): tuple(r) for r in store[t].collect()}
    bf.replay(expected, [r for r in items if r["batch_id"] in applied], run_ts)
    prep = ingest.prepare(store["release"].sparkSession.read.parquet(f"{folder}/landed_pages.parquet"))
    merged = mg.merge_store(store, prep.applied, run_ts)
    for t in STORE_TABLES:
        assert rows(merged[t]) == srt(expected[t].values()), t


def test_unnest_and_repeats(spark, case):
    folder, _, _, _, items = case
    want = srt([(r["batch_id"], r["page"], r["pos"], r["collection_instance_id"], r["release_id"], r["title"])
                for r in items])
    assert rows(landing.unnest_items(spark, folder)) == want
    counts = {}
    for r in items:
        if r["collection_instance_id"] is not None:
            counts.setdefault((r["batch_id"], r["collection_instance_id"]), []).append(r["page"])
    want = srt([(b, c, len(p), min(p), max(p)) for (b, c), p in counts.items() if len(p) > 1])
    assert rows(fd.feed_repeats(ingest.prepare(
        spark.read.parquet(f"{folder}/landed_pages.parquet")).feed)) == want
