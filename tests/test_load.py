"""The load on a hand-written fixture: golden tables, laws and resumption."""

import datetime as dt

from pyspark.sql import functions as F

import golden
from groovestore.operators import feed as fd
from groovestore.operators import merge as mg
from groovestore.plans import ingest, landing, reports
from groovestore.schemas import LANDED_PAGES, STORE_TABLES
from groovestore.sources.landed import fetch_health
from groovestore.sources.store import VersionedStore, empty_store, write_tables

RUN = dt.datetime(2024, 4, 1)


def landed_df(spark, rows):
    return spark.createDataFrame(rows, LANDED_PAGES)


def table_sets(tables, drop_stamp=True):
    out = {}
    for t, df in tables.items():
        if drop_stamp and "last_updated_utc" in df.columns:
            df = df.drop("last_updated_utc")
        out[t] = {tuple(r) for r in df.collect()}
    return out


def test_golden_tables(spark):
    prep = ingest.prepare(landed_df(spark, golden.landed()))
    merged = mg.merge_store(empty_store(spark), prep.applied, RUN)
    assert table_sets(merged) == golden.EXPECTED


def test_golden_reports(spark):
    prep = ingest.prepare(landed_df(spark, golden.landed()))
    store = mg.merge_store(empty_store(spark), prep.applied, RUN)
    flat = [tuple(r) for r in reports.collection_flat_from(store).collect()]
    assert flat == [
        ("Blue Hour (RM)", 1999, "Ada L., Bo, Bo", "Jazz, Rock", dt.date(2024, 3, 3)),
        ("Untitled", 2005, "", "Rock", dt.date(2024, 3, 2)),
        ("Blue Hour (RM)", 1999, "Ada L., Bo, Bo", "Jazz, Rock", dt.date(2024, 3, 1)),
        ("Echo", 0, "Bo", "Jazz", dt.date(2024, 2, 10)),
        ("Silence", None, None, None, None),
    ]
    recent = [tuple(r) for r in reports.recent_additions_from(store).collect()]
    assert recent[0] == ("Blue Hour (RM)", 1999, "Ada L., Bo", "Jazz, Rock", dt.date(2024, 3, 3))


def test_failed_and_cut_off_landings_are_ignored(spark):
    bad = [
        (1, 1, 1, golden.T0, 503, "<html>busy</html>"),
        (2, 1, 2, golden.T0 + dt.timedelta(hours=1), 200, '{"pagination": {"pages": 2}, "releases": [{"id"'),
    ]
    prep = ingest.prepare(landed_df(spark, golden.landed(extra=bad)))
    merged = mg.merge_store(empty_store(spark), prep.applied, RUN)
    assert table_sets(merged) == golden.EXPECTED


def test_only_whole_documents_are_json(spark):
    # Made-up bodies: text after the document, repeated members, white space around it.
    good, bad = ['{"releases":[],"releases":[{"id":1}]}', ' {"a": [7.0, "]"]} \n', "null"], [
        '{"a":1} junk', '{"a":1}}', '{"a":1}] junk', '{"a":1},{"b":2}', '{"a":1},', "", " ", '{"a"']
    rows = [(i, 1, i, golden.T0, 200, body) for i, body in enumerate(good + bad)]
    pages = landing.ld.scan_landed_pages(landed_df(spark, rows))
    assert sorted((r["page"], r["item_count"]) for r in pages.collect()) == [(0, 1), (1, 0), (2, 0)]
    health = fetch_health(landed_df(spark, rows)).first()
    assert (health["usable_pages"], health["unparsable"]) == (len(good), len(bad))


def test_missing_page_rejects_the_run(spark):
    rows = golden.landed(pages=(golden.PAGE_1,))
    prep = ingest.prepare(landed_df(spark, rows))
    assert prep.runs.count() == 0
    rej = [tuple(r) for r in ingest.rejected_batches(prep).collect()]
    assert rej == [(1, "broken_chain", 0)]


def test_page_without_pagination_ends_chain(spark):
    p1 = dict(golden.PAGE_1)
    p1.pop("pagination")
    prep = ingest.prepare(landed_df(spark, golden.landed(pages=(p1, golden.PAGE_2))))
    assert [tuple(r) for r in prep.chain.select("last_page", "complete").collect()] == [(1, True)]
    assert prep.applied.count() == 2


def test_overlong_title_quarantines_the_run(spark):
    p2 = {"pagination": {"pages": 2}, "releases": [
        {"id": 200, "basic_information": {"id": 9, "title": "x" * 513}}]}
    prep = ingest.prepare(landed_df(spark, golden.landed(pages=(golden.PAGE_1, p2))))
    assert [tuple(r) for r in fd.quarantined(prep.feed).collect()] == [(1, 2, 0, "too_long")]
    assert [tuple(r) for r in ingest.rejected_batches(prep).collect()] == [(1, "invalid_item", 1)]


def test_pages_that_lie_together_are_decoded_by_several_tasks(spark, scratch):
    # Made-up run of 40 pages in a single file.
    doc = '{"pagination": {"pages": 40}, "releases": [{"id": 1, "basic_information": {"id": 1}}]}'
    rows = [(i, 1, i, golden.T0, 200, doc) for i in range(1, 41)]
    landed_df(spark, rows).coalesce(1).write.parquet(f"{scratch}/landed")
    ingest.decode(spark.read.parquet(f"{scratch}/landed"), f"{scratch}/decoded")
    items = spark.read.parquet(f"{scratch}/decoded/items")
    assert items.count() == 40
    assert items.select(F.input_file_name()).distinct().count() > 1


def test_loose_numbers(spark):
    # Made-up items whose numbers arrive in every accepted and rejected form.
    years = [1999, "1999", 0, -5, True, "-5", " 1999", "1999\n", 1999.0, "", None, "n/a"]
    ids = [7, "7", " 7 ", 7.9, -7.9, "x", "7.9", True, None]
    items = [{"id": i + 1, "basic_information": {"id": 1, "year": y}} for i, y in enumerate(years)]
    items += [{"id": 100 + i, "folder_id": v, "basic_information": {"id": 1}} for i, v in enumerate(ids)]
    doc = {"pagination": {"pages": 1}, "releases": items}
    feed = ingest.prepare(landed_df(spark, golden.landed(pages=(doc,)))).feed.orderBy("pos")
    got = [r["year"] for r in feed.collect()][: len(years)]
    assert got == [1999, 1999, 0, -5, 1, None, None, None, None, None, None, None]
    got = [r["folder_id"] for r in feed.collect()][len(years):]
    assert got == [7, 7, 7, 7, -7, None, None, None, None]


def test_reload_is_idempotent_and_runs_compose(spark, scratch):
    b1 = golden.landed(batch_id=1)
    # Batch 2 renames artist 1 and drops item 101; the earlier rows must stay.
    p = {"pagination": {"pages": 1}, "releases": [
        {"id": 103, "basic_information": {"id": 10, "title": "Blue Hour", "artists": [{"id": 1}],
                                          "genres": ["rock"]}}]}
    b2 = golden.landed(batch_id=2, pages=(p,))
    both = landed_df(spark, b1 + b2)
    once = VersionedStore(spark, f"{scratch}/once")
    ingest.ingest(both, empty_store(spark), once.root, RUN)
    twice = ingest.ingest(both, once.tables(), once.root, RUN)
    a, b = table_sets(once.tables(1), False), table_sets(twice.tables(2), False)
    assert a == b
    step = VersionedStore(spark, f"{scratch}/step")
    ingest.ingest(landed_df(spark, b1), empty_store(spark), step.root, RUN)
    ingest.ingest(landed_df(spark, b2), step.tables(), step.root, RUN)
    assert table_sets(step.tables(2), False) == a
    assert (1, "") in a["artist"] and ("rock",) in a["genre"] and (10, "Jazz") in a["release_genre"]
    assert any(r[0] == 101 for r in a["collection_item"])


def test_resume_after_stop_and_half_written_run(spark, scratch):
    p = {"pagination": {"pages": 1}, "releases": [
        {"id": 106, "basic_information": {"id": 50, "title": "Late", "genres": ["Dub"]}}]}
    first, second = golden.landed(batch_id=1), golden.landed(batch_id=2, pages=(p,))
    rows = landed_df(spark, first + second)
    full = ingest.ingest(rows, empty_store(spark), f"{scratch}/full", RUN)
    root = f"{scratch}/resumed"
    vs = ingest.ingest_resumable(rows, empty_store(spark), root, RUN, stop_after_runs=1)
    assert vs.last_commit() is None and spark.read.parquet(f"{root}/recorded_runs").count() == 1
    # A stop while writing run 2 leaves items without a record of the run.
    ingest.decode(landed_df(spark, first), f"{root}/landings", 2)
    vs = ingest.ingest_resumable(rows, empty_store(spark), root, RUN)
    assert vs.last_commit()["last_batch_id"] == 2
    assert table_sets(vs.tables(), False) == table_sets(full.tables(), False)
    again = ingest.ingest_resumable(rows, empty_store(spark), root, RUN)
    assert again.last_commit()["version"] == vs.last_commit()["version"]


def test_resumed_load_takes_a_lower_run_that_came_late(spark, scratch):
    p = {"pagination": {"pages": 1}, "releases": [
        {"id": 103, "basic_information": {"id": 10, "title": "Newer", "genres": ["Dub"]}}]}
    first, second = golden.landed(batch_id=1), golden.landed(batch_id=2, pages=(p,))
    ingest.ingest_resumable(landed_df(spark, second), empty_store(spark), f"{scratch}/resumed", RUN)
    vs = ingest.ingest_resumable(landed_df(spark, first + second), empty_store(spark), f"{scratch}/resumed", RUN)
    full = ingest.ingest(landed_df(spark, first + second), empty_store(spark), f"{scratch}/full", RUN)
    assert table_sets(vs.tables(), False) == table_sets(full.tables(), False)


def test_store_keys_stay_unique(spark, data_dir, scratch):
    from groovestore.plans.checks import constraint_report
    from groovestore.sources.landed import read_landed
    from groovestore.sources.store import read_shelf_store

    folder = f"{data_dir}/odd"
    vs = ingest.ingest(read_landed(spark, f"{folder}/landed_pages.parquet"), read_shelf_store(spark, folder),
                       f"{scratch}/store", RUN)
    viol = constraint_report(vs.tables(), f"{scratch}/checks")[0].where((F.col("check_name") == "unique_key") & (F.col("violations") > 0))
    assert viol.count() == 0
    before = read_shelf_store(spark, folder)
    for t in STORE_TABLES:
        from groovestore.schemas import STORE_KEYS

        k = STORE_KEYS[t]
        assert before[t].select(*k).join(vs.tables()[t].select(*k), k, "left_anti").count() == 0, t


def test_landed_files_source(spark, scratch):
    import json
    import os

    from groovestore.sources.landed import read_landed_files

    for page, doc in ((1, golden.PAGE_1), (2, golden.PAGE_2)):
        d = f"{scratch}/landing/batch=1/page={page}"
        os.makedirs(d)
        with open(f"{d}/response.json", "w", encoding="utf-8") as fh:
            json.dump(doc, fh, ensure_ascii=False)
    landed = read_landed_files(spark, f"{scratch}/landing")
    assert landed.count() == 2
    prep = ingest.prepare(landed)
    assert table_sets(mg.merge_store(empty_store(spark), prep.applied, RUN)) == golden.EXPECTED


def test_changed_runs_load_in_their_place(spark, scratch):
    def run(batch_id, title, page_count=1):
        doc = {"pagination": {"pages": page_count}, "releases": [
            {"id": 103, "folder_id": batch_id, "basic_information": {
                "id": 10, "title": title, "genres": [title], "artists": [{"id": 1, "name": title}]}}]}
        return golden.landed(batch_id=batch_id, pages=(doc,))

    base = ingest.ingest(landed_df(spark, golden.landed(batch_id=1)), empty_store(spark), f"{scratch}/base", RUN).tables()
    # Run 3 is applied first; then run 2 arrives, and run 3 gets another landing of its page.
    root, landed = f"{scratch}/inc", run(3, "Third")
    repaired = [(900, 3, 1, golden.T0 + dt.timedelta(days=1), 200, run(3, "Third, repaired")[0][5])]
    for arrival in ([], run(2, "Second"), repaired, run(4, "Fourth", page_count=2)):
        landed = landed + arrival
        vs = ingest.load_changes(landed_df(spark, landed), base, root, RUN)
        whole = mg.merge_store(base, ingest.prepare(landed_df(spark, landed)).applied, RUN)
        assert table_sets(vs.tables(), False) == table_sets(whole, False)
    assert vs.runs().where("applied").count() == 2
    assert ingest.load_changes(landed_df(spark, landed), base, root, RUN).last_commit() == vs.last_commit()


def test_undone_run_stays_out(spark, scratch):
    p = {"pagination": {"pages": 1}, "releases": [
        {"id": 103, "basic_information": {"id": 10, "title": "Wrong", "genres": ["Dub"], "artists": [{"id": 1, "name": "?"}]}}]}
    first, wrong = golden.landed(batch_id=1), golden.landed(batch_id=2, pages=(p,))
    rows, base = landed_df(spark, first + wrong), empty_store(spark)
    vs = ingest.ingest(rows, base, f"{scratch}/store", RUN)
    touched = ingest.undo_run(vs, base, 2, RUN)
    assert table_sets(vs.tables()) == golden.EXPECTED
    assert [r["genre_name"] for r in touched["genre"].where("NOT _back").collect()] == ["Dub"]
    assert ingest.load_changes(rows, base, vs.root, RUN).last_commit()["version"] == 2
    ingest.ingest(rows, base, vs.root, RUN)
    assert table_sets(vs.tables()) == golden.EXPECTED and vs.excluded_runs() == [2]
    ingest.undo_run(vs, base, 1, RUN)
    assert all(not rows for rows in table_sets(vs.tables()).values())


def test_tag_collation_keeps_first_spelling(spark):
    p = {"pagination": {"pages": 1}, "releases": [
        {"id": 1, "basic_information": {"id": 10, "genres": ["Rock", "rock "], "styles": ["Dub"]}},
        {"id": 2, "basic_information": {"id": 11, "genres": ["ROCK"], "styles": ["dub", "Dub "]}}]}
    prep = ingest.prepare(landed_df(spark, golden.landed(pages=(p,))))
    exact = table_sets(mg.merge_store(empty_store(spark), prep.applied, RUN))
    assert exact["genre"] == {("Rock",), ("rock ",), ("ROCK",)}
    folded = table_sets(mg.merge_store(empty_store(spark), prep.applied, RUN, tag_collation="UTF8_LCASE_RTRIM"))
    assert folded["genre"] == {("Rock",)} and folded["style"] == {("Dub",)}
    assert folded["release_genre"] == {(10, "Rock"), (11, "ROCK")}
    assert folded["release_style"] == {(10, "Dub"), (11, "dub")}


def test_load_writes_run_listings(spark, scratch):
    p2 = {"pagination": {"pages": 2}, "releases": [
        {"id": 200, "basic_information": {"id": 9, "title": "x" * 513}}]}
    good = golden.landed(batch_id=1)
    bad = golden.landed(batch_id=2, pages=(golden.PAGE_1, p2))
    vs = ingest.ingest(landed_df(spark, good + bad), empty_store(spark), f"{scratch}/store", RUN)
    read = spark.read.parquet
    assert [tuple(r) for r in read(f"{vs.root}/rejected/v=1").collect()] == [(2, "invalid_item", 1)]
    assert [tuple(r) for r in read(f"{vs.root}/quarantine/v=1").collect()] == [(2, 2, 0, "too_long")]
    assert [tuple(r) for r in read(f"{vs.root}/ingest_count/v=1").collect()] == [(1, 5, 5)]
    assert table_sets(vs.tables()) == golden.EXPECTED
