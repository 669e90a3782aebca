"""Plan and property checks: built-in expressions only, and results that do
not depend on how the input is partitioned."""

import contextlib
import io

import pytest

from groovestore.operators import merge as mg
from groovestore.plans import analytics, checks, ingest, landing, reports
from groovestore.sources.landed import read_landed
from groovestore.sources.store import read_shelf_store

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

JOBS = [
    landing.scan_landed_pages, landing.fetch_health, landing.page_chains, landing.unnest_items,
    landing.explode_artist_credits, landing.explode_genres, landing.feed_repeats,
    reports.collection_flat, reports.recent_additions, reports.artist_release_counts, reports.release_tag_lists,
    checks.check_load, checks.column_profile, analytics.top_artists_per_genre, analytics.notes_fields,
    analytics.collection_growth, analytics.tag_spelling_variants,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plans(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert not any(n in text for n in PYTHON_NODES)


def test_top_k_plans_as_take_ordered(spark, data_dir):
    store = read_shelf_store(spark, f"{data_dir}/sf0.001")
    items = store["collection_item"]
    text = plan_text(items.orderBy(items.date_added.desc_nulls_last()).limit(100))
    assert "TakeOrderedAndProject" in text


def test_scan_prunes_columns(spark, data_dir):
    text = plan_text(reports.genre_release_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<release_id:bigint,genre_name:string>" in text


def test_repartitioned_input_gives_same_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    landed = read_landed(spark, f"{folder}/landed_pages.parquet")
    store = read_shelf_store(spark, folder)
    a = mg.merge_store(store, ingest.prepare(landed).applied, ingest.DEFAULT_RUN_TS)
    shuffled = landed.repartition(7)
    b = mg.merge_store(store, ingest.prepare(shuffled).applied, ingest.DEFAULT_RUN_TS)
    for t in a:
        assert sorted(map(tuple, a[t].collect())) == sorted(map(tuple, b[t].collect())), t
