"""Co-credit graph jobs against brute force; approximate aggregates within their bounds."""

import collections

import pytest
from pyspark.sql import functions as F

from groovestore.operators.graph import bipartite_components, co_credit_pairs
from groovestore.plans import approx, graphs
from groovestore.sources.store import read_shelf_store


def union_find_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = collections.defaultdict(list)
    for g, n in edges:
        if n is None:
            continue
        find(n)
        by_group[g].append(n)
    for members in by_group.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = collections.defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in comps.values() for n in ms}


def test_components_small_graph(spark, scratch):
    # Made-up credits: a chain 1-2-3 through two releases, a pair 7-8, a loner 9, a null id.
    edges = [(100, 1), (100, 2), (101, 2), (101, 3), (102, 8), (102, 7), (103, 9), (104, None), (105, 3), (105, 3)]
    df = spark.createDataFrame(edges, "release_id bigint, artist_id bigint")
    got = {r[0]: (r[1], r[2]) for r in bipartite_components(df, "artist_id", "release_id", f"{scratch}/cc").collect()}
    assert got == union_find_components(edges)


def test_a_long_chain_is_one_component(spark, scratch):
    chain = [(i, n) for i in range(1000) for n in (i * 7919 % 1009, (i + 1) * 7919 % 1009)]
    df = spark.createDataFrame(chain, "release_id bigint, artist_id bigint")
    got = bipartite_components(df, "artist_id", "release_id", f"{scratch}/chain").select("component_id", "component_size").distinct()
    assert [tuple(r) for r in got.collect()] == [(0, 1001)]


def test_components_on_store(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    credits = read_shelf_store(spark, folder)["release_artist"]
    edges = [(r[0], r[1]) for r in credits.select("release_id", "artist_id").collect()]
    got = {r[0]: (r[1], r[2]) for r in graphs.artist_collaboration_components(spark, folder).collect()}
    assert got == union_find_components(edges)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pairs_match_reference_sql(spark, data_dir, folder):
    from oracle import duck, duck_rows, same_bag, spark_rows

    path = f"{data_dir}/{folder}"
    got = spark_rows(graphs.artist_collaborations(spark, path))
    assert same_bag(got, duck_rows(duck(path), graphs.ARTIST_COLLABORATIONS_SQL))


def test_pairs_small(spark):
    # Made-up credits: artist 2 appears twice on release 100 under two roles.
    df = spark.createDataFrame([(100, 1), (100, 2), (100, 2), (101, 1), (101, 2), (101, 3)],
                               "release_id bigint, artist_id bigint")
    got = sorted(tuple(r) for r in co_credit_pairs(df).collect())
    assert got == [(1, 2, 2), (1, 3, 1), (2, 3, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_bounds(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    s = read_shelf_store(spark, path)
    exact = dict(
        s["release_genre"].join(s["release_artist"], "release_id").groupBy("genre_name")
        .agg(F.count_distinct("artist_id")).collect()
    )
    got = dict(approx.approx_distinct_artists_per_genre(spark, path).collect())
    assert got.keys() == exact.keys()
    assert all(abs(got[g] - exact[g]) <= 0.1 * exact[g] for g in exact)

    years = collections.defaultdict(list)
    rel_year = {r[0]: r[1] for r in s["release"].select("release_id", "year").collect()}
    for rid, g in set((r[0], r[1]) for r in s["release_genre"].collect()):
        y = rel_year.get(rid)
        if y is not None and y > 0:
            years[g].append(y)
    for g, p50, p90 in approx.approx_year_quantiles_per_genre(spark, path).collect():
        ys = sorted(years[g])
        n = len(ys)
        for q, v in ((0.5, p50), (0.9, p90)):
            ranks = [i for i, y in enumerate(ys, start=1) if y == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1

    counts = collections.Counter(r[0] for r in s["release_artist"].select("artist_id").collect())
    n = sum(counts.values())
    got = dict(approx.approx_top_artists(spark, path).collect())
    assert {a for a, c in counts.items() if c >= 0.005 * n} <= got.keys()
    assert all(counts[a] >= 0.004 * n and abs(got[a] - counts[a]) <= 0.001 * n for a in got)
